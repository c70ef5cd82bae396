SELECT CASE WHEN cantidad >= 20 THEN '20+' WHEN cantidad >= 10 THEN '10-19' WHEN cantidad >= 5 THEN '5-9'
            ELSE 'base' END AS tramo,
       categoria,
       sum(monto_total)::DECIMAL(28, 2) AS total_ventas,
       sum(cantidad * precio_lista)::DECIMAL(28, 2) AS ventas_lista,
       coalesce(ventas_lista - total_ventas, ventas_lista, -total_ventas)::DECIMAL(28, 2) AS descuento_cedido,
       descuento_cedido / nullif(ventas_lista, 0) AS descuento_efectivo
FROM fact_ventas LEFT JOIN dim_producto USING (id_producto)
WHERE estado = 'Completada'
GROUP BY tramo, categoria
