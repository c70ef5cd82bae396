SELECT nombre, sum(monto_total)::DECIMAL(28, 2) AS total_ventas,
       (rank() OVER (ORDER BY sum(monto_total) DESC))::INT AS posicion
FROM fact_ventas LEFT JOIN dim_producto USING (id_producto)
WHERE estado = 'Completada' AND monto_total IS NOT NULL
GROUP BY nombre
QUALIFY posicion <= 10
