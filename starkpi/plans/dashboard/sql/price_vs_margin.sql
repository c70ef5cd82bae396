SELECT p.id_producto, categoria, precio_lista, sum(monto_total)::DECIMAL(28, 2) AS total_ventas,
       (total_ventas - coalesce(sum(cantidad * costo), 0)) / nullif(total_ventas, 0) AS margen_pct
FROM fact_ventas s LEFT JOIN dim_producto p ON p.id_producto = s.id_producto
WHERE estado = 'Completada'
GROUP BY p.id_producto, categoria, precio_lista
HAVING count(monto_total) > 0
