SELECT CASE grouping(categoria, subcategoria) WHEN 0 THEN 'subcategoria' WHEN 1 THEN 'categoria' ELSE 'total' END
           AS nivel,
       categoria, subcategoria, sum(monto_total)::DECIMAL(28, 2) AS total_ventas
FROM fact_ventas LEFT JOIN dim_producto USING (id_producto)
WHERE estado = 'Completada'
GROUP BY ROLLUP (categoria, subcategoria)
HAVING count(monto_total) > 0
