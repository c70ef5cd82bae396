SELECT categoria, sum(monto_total)::DECIMAL(28, 2) AS total_ventas
FROM fact_ventas LEFT JOIN dim_producto USING (id_producto)
WHERE estado = 'Completada' AND monto_total IS NOT NULL
GROUP BY categoria
ORDER BY total_ventas DESC
