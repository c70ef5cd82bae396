SELECT region, sum(monto_total)::DECIMAL(28, 2) AS total_ventas
FROM fact_ventas LEFT JOIN dim_cliente USING (id_cliente)
WHERE estado = 'Completada' AND monto_total IS NOT NULL
GROUP BY region
