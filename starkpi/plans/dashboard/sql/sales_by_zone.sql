SELECT a.zona, sum(monto_total)::DECIMAL(28, 2) AS total_ventas
FROM fact_ventas LEFT JOIN dim_agente a USING (id_agente)
WHERE estado = 'Completada' AND monto_total IS NOT NULL
GROUP BY a.zona
