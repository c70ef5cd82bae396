SELECT nombre, sum(monto_total)::DECIMAL(28, 2) AS total_ventas,
       (SELECT avg(target_mensual) FROM dim_agente) AS linea_target
FROM fact_ventas LEFT JOIN dim_agente USING (id_agente)
WHERE estado = 'Completada' AND monto_total IS NOT NULL
GROUP BY nombre
