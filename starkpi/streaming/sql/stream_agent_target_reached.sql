WITH days AS (
    SELECT id_agente, target_mensual, strftime(fecha, '%Y-%m') AS anio_mes, fecha,
           sum(sum(monto_total)) OVER (PARTITION BY id_agente, anio_mes ORDER BY fecha) AS to_date
    FROM fact_ventas JOIN dim_agente USING (id_agente)
    WHERE estado = 'Completada' AND fecha IS NOT NULL AND monto_total IS NOT NULL AND target_mensual > 0
    GROUP BY id_agente, target_mensual, fecha
)
SELECT id_agente, anio_mes, target_mensual,
       min(fecha) FILTER (to_date >= target_mensual) AS fecha_logro,
       (arg_min(to_date, fecha) FILTER (to_date >= target_mensual))::DECIMAL(28, 2) AS ventas_al_logro,
       arg_max(to_date, fecha)::DECIMAL(28, 2) AS ventas_mes
FROM days
GROUP BY id_agente, anio_mes, target_mensual
HAVING fecha_logro IS NOT NULL
