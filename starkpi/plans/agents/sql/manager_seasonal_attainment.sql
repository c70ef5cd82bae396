WITH months AS (
    SELECT anio_mes,
           sum([0.70, 0.70, 0.80, 0.85, 0.88, 0.90, 0.80, 0.82, 0.88, 1.05, 1.25, 1.40][mes]
               * (dia_semana_num < 5)::INT) AS weight,
           weight / nullif(sum(weight) OVER (PARTITION BY anio), 0) AS share
    FROM dim_calendario
    GROUP BY anio, anio_mes
), sold AS (
    SELECT id_agente, anio_mes, sum(monto_total) AS revenue
    FROM fact_ventas JOIN dim_calendario USING (fecha)
    WHERE estado = 'Completada'
    GROUP BY ALL
)
SELECT gerente, anio_mes, count(*) AS agentes, 12 * sum(target_mensual) * any_value(share) AS target_estacional,
       sum(revenue)::DECIMAL(28, 2) AS total_ventas, total_ventas / nullif(target_estacional, 0) AS cumplimiento
FROM (SELECT *, unnest((SELECT list(anio_mes) FROM months)) AS anio_mes FROM dim_agente)
JOIN months USING (anio_mes)
LEFT JOIN sold USING (id_agente, anio_mes)
GROUP BY gerente, anio_mes
