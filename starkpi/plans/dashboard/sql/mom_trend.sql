WITH months AS (
    SELECT anio_mes, sum(monto_total) AS revenue, lag(sum(monto_total)) OVER (ORDER BY anio_mes) AS earlier
    FROM dim_calendario LEFT JOIN (FROM fact_ventas WHERE estado = 'Completada') USING (fecha)
    GROUP BY anio_mes
)
SELECT anio_mes, (coalesce(revenue, 0) - earlier) / earlier AS var_mom_pct, var_mom_pct < 0 AS negativo
FROM months
WHERE earlier <> 0
