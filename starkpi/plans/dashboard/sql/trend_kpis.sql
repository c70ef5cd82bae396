WITH years AS (
    SELECT anio, sum(monto_total) AS revenue, sum(monto_total) FILTER (mes = 12) AS december
    FROM dim_calendario LEFT JOIN (FROM fact_ventas WHERE estado = 'Completada') USING (fecha)
    GROUP BY anio
)
SELECT y.anio::INT AS anio, y.revenue::DECIMAL(28, 2) AS ventas_ytd,
       (coalesce(y.revenue, 0) - e.revenue) / nullif(e.revenue, 0) AS crecimiento_ytd_pct,
       (coalesce(y.revenue, 0) - e.december) / nullif(e.december, 0) AS var_mom_pct,
       crecimiento_ytd_pct AS var_yoy_pct
FROM years y LEFT JOIN years e ON e.anio = y.anio - 1
