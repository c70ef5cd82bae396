WITH sold AS (
    SELECT categoria, anio, mes, sum(monto_total) AS revenue
    FROM fact_ventas JOIN dim_calendario USING (fecha) LEFT JOIN dim_producto USING (id_producto)
    WHERE estado = 'Completada'
    GROUP BY ALL
), cells AS (
    SELECT m.anio_mes, categoria,
           sum(revenue) FILTER (s.anio = m.anio AND s.mes = m.mes) AS this_month,
           sum(revenue) FILTER (s.anio * 12 + s.mes = m.anio * 12 + m.mes - 1) AS month_ago,
           sum(revenue) FILTER (s.anio = m.anio - 1 AND s.mes = m.mes) AS year_ago,
           sum(revenue) FILTER (s.anio = m.anio AND s.mes <= m.mes) AS ytd,
           sum(revenue) FILTER (s.anio = m.anio - 1 AND s.mes <= m.mes) AS ytd_ago
    FROM (SELECT DISTINCT anio_mes, anio, mes FROM dim_calendario) m JOIN sold s ON s.anio <= m.anio
    GROUP BY ALL
)
SELECT anio_mes, categoria,
       this_month::DECIMAL(28, 2) AS total_ventas,
       month_ago::DECIMAL(28, 2) AS ventas_mes_anterior,
       year_ago::DECIMAL(28, 2) AS ventas_anio_anterior,
       coalesce(this_month - month_ago, this_month, -month_ago)::DECIMAL(28, 2) AS var_mom,
       var_mom / nullif(month_ago, 0) AS var_mom_pct,
       coalesce(this_month - year_ago, this_month, -year_ago)::DECIMAL(28, 2) AS var_yoy,
       var_yoy / nullif(year_ago, 0) AS var_yoy_pct,
       (coalesce(ytd, 0) - ytd_ago) / nullif(ytd_ago, 0) AS crecimiento_ytd_pct
FROM cells
WHERE coalesce(this_month, month_ago, year_ago, nullif(ytd_ago, 0)) IS NOT NULL
