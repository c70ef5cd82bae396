WITH sold AS (
    SELECT anio_mes, anio, mes, sum(monto_total)::DECIMAL(28, 2) AS revenue
    FROM (FROM fact_ventas WHERE estado = 'Completada') FULL JOIN dim_calendario USING (fecha)
    GROUP BY ALL
)
SELECT m.anio_mes, m.revenue AS total_ventas, e.revenue AS ventas_anio_anterior
FROM sold m LEFT JOIN sold e ON e.anio = m.anio - 1 AND e.mes = m.mes
WHERE coalesce(m.revenue, e.revenue) IS NOT NULL
