WITH sold AS (
    SELECT anio, sum(monto_total)::DECIMAL(28, 2) AS revenue, coalesce(sum(cantidad * costo), 0) AS cost
    FROM (FROM fact_ventas WHERE estado = 'Completada')
    LEFT JOIN dim_producto USING (id_producto)
    FULL JOIN dim_calendario USING (fecha)
    GROUP BY anio
)
SELECT y.anio::INT AS anio, y.revenue AS total_ventas,
       (coalesce(y.revenue, 0) - e.revenue) / nullif(e.revenue, 0) AS var_yoy_pct,
       (y.revenue - y.cost) / nullif(y.revenue, 0) AS margen_pct
FROM sold y LEFT JOIN sold e ON e.anio = y.anio - 1
WHERE y.revenue IS NOT NULL OR e.revenue <> 0
