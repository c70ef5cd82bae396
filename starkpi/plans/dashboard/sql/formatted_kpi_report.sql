-- Amounts are in cents, and the margin rate is in hundredths of a percent before it is rounded.
WITH months AS (
    SELECT anio_mes, count(*) AS sales,
           sum((monto_total * 100)::BIGINT) AS revenue, sum(cantidad * (costo * 100)::BIGINT) AS cost,
           coalesce(revenue - cost, revenue, -cost) AS margin
    FROM fact_ventas JOIN dim_calendario USING (fecha) LEFT JOIN dim_producto USING (id_producto)
    WHERE estado = 'Completada'
    GROUP BY anio_mes
), shown AS (
    SELECT anio_mes,
           [if(cents <= -50, '-$ ', '$ ') || replace(format('{:,}', ((abs(cents) + 50) // 100)::BIGINT), ',', '.')
            FOR cents IN [revenue, cost, margin, revenue // sales]] AS amounts,
           margin * 10000 // nullif(revenue, 0) AS rate,
           ((abs(rate) + 5) // 10)::BIGINT AS tenths
    FROM months
)
SELECT anio_mes, amounts[1] AS total_ventas, amounts[2] AS costo_total, amounts[3] AS margen_bruto,
       amounts[4] AS ticket_promedio,
       if(rate <= -5, '-', '') || replace(format('{:,}', tenths // 10), ',', '.') || ',' || (tenths % 10) || '%'
           AS margen_pct
FROM shown
