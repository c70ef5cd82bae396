-- Amounts are in cents. A quotient is cut off one place beyond its rounding, which keeps halves exact.
WITH months AS (
    SELECT anio_mes, nombre_mes, anio,
           sum((monto_total * 100)::BIGINT) AS cents,
           count(monto_total) AS amounts,
           count(*) AS transacciones,
           count(DISTINCT id_cliente) AS clientes_unicos,
           row_number() OVER (ORDER BY anio_mes) AS n
    FROM fact_ventas JOIN dim_calendario USING (fecha)
    WHERE estado = 'Completada'
    GROUP BY anio_mes, nombre_mes, anio
)
SELECT m.anio_mes, m.nombre_mes, m.anio::INT AS anio,
       (m.cents::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 0) AS ventas_total,
       m.transacciones, m.clientes_unicos,
       ((m.cents // nullif(m.amounts, 0))::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 0) AS ticket_promedio,
       (p.cents::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 0) AS mes_anterior,
       (((m.cents - p.cents) * 100000 // nullif(p.cents, 0))::DECIMAL(30, 0) * 0.001)::DECIMAL(28, 2)
           AS variacion_mom_pct,
       (((m.cents - y.cents) * 100000 // nullif(y.cents, 0))::DECIMAL(30, 0) * 0.001)::DECIMAL(28, 2)
           AS variacion_yoy_pct
FROM months m
LEFT JOIN months p ON p.n = m.n - 1
LEFT JOIN months y ON y.n = m.n - 12
ORDER BY m.anio_mes
