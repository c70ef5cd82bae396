-- Amounts are in cents. A quotient is cut off one place beyond its rounding, which keeps halves exact.
WITH months AS (
    SELECT date_trunc('month', fecha) AS start, sum((monto_total * 100)::BIGINT) AS cents
    FROM fact_ventas
    WHERE estado = 'Completada'
    GROUP BY start
), built_up AS (
    SELECT *, (SELECT sum(cents) FROM months e WHERE e.start BETWEEN date_trunc('year', m.start) AND m.start) AS ytd
    FROM months m
)
SELECT month(n.start)::INT AS mes,
       (n.cents::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 0) AS ventas_2024,
       (b.cents::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 0) AS ventas_2023,
       (((n.cents - b.cents) * 100000 // nullif(b.cents, 0))::DECIMAL(30, 0) * 0.001)::DECIMAL(28, 2)
           AS crecimiento_mes_pct,
       (n.ytd::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 0) AS ytd_2024,
       (b.ytd::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 0) AS ytd_2023,
       (((n.ytd - b.ytd) * 100000 // nullif(b.ytd, 0))::DECIMAL(30, 0) * 0.001)::DECIMAL(28, 2)
           AS crecimiento_ytd_pct
FROM built_up n LEFT JOIN built_up b ON b.start = n.start - INTERVAL 1 YEAR
WHERE year(n.start) = 2024
ORDER BY mes
