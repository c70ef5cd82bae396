-- Amounts are in cents. A quotient is cut off one place beyond its rounding, which keeps halves exact.
WITH sold AS (
    SELECT id_agente,
           sum((monto_total * 100)::BIGINT) AS cents,
           count(DISTINCT coalesce(strftime(fecha, '%Y-%m'), '')) FILTER (monto_total IS NOT NULL) AS months
    FROM fact_ventas
    WHERE estado = 'Completada'
    GROUP BY id_agente
), scored AS (
    SELECT dim_agente.*,
           (cents::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 0) AS total,
           ((cents // nullif(months, 0))::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 0) AS mean,
           (mean::HUGEINT * 10000000 // nullif((target_mensual * 100)::BIGINT, 0))::DECIMAL(30, 0) AS per_100000
    FROM sold JOIN dim_agente USING (id_agente)
)
SELECT id_agente, nombre AS agente, zona, gerente,
       total AS ventas_total, mean AS ventas_prom_mensual, target_mensual,
       (per_100000 * 0.001)::DECIMAL(28, 1) AS cumplimiento_pct,
       (rank() OVER (ORDER BY total DESC NULLS LAST))::INT AS ranking_general,
       (rank() OVER (PARTITION BY zona ORDER BY total DESC NULLS LAST))::INT AS ranking_en_zona,
       (dense_rank() OVER (ORDER BY round(per_100000 * 0.1) DESC NULLS LAST))::INT AS ranking_cumplimiento
FROM scored
