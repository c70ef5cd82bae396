WITH roles AS (
    SELECT unnest(['AMBA', 'Centro', 'NOA_NEA', 'Patagonia_Cuyo', 'Gerencia_General']) AS rol
), entries AS (
    SELECT rol, nombre, monto_total, NULL AS target
    FROM roles
    JOIN fact_ventas s ON rol = 'Gerencia_General' OR list_contains(string_split(rol, '_'), s.zona)
    LEFT JOIN dim_agente USING (id_agente)
    WHERE estado = 'Completada'
    UNION ALL
    SELECT unnest((SELECT list(rol) FROM roles)), nombre, NULL, target_mensual FROM dim_agente
)
SELECT rol, nombre, sum(monto_total)::DECIMAL(28, 2) AS total_ventas, avg(target) AS target_mensual,
       sum(monto_total) / (SELECT nullif(count(DISTINCT anio_mes), 0) FROM dim_calendario) / nullif(avg(target), 0)
           AS cumplimiento,
       (dense_rank() OVER (PARTITION BY rol ORDER BY coalesce(sum(monto_total), 0) DESC))::INT AS ranking
FROM entries
GROUP BY rol, nombre
