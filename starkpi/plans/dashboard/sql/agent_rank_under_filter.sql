WITH entries AS (
    SELECT anio, trimestre, nombre, monto_total
    FROM fact_ventas JOIN dim_calendario USING (fecha) LEFT JOIN dim_agente USING (id_agente)
    WHERE estado = 'Completada'
    UNION ALL
    SELECT unnest((SELECT list(DISTINCT {anio: anio, trimestre: trimestre}) FROM dim_calendario), recursive := true),
           nombre, NULL
    FROM dim_agente
), ranked AS (
    SELECT anio::INT AS anio, trimestre::INT AS trimestre, nombre, sum(monto_total)::DECIMAL(28, 2) AS total_ventas,
           (dense_rank() OVER (PARTITION BY anio, trimestre ORDER BY coalesce(sum(monto_total), 0) DESC))::INT AS ranking
    FROM entries
    GROUP BY anio, trimestre, nombre
)
SELECT * FROM ranked WHERE nombre IN (SELECT nombre FROM dim_agente WHERE year(fecha_ingreso) >= 2022)
