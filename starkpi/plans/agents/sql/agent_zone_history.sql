WITH months AS (
    SELECT id_agente, strftime(fecha, '%Y-%m') AS anio_mes, zona, count(*) AS sales
    FROM fact_ventas WHERE fecha IS NOT NULL AND zona IS NOT NULL
    GROUP BY 1, 2, 3
), main AS (
    FROM months QUALIFY row_number() OVER (PARTITION BY id_agente, anio_mes ORDER BY sales DESC, zona) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY id_agente ORDER BY anio_mes)
              - row_number() OVER (PARTITION BY id_agente, zona ORDER BY anio_mes) AS run
    FROM main
), stints AS (
    SELECT id_agente, zona, min(anio_mes) AS desde, max(anio_mes) AS hasta, sum(sales)::BIGINT AS ventas
    FROM runs GROUP BY id_agente, zona, run
)
SELECT id_agente, row_number() OVER (PARTITION BY id_agente ORDER BY desde)::INT AS etapa, s.zona, desde, hasta, ventas,
       hasta = max(hasta) OVER (PARTITION BY id_agente) AS vigente,
       vigente AND s.zona IS DISTINCT FROM a.zona AS desactualizado
FROM stints s JOIN dim_agente a USING (id_agente)
