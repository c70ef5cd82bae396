WITH records AS (
    SELECT id_linea,
           [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(texto || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS v
    FROM lineas_csv
    WHERE tabla = 'dim_cliente' AND nro_linea > 1 AND regexp_full_match(texto || ',', '(("([^"]|"")*"|[^",]*),){6}')
), delivered AS (
    SELECT v[1] AS id_cliente, v[2] AS nombre, v[3] AS segmento, v[4] AS ciudad, v[5] AS region,
           try_cast(v[6] AS DATE) AS fecha_alta
    FROM records
    WHERE length(v[1]) <= 8 AND coalesce(length(v[2]), 0) <= 150 AND coalesce(length(v[3]), 0) <= 15
      AND coalesce(length(v[4]), 0) <= 50 AND coalesce(length(v[5]), 0) <= 20
      AND (v[6] IS NULL OR (regexp_full_match(v[6], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND year(fecha_alta) > 0))
    QUALIFY id_linea = max(id_linea) OVER (PARTITION BY v[1])
), changed AS (
    SELECT * FROM delivered EXCEPT SELECT * FROM dim_cliente
)
SELECT *, if(id_cliente IN (SELECT id_cliente FROM dim_cliente), 'modificado', 'nuevo') AS accion FROM changed
UNION ALL
SELECT *, 'igual' FROM dim_cliente ANTI JOIN changed USING (id_cliente)
