WITH records AS (
    SELECT id_linea,
           [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(texto || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS v
    FROM lineas_csv
    WHERE tabla = 'dim_producto' AND nro_linea > 1 AND regexp_full_match(texto || ',', '(("([^"]|"")*"|[^",]*),){6}')
)
SELECT v[1] AS id_producto, v[2] AS nombre, v[3] AS categoria, v[4] AS subcategoria,
       try_cast(v[5] AS DECIMAL(12, 2)) AS precio_lista, try_cast(v[6] AS DECIMAL(12, 2)) AS costo, id_linea
FROM records
WHERE length(v[1]) <= 6
  AND coalesce(length(v[2]), 0) <= 100 AND coalesce(length(v[3]), 0) <= 30 AND coalesce(length(v[4]), 0) <= 30
  AND (v[5] IS NULL OR (regexp_full_match(v[5], '-?[0-9]+(\.[0-9]+)?') AND precio_lista IS NOT NULL))
  AND (v[6] IS NULL OR (regexp_full_match(v[6], '-?[0-9]+(\.[0-9]+)?') AND costo IS NOT NULL))
QUALIFY id_linea = max(id_linea) OVER (PARTITION BY v[1])
