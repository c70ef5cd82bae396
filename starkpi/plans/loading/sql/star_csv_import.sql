-- Each column is declared by its type, or by its width if it is text.
WITH declared (tabla, kinds) AS (
    VALUES ('fact_ventas', ['9', 'date', '8', '6', '6', '30', 'smallint', '12,2', '5,2', '14,2', '25', '12']),
           ('dim_cliente', ['8', '150', '15', '50', '20', 'date']),
           ('dim_producto', ['6', '100', '30', '30', '12,2', '12,2']),
           ('dim_agente', ['6', '100', '30', '100', '12,2', 'date'])
), records AS (
    SELECT id_linea, archivo, tabla, kinds,
           [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(texto || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields,
           regexp_full_match(texto || ',', '(("([^"]|"")*"|[^",]*),)*') AND len(fields) = len(kinds) AS well_formed
    FROM lineas_csv JOIN declared USING (tabla)
    WHERE nro_linea > 1
), faults AS (
    SELECT id_linea,
           bool_or(CASE kind WHEN 'date' THEN NOT regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                              OR v LIKE '0000%' OR try_cast(v AS DATE) IS NULL
                             WHEN 'smallint' THEN NOT regexp_full_match(v, '-?[0-9]+') OR try_cast(v AS SMALLINT) IS NULL
                             WHEN '5,2' THEN try_cast(v AS DECIMAL(5, 2)) IS NULL
                             WHEN '12,2' THEN try_cast(v AS DECIMAL(12, 2)) IS NULL
                             WHEN '14,2' THEN try_cast(v AS DECIMAL(14, 2)) IS NULL END
                   OR (kind LIKE '%,2' AND NOT regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?'))) AS mistyped,
           bool_or(length(v) > try_cast(kind AS INT)) AS too_long
    FROM (SELECT id_linea, unnest(fields) AS v, unnest(kinds) AS kind FROM records)
    WHERE v IS NOT NULL
    GROUP BY id_linea
), judged AS (
    SELECT archivo, tabla,
           CASE WHEN NOT well_formed THEN 'formato' WHEN fields[1] IS NULL THEN 'clave'
                WHEN mistyped THEN 'tipo' WHEN too_long THEN 'largo' END AS fault,
           id_linea < max(id_linea) OVER (PARTITION BY tabla, fields[1], fault) AS superseded
    FROM records LEFT JOIN faults USING (id_linea)
)
SELECT archivo, tabla, coalesce(fault, if(superseded, 'repetida', 'cargada')) AS resultado, count(*) AS filas
FROM judged
GROUP BY ALL
