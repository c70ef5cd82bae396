-- Each delivered column is declared by its type, or by its width if it is text.
WITH declared (tabla, kinds) AS (
    VALUES ('fact_ventas', ['9', 'date', '8', '6', '6', '30', 'smallint', '12,2', '5,2', '14,2', '25', '12']),
           ('dim_cliente', ['8', '150', '15', '50', '20', 'date']),
           ('dim_producto', ['6', '100', '30', '30', '12,2', '12,2']),
           ('dim_agente', ['6', '100', '30', '100', '12,2', 'date'])
), records AS (
    SELECT id_linea, tabla, kinds,
           [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(texto || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM lineas_csv JOIN declared USING (tabla)
    WHERE nro_linea > 1 AND regexp_full_match(texto || ',', '(("([^"]|"")*"|[^",]*),)*')
), faulty AS (
    SELECT id_linea FROM (SELECT id_linea, unnest(fields) AS v, unnest(kinds) AS kind FROM records)
    WHERE v IS NOT NULL AND (
        CASE kind WHEN 'date' THEN NOT regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                   OR v LIKE '0000%' OR try_cast(v AS DATE) IS NULL
                  WHEN 'smallint' THEN NOT regexp_full_match(v, '-?[0-9]+') OR try_cast(v AS SMALLINT) IS NULL
                  WHEN '5,2' THEN try_cast(v AS DECIMAL(5, 2)) IS NULL
                  WHEN '12,2' THEN try_cast(v AS DECIMAL(12, 2)) IS NULL
                  WHEN '14,2' THEN try_cast(v AS DECIMAL(14, 2)) IS NULL
                  ELSE length(v) > try_cast(kind AS INT) END
        OR (kind LIKE '%,2' AND NOT regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?')))
), loaded AS (
    SELECT tabla, fields AS v FROM records ANTI JOIN faulty USING (id_linea)
    WHERE len(fields) = len(kinds) AND fields[1] IS NOT NULL
    QUALIFY id_linea = max(id_linea) OVER (PARTITION BY tabla, fields[1])
), customers AS (
    SELECT v[1] AS id FROM loaded WHERE tabla = 'dim_cliente' UNION SELECT id_cliente FROM dim_cliente
), products AS (
    SELECT DISTINCT ON (id) * FROM (
        SELECT v[1] AS id, try_cast(v[5] AS DECIMAL(12, 2)) AS precio_lista, try_cast(v[6] AS DECIMAL(12, 2)) AS costo,
               1 AS step
        FROM loaded WHERE tabla = 'dim_producto'
        UNION ALL SELECT id_producto, precio_lista, costo, 0 FROM dim_producto
    ) ORDER BY step DESC
), agents AS (
    SELECT v[1] AS id FROM loaded WHERE tabla = 'dim_agente' UNION SELECT id_agente FROM dim_agente
), offers AS (
    SELECT *, 0 AS step, 'fact_ventas' AS origen FROM fact_ventas
    UNION ALL BY NAME
    SELECT v[1] AS id_venta, try_cast(v[2] AS DATE) AS fecha, v[3] AS id_cliente, v[4] AS id_producto,
           v[5] AS id_agente, try_cast(v[7] AS SMALLINT) AS cantidad, try_cast(v[10] AS DECIMAL(14, 2)) AS monto_total,
           v[12] AS estado, 1 AS step, 'lineas_csv' AS origen
    FROM loaded WHERE tabla = 'fact_ventas'
    UNION ALL BY NAME
    SELECT l.*, 2 AS step, 'lineas_pedido' AS origen,
           try_cast(round(precio_lista::DECIMAL(20, 2) * coalesce(factor_precio, 1.0) * cantidad
                          * CASE WHEN cantidad >= 20 THEN 0.85 WHEN cantidad >= 10 THEN 0.90
                                 WHEN cantidad >= 5 THEN 0.95 ELSE 1.00 END, 2) AS DECIMAL(14, 2)) AS monto_total
    FROM lineas_pedido l LEFT JOIN products ON id = id_producto
    UNION ALL BY NAME
    SELECT *, 3 AS step, 'novedades_venta' AS origen FROM novedades_venta
), sales AS (
    FROM offers
    QUALIFY row_number() OVER (PARTITION BY id_venta ORDER BY step DESC, emitida DESC, id_novedad DESC) = 1
        AND operacion IS DISTINCT FROM 'baja'
)
SELECT origen, strftime(s.fecha, '%Y-%m') AS anio_mes, count(*) AS filas,
       count(*) FILTER (s.fecha IS DISTINCT FROM d.fecha OR id_cliente IS DISTINCT FROM c.id
                        OR id_producto IS DISTINCT FROM p.id OR id_agente IS DISTINCT FROM a.id) AS huerfanas,
       (sum(monto_total) FILTER (estado = 'Completada'))::DECIMAL(28, 2) AS total_ventas,
       (sum(cantidad * costo) FILTER (estado = 'Completada'))::DECIMAL(28, 2) AS costo_total
FROM sales s
LEFT JOIN dim_calendario d ON d.fecha = s.fecha
LEFT JOIN customers c ON c.id = id_cliente
LEFT JOIN products p ON p.id = id_producto
LEFT JOIN agents a ON a.id = id_agente
GROUP BY 1, 2
