WITH incoming AS (
    SELECT tabla,
           nullif(if(texto LIKE '"%', replace(regexp_extract(texto, '^"((?:[^"]|"")*)",', 1), '""', '"'),
                     split_part(texto, ',', 1)), '') AS clave
    FROM lineas_csv
    WHERE nro_linea > 1
      AND CASE WHEN tabla = 'fact_ventas'
               THEN regexp_full_match(texto || ',', '(("([^"]|"")*"|[^",]*),){12}')
               WHEN tabla IN ('dim_cliente', 'dim_producto', 'dim_agente')
               THEN regexp_full_match(texto || ',', '(("([^"]|"")*"|[^",]*),){6}') END
    UNION ALL
    SELECT 'lineas_pedido', id_venta FROM lineas_pedido
)
SELECT tabla, clave, count(*) AS filas, if(clave IS NULL, 'nula', 'repetida') AS motivo
FROM incoming
GROUP BY tabla, clave
HAVING clave IS NULL OR count(*) > 1
