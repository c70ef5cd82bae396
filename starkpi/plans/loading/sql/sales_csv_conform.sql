WITH records AS (
    SELECT id_linea,
           regexp_full_match(texto || ',', '(("([^"]|"")*"|[^",]*),){12}') AS well_formed,
           [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(texto || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS v,
           [if(regexp_full_match(f, '-?[0-9]+(\.[0-9]+)?'), f, NULL) FOR f IN v] AS numbers
    FROM lineas_csv
    WHERE tabla = 'fact_ventas' AND nro_linea > 1
), typed AS (
    SELECT *, {
        id_venta: v[1],
        fecha: if(regexp_full_match(v[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND v[2] > '0001', try_cast(v[2] AS DATE), NULL),
        id_cliente: v[3], id_producto: v[4], id_agente: v[5], zona: v[6],
        cantidad: if(contains(v[7], '.'), NULL, try_cast(numbers[7] AS SMALLINT)),
        precio_unitario: try_cast(numbers[8] AS DECIMAL(12, 2)),
        descuento_pct: try_cast(numbers[9] AS DECIMAL(5, 2)),
        monto_total: try_cast(numbers[10] AS DECIMAL(14, 2)),
        tipo_pago: v[11], estado: v[12]
    } AS sale
    FROM records
), judged AS (
    SELECT id_linea,
           CASE WHEN NOT well_formed THEN ['formato']
                WHEN v[1] IS NULL THEN ['clave', 'id_venta']
                WHEN v[2] IS NOT NULL AND sale.fecha IS NULL THEN ['tipo', 'fecha']
                WHEN v[7] IS NOT NULL AND sale.cantidad IS NULL THEN ['tipo', 'cantidad']
                WHEN v[8] IS NOT NULL AND sale.precio_unitario IS NULL THEN ['tipo', 'precio_unitario']
                WHEN v[9] IS NOT NULL AND sale.descuento_pct IS NULL THEN ['tipo', 'descuento_pct']
                WHEN v[10] IS NOT NULL AND sale.monto_total IS NULL THEN ['tipo', 'monto_total']
                WHEN length(v[1]) > 9 THEN ['largo', 'id_venta']
                WHEN length(v[3]) > 8 THEN ['largo', 'id_cliente']
                WHEN length(v[4]) > 6 THEN ['largo', 'id_producto']
                WHEN length(v[5]) > 6 THEN ['largo', 'id_agente']
                WHEN length(v[6]) > 30 THEN ['largo', 'zona']
                WHEN length(v[11]) > 25 THEN ['largo', 'tipo_pago']
                WHEN length(v[12]) > 12 THEN ['largo', 'estado'] END AS fault,
           if(fault IS NULL, sale, NULL) AS accepted
    FROM typed
)
SELECT id_linea, fault[1] AS motivo, fault[2] AS columna, accepted.* FROM judged
