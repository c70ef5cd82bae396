WITH events AS (
    SELECT *, if(operacion = 'baja', NULL, to_json((fecha, id_cliente, id_producto, id_agente, zona, cantidad,
                 precio_unitario, descuento_pct, monto_total, tipo_pago, estado))::VARCHAR) AS state
    FROM (FROM novedades_venta UNION ALL BY NAME FROM fact_ventas)
    QUALIFY row_number() OVER (PARTITION BY id_venta, emitida ORDER BY id_novedad DESC) = 1
), turns AS (
    FROM events QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id_venta ORDER BY emitida NULLS FIRST)
)
SELECT * EXCLUDE (id_novedad, emitida, operacion, state), (count(state) OVER in_time)::INT AS version, id_novedad,
       emitida AS desde, lead(emitida) OVER in_time AS hasta
FROM turns
WINDOW in_time AS (PARTITION BY id_venta ORDER BY emitida NULLS FIRST)
QUALIFY state IS NOT NULL
