WITH fields AS (
    SELECT 'dim_calendario' AS tabla, [*COLUMNS(*)] AS texts,
           concat(trimestre_label, nombre_mes, dia_semana, anio_mes) AS text, 0 AS amount
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_calendario)
    UNION ALL
    SELECT 'dim_agente', [*COLUMNS(*)], concat(id_agente, nombre, zona, gerente), target_mensual::DECIMAL(28, 2)
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_agente)
    UNION ALL
    SELECT 'dim_producto', [*COLUMNS(*)], concat(id_producto, nombre, categoria, subcategoria),
           list_sum([precio_lista, costo]::DECIMAL(28, 2)[])
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_producto)
    UNION ALL
    SELECT 'dim_cliente', [*COLUMNS(*)], concat(id_cliente, nombre, segmento, ciudad, region), 0
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_cliente)
    UNION ALL
    SELECT 'fact_ventas', [*COLUMNS(*)], concat(id_venta, id_cliente, id_producto, id_agente, zona, tipo_pago, estado),
           list_sum([precio_unitario, descuento_pct, monto_total]::DECIMAL(28, 2)[])
    FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_ventas)
)
SELECT tabla, count(texts) AS filas,
       coalesce(sum(len(texts) - list_count(texts)), 0)::BIGINT AS nulos,
       coalesce(sum(length(text)), 0)::BIGINT AS caracteres,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS importe
FROM (SELECT unnest(['dim_calendario', 'dim_agente', 'dim_producto', 'dim_cliente', 'fact_ventas']) AS tabla)
LEFT JOIN (SELECT * REPLACE ([nullif(t, '') FOR t IN texts] AS texts) FROM fields) USING (tabla)
GROUP BY tabla
