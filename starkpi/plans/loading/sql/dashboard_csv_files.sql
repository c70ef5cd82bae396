WITH files (archivo, cabecera) AS (
    VALUES ('DimCalendario.csv', 'fecha,anio,trimestre,trimestre_label,mes,nombre_mes,'
                || 'semana,dia,dia_semana_num,dia_semana,es_fin_semana,anio_mes'),
           ('DimCliente.csv', 'id_cliente,nombre,segmento,ciudad,region,fecha_alta'),
           ('DimProducto.csv', 'id_producto,nombre,categoria,subcategoria,precio_lista,costo'),
           ('DimAgente.csv', 'id_agente,nombre,zona,gerente,target_mensual,fecha_ingreso'),
           ('FactVentas.csv', 'id_venta,fecha,id_cliente,id_producto,id_agente,zona,'
                || 'cantidad,precio_unitario,descuento_pct,monto_total,tipo_pago,estado')
), fields (archivo, texts, amount) AS (
    SELECT 'DimCalendario.csv', [*COLUMNS(*)], 0
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_calendario)
    UNION ALL
    SELECT 'DimCliente.csv', [*COLUMNS(*)], 0
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_cliente)
    UNION ALL
    SELECT 'DimProducto.csv', [*COLUMNS(*)], list_sum([precio_lista, costo]::DECIMAL(28, 2)[])
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_producto)
    UNION ALL
    SELECT 'DimAgente.csv', [*COLUMNS(*)], list_sum([target_mensual]::DECIMAL(28, 2)[])
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_agente)
    UNION ALL
    SELECT 'FactVentas.csv', [*COLUMNS(*)], list_sum([precio_unitario, descuento_pct, monto_total]::DECIMAL(28, 2)[])
    FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_ventas)
)
SELECT archivo, cabecera, count(texts) AS filas, count(DISTINCT texts[1]) AS claves,
       coalesce(sum(len(texts) - list_count(texts)), 0)::BIGINT AS nulos,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS importe
FROM files LEFT JOIN (SELECT * REPLACE ([nullif(t, '') FOR t IN texts] AS texts) FROM fields) USING (archivo)
GROUP BY archivo, cabecera
