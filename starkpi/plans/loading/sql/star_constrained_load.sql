WITH members AS (
    SELECT 'dim_calendario' AS tabla, fecha::VARCHAR AS id,
           length(trimestre_label) > 3 OR length(nombre_mes) > 20 OR length(dia_semana) > 15
               OR length(anio_mes) > 7 AS too_long
    FROM dim_calendario
    UNION ALL
    SELECT 'dim_agente', id_agente,
           length(id_agente) > 6 OR length(nombre) > 100 OR length(zona) > 30 OR length(gerente) > 100
    FROM dim_agente
    UNION ALL
    SELECT 'dim_producto', id_producto,
           length(id_producto) > 6 OR length(nombre) > 100 OR length(categoria) > 30 OR length(subcategoria) > 30
    FROM dim_producto
    UNION ALL
    SELECT 'dim_cliente', id_cliente,
           length(id_cliente) > 8 OR length(nombre) > 150 OR length(segmento) > 15 OR length(ciudad) > 50
               OR length(region) > 20
    FROM dim_cliente
), loaded AS (
    SELECT tabla, id FROM members WHERE too_long IS NOT TRUE
), orphans AS (
    SELECT id_venta
    FROM (
        SELECT id_venta,
               unnest(['dim_calendario', 'dim_cliente', 'dim_producto', 'dim_agente']) AS tabla,
               unnest([fecha::VARCHAR, id_cliente, id_producto, id_agente]) AS id
        FROM fact_ventas
    ) ANTI JOIN loaded USING (tabla, id)
    WHERE id IS NOT NULL
), outcomes AS (
    SELECT tabla, if(too_long, 'largo', 'cargada') AS resultado FROM members
    UNION ALL
    SELECT 'fact_ventas',
           CASE WHEN length(id_venta) > 9 OR length(id_cliente) > 8 OR length(id_producto) > 6 OR length(id_agente) > 6
                     OR length(zona) > 30 OR length(tipo_pago) > 25 OR length(estado) > 12 THEN 'largo'
                WHEN id_venta IN (FROM orphans) THEN 'huerfana'
                ELSE 'cargada' END
    FROM fact_ventas
)
SELECT tabla, resultado, count(*) AS filas FROM outcomes GROUP BY ALL
