WITH versions AS (
    SELECT *, strftime(fecha, '%Y-%m') AS anio_mes FROM (FROM novedades_venta UNION ALL BY NAME FROM fact_ventas)
), old_state AS (
    SELECT * FROM versions WHERE emitida IS NULL OR emitida < DATE '2024-12-01'
    QUALIFY row_number() OVER (PARTITION BY id_venta ORDER BY emitida DESC NULLS LAST, id_novedad DESC) = 1
        AND operacion IS DISTINCT FROM 'baja'
), new_state AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (PARTITION BY id_venta ORDER BY emitida DESC NULLS LAST, id_novedad DESC) = 1
        AND operacion IS DISTINCT FROM 'baja'
), touched AS (
    SELECT coalesce(anio_mes, '')
    FROM (FROM old_state UNION ALL FROM new_state)
    WHERE id_venta IN (SELECT id_venta FROM novedades_venta WHERE emitida >= DATE '2024-12-01')
)
SELECT anio_mes, zona, sum(monto_total)::DECIMAL(28, 2) AS total_ventas, count(*) AS transacciones,
       count(DISTINCT id_cliente) AS clientes_unicos, coalesce(anio_mes, '') IN (FROM touched) AS recalculado
FROM new_state
WHERE estado = 'Completada'
GROUP BY anio_mes, zona
