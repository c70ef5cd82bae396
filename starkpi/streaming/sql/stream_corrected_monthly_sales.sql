WITH surviving AS (
    SELECT * FROM (FROM novedades_venta UNION ALL BY NAME FROM fact_ventas)
    QUALIFY row_number() OVER (PARTITION BY id_venta ORDER BY emitida DESC NULLS LAST, id_novedad DESC) = 1
        AND operacion IS DISTINCT FROM 'baja'
)
SELECT strftime(fecha, '%Y-%m') AS anio_mes, zona, sum(monto_total)::DECIMAL(28, 2) AS total_ventas,
       sum(cantidad)::BIGINT AS unidades, count(*) AS transacciones
FROM surviving
WHERE estado = 'Completada'
GROUP BY ALL
