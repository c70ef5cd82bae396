WITH deciding AS (
    FROM novedades_venta QUALIFY row_number() OVER (PARTITION BY id_venta ORDER BY emitida DESC, id_novedad DESC) = 1
), causes AS (
    SELECT d.id_venta,
           CASE WHEN operacion = 'baja' THEN 'baja'
                WHEN s.id_venta IS NULL THEN 'alta'
                WHEN strftime(s.fecha, '%Y-%m') IS DISTINCT FROM strftime(d.fecha, '%Y-%m') THEN 'mes'
                WHEN s.estado IS DISTINCT FROM d.estado THEN 'estado'
                ELSE 'monto' END AS cause
    FROM deciding d LEFT JOIN fact_ventas s ON s.id_venta = d.id_venta
), states AS (
    SELECT -1 AS side, id_venta, fecha, estado, monto_total FROM fact_ventas
    UNION ALL
    SELECT 1, id_venta, fecha, estado, monto_total FROM fact_ventas ANTI JOIN deciding USING (id_venta)
    UNION ALL
    SELECT 1, id_venta, fecha, estado, monto_total FROM deciding WHERE operacion <> 'baja'
)
SELECT strftime(fecha, '%Y-%m') AS anio_mes,
       sum(if(side = -1, monto_total, 0))::DECIMAL(28, 2) AS ventas_antes,
       sum(if(cause = 'baja', side * monto_total, 0))::DECIMAL(28, 2) AS bajas,
       sum(if(cause = 'alta', side * monto_total, 0))::DECIMAL(28, 2) AS altas,
       sum(if(cause = 'mes', side * monto_total, 0))::DECIMAL(28, 2) AS cambios_de_mes,
       sum(if(cause = 'estado', side * monto_total, 0))::DECIMAL(28, 2) AS cambios_de_estado,
       sum(if(cause = 'monto', side * monto_total, 0))::DECIMAL(28, 2) AS cambios_de_monto,
       sum(if(side = 1, monto_total, 0))::DECIMAL(28, 2) AS ventas_despues
FROM states LEFT JOIN causes USING (id_venta)
WHERE estado = 'Completada' AND monto_total IS NOT NULL
GROUP BY 1
