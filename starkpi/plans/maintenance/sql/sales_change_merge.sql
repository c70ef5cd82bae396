SELECT * FROM fact_ventas ANTI JOIN novedades_venta USING (id_venta)
UNION ALL
SELECT * EXCLUDE (id_novedad, emitida, operacion)
FROM novedades_venta
QUALIFY row_number() OVER (PARTITION BY id_venta ORDER BY emitida DESC, id_novedad DESC) = 1 AND operacion <> 'baja'
