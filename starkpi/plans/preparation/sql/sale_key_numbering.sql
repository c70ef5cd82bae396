SELECT id_venta, fecha, row_number() OVER (ORDER BY fecha NULLS LAST, id_venta) AS nro, printf('VT%06d', nro) AS clave
FROM (SELECT DISTINCT id_venta, fecha FROM lineas_pedido)
