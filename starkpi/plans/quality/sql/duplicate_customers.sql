SELECT id_cliente, nombre, ciudad, fecha_alta,
       first_value(id_cliente) OVER (alike ORDER BY fecha_alta NULLS LAST, id_cliente) AS id_principal,
       count(*) OVER alike AS cuentas
FROM dim_cliente
WHERE trim(nombre, ' ') <> '' AND trim(ciudad, ' ') <> ''
WINDOW alike AS (PARTITION BY lower(strip_accents(trim(nombre, ' '))), lower(strip_accents(trim(ciudad, ' '))))
QUALIFY cuentas > 1
