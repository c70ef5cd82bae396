WITH members AS (
    SELECT 'dim_cliente' AS tabla, id_cliente AS clave,
           CASE segmento WHEN 'Premium' THEN 4.5 WHEN 'B2B' THEN 2 WHEN 'B2C' THEN 1 ELSE 0 END::DOUBLE AS factor
    FROM dim_cliente
    UNION ALL
    SELECT 'dim_producto', id_producto,
           CASE categoria WHEN 'Consumibles' THEN 4 WHEN 'Papelería' THEN 3.5 WHEN 'Tecnología' THEN 2
                          WHEN 'Equipamiento' THEN 1.5 WHEN 'Mobiliario' THEN 1 ELSE 0 END
    FROM dim_producto
)
SELECT *, factor / nullif(sum(factor) OVER (PARTITION BY tabla), 0) AS peso FROM members
