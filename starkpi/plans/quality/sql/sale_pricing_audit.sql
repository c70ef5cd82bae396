WITH checked AS (
    SELECT id_venta, monto_total,
           descuento_pct <> 0.05 * ((cantidad >= 5)::INT + (cantidad >= 10)::INT + (cantidad >= 20)::INT) AS descuento,
           abs(precio_unitario - precio_lista::DECIMAL(24, 2) * (1 - descuento_pct))
               > 0.05 * abs(precio_lista::DECIMAL(24, 2) * (1 - descuento_pct)) + 0.005 AS precio,
           abs(monto_total - cantidad * precio_unitario::DECIMAL(24, 2)) > 0.005 * (abs(cantidad::INT) + 1) AS monto,
           s.zona <> a.zona AS zona
    FROM fact_ventas s LEFT JOIN dim_producto USING (id_producto) LEFT JOIN dim_agente a USING (id_agente)
)
SELECT id_venta, regla, monto_total
FROM checked UNPIVOT (broken FOR regla IN (descuento, precio, monto, zona))
WHERE broken
