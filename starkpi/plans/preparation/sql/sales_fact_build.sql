WITH priced AS (
    SELECT l.*, a.zona,
           CASE WHEN cantidad >= 20 THEN 0.15 WHEN cantidad >= 10 THEN 0.10 WHEN cantidad >= 5 THEN 0.05
                ELSE 0.00 END AS discount,
           precio_lista::DECIMAL(20, 2) * (1.00 - discount) * coalesce(factor_precio, 1.0) AS price
    FROM (SELECT DISTINCT * FROM lineas_pedido) l
    LEFT JOIN dim_producto USING (id_producto)
    LEFT JOIN dim_agente a USING (id_agente)
)
SELECT id_venta, fecha, id_cliente, id_producto, id_agente, zona, cantidad,
       try_cast(round(price, 2) AS DECIMAL(12, 2)) AS precio_unitario,
       discount::DECIMAL(5, 2) AS descuento_pct,
       try_cast(round(price * cantidad, 2) AS DECIMAL(14, 2)) AS monto_total,
       tipo_pago, estado
FROM priced
