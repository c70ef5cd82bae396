SELECT id_venta, fecha, zona,
       CASE WHEN cantidad >= 20 THEN 0.15 WHEN cantidad >= 10 THEN 0.10 WHEN cantidad >= 5 THEN 0.05
            ELSE 0 END::DECIMAL(5, 2) AS descuento_pct,
       try_cast(round(precio_lista::DECIMAL(20, 2) * (1.00 - descuento_pct) * coalesce(factor_precio, 1.0) * cantidad, 2)
                AS DECIMAL(14, 2)) AS monto_total,
       if(monto_total IS NULL, 'cuarentena', 'ventas') AS destino
FROM (SELECT DISTINCT * FROM lineas_pedido)
LEFT JOIN dim_producto USING (id_producto)
LEFT JOIN dim_agente USING (id_agente)
