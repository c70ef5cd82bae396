SELECT *
FROM (
    SELECT id_venta, 'fecha' AS columna, fecha::VARCHAR AS valor, monto_total
    FROM fact_ventas ANTI JOIN dim_calendario USING (fecha)
    UNION ALL
    SELECT id_venta, 'id_cliente', id_cliente, monto_total FROM fact_ventas ANTI JOIN dim_cliente USING (id_cliente)
    UNION ALL
    SELECT id_venta, 'id_producto', id_producto, monto_total FROM fact_ventas ANTI JOIN dim_producto USING (id_producto)
    UNION ALL
    SELECT id_venta, 'id_agente', id_agente, monto_total FROM fact_ventas ANTI JOIN dim_agente USING (id_agente)
)
WHERE valor IS NOT NULL
