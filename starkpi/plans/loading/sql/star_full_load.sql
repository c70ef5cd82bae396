WITH sales AS (
    SELECT fecha, estado,
           try_cast(round(precio_lista::DECIMAL(20, 2) * coalesce(factor_precio, 1.0) * cantidad
               * CASE WHEN cantidad >= 20 THEN 0.85 WHEN cantidad >= 10 THEN 0.90 WHEN cantidad >= 5 THEN 0.95
                      ELSE 1.00 END, 2) AS DECIMAL(14, 2)) AS amount
    FROM (SELECT DISTINCT * FROM lineas_pedido) LEFT JOIN dim_producto USING (id_producto)
)
SELECT DATE '2025-01-01' - DATE '2023-01-01' AS filas_calendario,
       (SELECT count(*) FROM dim_cliente) AS filas_cliente,
       (SELECT count(*) FROM dim_producto) AS filas_producto,
       (SELECT count(*) FROM dim_agente) AS filas_agente,
       (SELECT count(*) FROM sales) AS filas_ventas,
       sum(amount)::DECIMAL(28, 0) AS ventas_total,
       count(*) AS transacciones,
       ((sum((amount * 100)::BIGINT) // count(amount))::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 0) AS ticket_promedio,
       (sum(amount) FILTER (year(fecha) < 2024))::DECIMAL(28, 0) AS ventas_antes,
       (sum(amount) FILTER (year(fecha) >= 2024))::DECIMAL(28, 0) AS ventas_desde
FROM sales
WHERE estado = 'Completada'
