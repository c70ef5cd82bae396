WITH sales AS (
    FROM fact_ventas WHERE estado = 'Completada'
), matched AS (
    SELECT r.id_venta, r.id_cliente, r.id_producto, r.fecha, -r.cantidad::BIGINT AS unidades_devueltas,
           -r.monto_total::DECIMAL(28, 2) AS monto_devuelto, max(s.fecha) FILTER (s.cantidad > 0) AS ultima_compra,
           sum(s.cantidad)::BIGINT AS saldo
    FROM sales r LEFT JOIN sales s ON s.id_cliente = r.id_cliente AND s.id_producto = r.id_producto AND s.fecha <= r.fecha
    WHERE r.cantidad < 0
    GROUP BY ALL
)
SELECT *, (fecha - ultima_compra)::INT AS dias_desde_compra, coalesce(saldo < 0, true) AS sin_respaldo,
       CASE WHEN id_cliente IS NULL THEN 'sin_cliente' WHEN id_producto IS NULL THEN 'sin_producto'
            WHEN fecha IS NULL THEN 'sin_fecha' WHEN ultima_compra IS NULL THEN 'sin_compra'
            WHEN saldo < 0 THEN 'excede_compras' END AS motivo
FROM matched
