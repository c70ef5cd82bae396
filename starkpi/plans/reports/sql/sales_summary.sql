SELECT sum(monto_total)::DECIMAL(28, 0) AS ventas_total,
       count(*) AS transacciones,
       ((sum((monto_total * 100)::BIGINT) // count(monto_total))::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 0)
           AS ticket_promedio,
       (sum(monto_total) FILTER (year(fecha) < 2024))::DECIMAL(28, 0) AS ventas_antes,
       (sum(monto_total) FILTER (year(fecha) >= 2024))::DECIMAL(28, 0) AS ventas_desde
FROM fact_ventas
WHERE estado = 'Completada'
