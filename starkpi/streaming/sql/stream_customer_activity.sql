SELECT id_cliente, count(*) AS frecuencia, sum(monto_total)::DECIMAL(28, 2) AS valor_total,
       min(fecha) AS primera_compra, max(fecha) AS ultima_compra,
       count(DISTINCT date_trunc('month', fecha))::INT AS meses_activos
FROM fact_ventas
WHERE estado = 'Completada' AND id_cliente IS NOT NULL
GROUP BY id_cliente
