SELECT sum(monto_total)::DECIMAL(28, 2) AS total_ventas,
       nullif(count(*), 0) AS transacciones,
       total_ventas / transacciones AS ticket_promedio,
       (total_ventas - coalesce(sum(cantidad * costo), 0)) / nullif(total_ventas, 0) AS margen_pct,
       nullif(count(DISTINCT [id_cliente]), 0) AS clientes_unicos
FROM fact_ventas LEFT JOIN dim_producto USING (id_producto)
WHERE estado = 'Completada'
