SELECT segmento, region, sum(monto_total)::DECIMAL(28, 2) AS total_ventas,
       count(DISTINCT [id_cliente]) AS clientes_unicos, total_ventas / count(*) AS ticket_promedio
FROM fact_ventas LEFT JOIN dim_cliente USING (id_cliente)
WHERE estado = 'Completada'
GROUP BY segmento, region
