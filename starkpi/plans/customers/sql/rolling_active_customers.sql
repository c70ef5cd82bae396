WITH covered AS (
    SELECT segmento, id_cliente, revenue, fecha + unnest(range(90))::INT AS fecha
    FROM (
        SELECT segmento, id_cliente, fecha, sum(monto_total) AS revenue
        FROM fact_ventas JOIN dim_cliente USING (id_cliente)
        WHERE estado = 'Completada'
        GROUP BY ALL
    )
    UNION ALL
    SELECT segmento, NULL, NULL, unnest((SELECT list(fecha) FROM dim_calendario))
    FROM (SELECT DISTINCT segmento FROM dim_cliente)
)
SELECT fecha, segmento, count(DISTINCT id_cliente) AS clientes_activos, sum(revenue)::DECIMAL(28, 2) AS ventas_90d
FROM covered SEMI JOIN dim_calendario USING (fecha)
GROUP BY fecha, segmento
