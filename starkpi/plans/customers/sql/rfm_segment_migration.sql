WITH tiled AS (
    SELECT closing, id_cliente,
           ntile(4) OVER (PARTITION BY closing ORDER BY max(fecha) DESC, id_cliente) AS r,
           ntile(4) OVER (PARTITION BY closing ORDER BY count(*) DESC, id_cliente) AS f,
           ntile(4) OVER (PARTITION BY closing ORDER BY round(sum(monto_total)) DESC NULLS LAST, id_cliente) AS v
    FROM fact_ventas
    SEMI JOIN dim_cliente USING (id_cliente)
    JOIN (VALUES (2023), (2024)) years (closing) ON year(fecha) <= closing
    WHERE estado = 'Completada'
    GROUP BY closing, id_cliente
), segmented AS (
    SELECT closing, id_cliente,
           CASE WHEN greatest(r, f, v) = 1 THEN 'Champions'
                WHEN greatest(r, v) <= 2 THEN 'Leales de Alto Valor'
                WHEN r = 1 AND f >= 3 THEN 'Nuevos Prometedores'
                WHEN least(r, f) >= 3 THEN 'En Riesgo'
                WHEN r = 4 THEN 'Perdidos'
                ELSE 'Potenciales' END AS segment
    FROM tiled
)
SELECT b.segment AS segmento_2023, a.segment AS segmento_2024, count(*) AS clientes,
       count(*) / sum(count(*)) OVER (PARTITION BY b.segment) AS proporcion
FROM (FROM segmented WHERE closing = 2024) a LEFT JOIN (FROM segmented WHERE closing = 2023) b USING (id_cliente)
GROUP BY b.segment, a.segment
