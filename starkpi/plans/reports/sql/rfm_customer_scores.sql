WITH buyers AS (
    SELECT id_cliente,
           count(*) AS frecuencia,
           sum(monto_total)::DECIMAL(28, 0) AS valor_total,
           ((sum((monto_total * 100)::BIGINT) // count(monto_total))::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 0)
               AS ticket_promedio,
           max(fecha) AS ultima_compra,
           (max(max(fecha)) OVER () - max(fecha))::INT AS dias_sin_comprar
    FROM fact_ventas
    WHERE estado = 'Completada'
    GROUP BY id_cliente
), tiled AS (
    SELECT *,
           ntile(4) OVER (ORDER BY dias_sin_comprar NULLS FIRST, id_cliente) AS r,
           ntile(4) OVER (ORDER BY frecuencia DESC, id_cliente) AS f,
           ntile(4) OVER (ORDER BY valor_total DESC NULLS LAST, id_cliente) AS v
    FROM buyers JOIN dim_cliente USING (id_cliente)
)
SELECT id_cliente, nombre, segmento, region, frecuencia, valor_total, ticket_promedio, ultima_compra,
       dias_sin_comprar, r::INT AS q_recencia, f::INT AS q_frecuencia, v::INT AS q_valor,
       CASE WHEN greatest(r, f, v) = 1 THEN 'Champions'
            WHEN greatest(r, v) <= 2 THEN 'Leales de Alto Valor'
            WHEN r = 1 AND f >= 3 THEN 'Nuevos Prometedores'
            WHEN least(r, f) >= 3 THEN 'En Riesgo'
            WHEN r = 4 THEN 'Perdidos'
            ELSE 'Potenciales' END AS segmento_rfm
FROM tiled
