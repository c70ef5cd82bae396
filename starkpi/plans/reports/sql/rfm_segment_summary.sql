-- A quotient is cut off one place beyond its rounding, which keeps halves exact.
WITH buyers AS (
    SELECT id_cliente, count(*) AS sales, sum(monto_total)::HUGEINT AS worth,
           max(max(fecha)) OVER () - max(fecha) AS idle
    FROM fact_ventas
    WHERE estado = 'Completada'
    GROUP BY id_cliente
), tiled AS (
    SELECT *,
           ntile(4) OVER (ORDER BY idle NULLS FIRST, id_cliente) AS r,
           ntile(4) OVER (ORDER BY sales DESC, id_cliente) AS f,
           ntile(4) OVER (ORDER BY worth DESC NULLS LAST, id_cliente) AS v
    FROM buyers SEMI JOIN dim_cliente USING (id_cliente)
)
SELECT CASE WHEN greatest(r, f, v) = 1 THEN 'Champions'
            WHEN greatest(r, v) <= 2 THEN 'Leales de Alto Valor'
            WHEN r = 1 AND f >= 3 THEN 'Nuevos Prometedores'
            WHEN least(r, f) >= 3 THEN 'En Riesgo'
            WHEN r = 4 THEN 'Perdidos'
            ELSE 'Potenciales' END AS segmento_rfm,
       count(*) AS cantidad_clientes,
       ((sum(worth) * 10 // count(worth))::DECIMAL(30, 0) * 0.1)::DECIMAL(28, 0) AS valor_prom,
       ((sum(sales) * 100 // count(*))::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 1) AS frecuencia_prom,
       ((sum(idle) * 10 // count(idle))::DECIMAL(30, 0) * 0.1)::DECIMAL(28, 0) AS dias_inactividad_prom,
       sum(worth)::DECIMAL(28, 0) AS valor_total_segmento,
       ((sum(worth) * 100000 // (SELECT nullif(sum(worth), 0) FROM tiled))::DECIMAL(30, 0) * 0.001)::DECIMAL(28, 2)
           AS share_revenue_pct
FROM tiled
GROUP BY segmento_rfm
