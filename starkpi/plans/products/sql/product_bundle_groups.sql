WITH RECURSIVE contents AS (
    SELECT dense_rank() OVER (ORDER BY id_cliente, id_agente, fecha) AS basket, id_producto,
           count(*) OVER (PARTITION BY id_producto) AS baskets
    FROM fact_ventas
    WHERE estado = 'Completada' AND COLUMNS(['id_cliente', 'id_agente', 'fecha', 'id_producto']) IS NOT NULL
    GROUP BY id_cliente, id_agente, fecha, id_producto
), links AS MATERIALIZED (
    SELECT a.id_producto AS here, b.id_producto AS there
    FROM contents a JOIN contents b ON a.basket = b.basket AND a.id_producto <> b.id_producto
    GROUP BY a.id_producto, b.id_producto, a.baskets, b.baskets
    HAVING count(*) >= 3 AND count(*) * 10 >= greatest(a.baskets, b.baskets)
), reach AS (
    SELECT DISTINCT id_producto, id_producto AS member FROM contents
    UNION
    SELECT id_producto, there FROM reach JOIN links ON here = member
)
SELECT id_producto, min(member) AS grupo, count(*) AS tamano,
       (SELECT count(*) FROM links WHERE here = id_producto) AS enlaces
FROM reach
GROUP BY id_producto
