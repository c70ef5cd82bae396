WITH contents AS (
    SELECT dense_rank() OVER (ORDER BY id_cliente, id_agente, fecha) AS basket, id_producto,
           count(*) OVER (PARTITION BY id_producto) AS baskets
    FROM fact_ventas
    WHERE estado = 'Completada' AND COLUMNS(['id_cliente', 'id_agente', 'fecha', 'id_producto']) IS NOT NULL
    GROUP BY id_cliente, id_agente, fecha, id_producto
)
SELECT a.id_producto AS producto_a, b.id_producto AS producto_b,
       count(*) AS canastas, a.baskets AS canastas_a, b.baskets AS canastas_b,
       canastas / a.baskets AS confianza_ab, canastas / b.baskets AS confianza_ba,
       canastas * (SELECT max(basket) FROM contents) / (a.baskets * b.baskets) AS lift
FROM contents a JOIN contents b ON a.basket = b.basket AND a.id_producto < b.id_producto
GROUP BY a.id_producto, b.id_producto, a.baskets, b.baskets
HAVING count(*) >= 3
