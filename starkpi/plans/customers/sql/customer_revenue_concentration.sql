WITH buyers AS (
    SELECT id_cliente, sum(monto_total)::DECIMAL(28, 2) AS total_ventas
    FROM fact_ventas SEMI JOIN dim_cliente USING (id_cliente)
    WHERE estado = 'Completada'
    GROUP BY id_cliente
    HAVING total_ventas > 0
)
SELECT *, row_number() OVER largest_first AS posicion,
       (sum(total_ventas) OVER largest_first)::DECIMAL(28, 2) AS ventas_acumuladas,
       ventas_acumuladas / sum(total_ventas) OVER () AS share_acumulado,
       CASE WHEN (ventas_acumuladas - total_ventas) * 100 < 80 * sum(total_ventas) OVER () THEN 'A'
            WHEN (ventas_acumuladas - total_ventas) * 100 < 95 * sum(total_ventas) OVER () THEN 'B'
            ELSE 'C' END AS clase
FROM buyers
WINDOW largest_first AS (ORDER BY total_ventas DESC, id_cliente)
