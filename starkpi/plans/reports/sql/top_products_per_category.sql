-- Amounts are in cents. A quotient is cut off one place beyond its rounding, which keeps halves exact.
WITH sold AS (
    SELECT id_producto, categoria, nombre AS producto, subcategoria,
           sum((monto_total * 100)::BIGINT) AS cents,
           sum(cantidad * (costo * 100)::BIGINT) AS cost,
           sum(cantidad)::BIGINT AS unidades,
           count(DISTINCT id_cliente) AS clientes_unicos
    FROM fact_ventas JOIN dim_producto USING (id_producto)
    WHERE estado = 'Completada'
    GROUP BY ALL
)
SELECT id_producto, categoria, producto, subcategoria,
       (cents::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 0) AS ingresos_total,
       unidades,
       (((cents - cost) * 10000 // nullif(cents, 0))::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 1) AS margen_pct,
       ((cents * 100000 // (SELECT nullif(sum(cents), 0) FROM sold))::DECIMAL(30, 0) * 0.001)::DECIMAL(28, 2)
           AS share_total_pct,
       clientes_unicos,
       (rank() OVER (PARTITION BY categoria ORDER BY cents DESC NULLS LAST))::INT AS rank_cat
FROM sold
QUALIFY rank_cat <= 3
