WITH sales AS (
    SELECT id_cliente, fecha, coalesce(monto_total, 0) AS revenue, coalesce(cantidad * costo, 0) AS cost,
           min(fecha) OVER (PARTITION BY id_cliente) AS joined,
           strftime(joined, '%Y-%m') AS cohorte,
           (date_diff('month', joined, fecha) - (day(fecha) < day(joined))::INT)::INT AS mes
    FROM fact_ventas LEFT JOIN dim_producto USING (id_producto)
    WHERE estado = 'Completada' AND fecha IS NOT NULL AND id_cliente IS NOT NULL
), sizes AS (
    SELECT cohorte, count(DISTINCT id_cliente) AS clientes_iniciales FROM sales GROUP BY cohorte
)
SELECT cohorte, mes, clientes_iniciales,
       sum(revenue)::DECIMAL(28, 2) AS ventas,
       sum(revenue - cost)::DECIMAL(28, 2) AS margen,
       (sum(margen) OVER (PARTITION BY cohorte ORDER BY mes))::DECIMAL(28, 2) AS margen_acumulado,
       margen_acumulado / clientes_iniciales AS valor_por_cliente
FROM sales JOIN sizes USING (cohorte)
GROUP BY cohorte, mes, clientes_iniciales
