WITH sales AS (
    SELECT id_cliente, fecha, min(fecha) OVER (PARTITION BY id_cliente) AS joined
    FROM fact_ventas
    WHERE estado = 'Completada' AND fecha IS NOT NULL AND id_cliente IS NOT NULL
), active AS (
    SELECT strftime(joined, '%Y-%m') AS cohorte,
           (date_diff('month', joined, fecha) - (day(fecha) < day(joined))::INT)::INT AS mes,
           count(DISTINCT id_cliente) AS customers
    FROM sales
    WHERE joined >= DATE '2023-01-01' AND joined < DATE '2023-10-01'
    GROUP BY ALL
)
SELECT a.cohorte, s.customers AS clientes_iniciales, a.mes, a.customers AS clientes_activos,
       ((a.customers * 10000 // s.customers) * 0.01)::DECIMAL(28, 1) AS tasa_retencion_pct
FROM active a JOIN active s ON s.cohorte = a.cohorte AND s.mes = 0
WHERE a.mes < 12
