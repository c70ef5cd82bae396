WITH counted AS (
    SELECT zona, estado, count(*) AS sales, sum(monto_total) AS revenue FROM fact_ventas GROUP BY ALL
), choices AS (
    SELECT *, unnest((SELECT list(DISTINCT estado) FROM counted)) AS choice FROM counted
)
SELECT zona, choice AS estado,
       (sum(sales) FILTER (c.estado IS NOT DISTINCT FROM choice))::BIGINT AS filas_visibles,
       (sum(revenue) FILTER (c.estado = 'Completada'))::DECIMAL(28, 2) AS total_ventas,
       (sum(sales) FILTER (c.estado = 'Completada'))::BIGINT AS transacciones,
       sum(sales) FILTER (c.estado = 'Anulada') / filas_visibles AS tasa_anulacion
FROM choices c
GROUP BY zona, choice
HAVING coalesce(filas_visibles, transacciones) IS NOT NULL
