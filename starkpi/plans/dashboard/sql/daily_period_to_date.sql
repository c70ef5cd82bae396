WITH sold AS (
    SELECT fecha, zona, sum(monto_total) AS revenue
    FROM fact_ventas SEMI JOIN dim_calendario USING (fecha)
    WHERE estado = 'Completada'
    GROUP BY ALL
), days AS (
    SELECT fecha AS day, (fecha - INTERVAL 1 YEAR)::DATE AS year_ago FROM dim_calendario
)
SELECT day AS fecha, zona,
       (sum(revenue) FILTER (s.fecha = day))::DECIMAL(28, 2) AS total_ventas,
       (sum(revenue) FILTER (s.fecha >= date_trunc('month', day)))::DECIMAL(28, 2) AS ventas_mtd,
       (sum(revenue) FILTER (s.fecha >= date_trunc('quarter', day)))::DECIMAL(28, 2) AS ventas_qtd,
       (sum(revenue) FILTER (s.fecha >= date_trunc('year', day)))::DECIMAL(28, 2) AS ventas_ytd,
       (sum(revenue) FILTER (s.fecha = year_ago))::DECIMAL(28, 2) AS ventas_anio_anterior,
       (sum(revenue) FILTER (s.fecha BETWEEN date_trunc('year', year_ago) AND year_ago))::DECIMAL(28, 2)
           AS ytd_anio_anterior
FROM days JOIN sold s ON s.fecha <= day
GROUP BY day, zona
HAVING coalesce(ventas_ytd, ytd_anio_anterior) IS NOT NULL
