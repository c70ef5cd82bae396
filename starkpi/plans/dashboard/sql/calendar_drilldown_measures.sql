WITH sold AS (
    SELECT fecha, sum(monto_total) AS revenue
    FROM dim_calendario LEFT JOIN (FROM fact_ventas WHERE estado = 'Completada') USING (fecha)
    GROUP BY fecha
), cells AS (
    SELECT CASE grouping(anio, trimestre, mes, semana)
               WHEN 15 THEN 'total' WHEN 7 THEN 'anio' WHEN 3 THEN 'trimestre' WHEN 5 THEN 'mes' ELSE 'semana'
           END AS nivel,
           anio::INT AS anio, coalesce(trimestre, mes, semana)::INT AS periodo,
           list(fecha) AS days, list((fecha - INTERVAL 1 YEAR)::DATE) AS days_year_ago,
           min(fecha) AS opens, max(fecha) AS closes
    FROM dim_calendario
    GROUP BY GROUPING SETS ((), (anio), (anio, trimestre), (anio, mes), (anio, semana))
)
SELECT nivel, anio, periodo,
       (sum(revenue) FILTER (list_contains(days, fecha)))::DECIMAL(28, 2) AS total_ventas,
       (sum(revenue) FILTER (fecha >= date_trunc('month', closes)))::DECIMAL(28, 2) AS ventas_mtd,
       (sum(revenue) FILTER (fecha >= date_trunc('quarter', closes)))::DECIMAL(28, 2) AS ventas_qtd,
       (sum(revenue) FILTER (fecha >= date_trunc('year', closes)))::DECIMAL(28, 2) AS ventas_ytd,
       (sum(revenue) FILTER (date_diff('month', fecha, opens) = 1))::DECIMAL(28, 2) AS ventas_mes_anterior,
       (sum(revenue) FILTER (list_contains(days_year_ago, fecha)))::DECIMAL(28, 2) AS ventas_anio_anterior
FROM cells LEFT JOIN sold ON fecha <= closes
GROUP BY nivel, anio, periodo
