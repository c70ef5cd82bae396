WITH active AS (
    SELECT DISTINCT id_cliente, date_trunc('month', fecha) AS start
    FROM fact_ventas
    WHERE estado = 'Completada' AND id_cliente IS NOT NULL
), months AS (
    SELECT DISTINCT anio_mes, date_trunc('month', fecha) AS start FROM dim_calendario
), standing AS (
    SELECT anio_mes, id_cliente,
           bool_or(a.start = m.start) AS buys,
           bool_or(a.start = m.start - INTERVAL 1 MONTH) AS just_bought,
           bool_or(a.start < m.start) AS ever_bought
    FROM months m LEFT JOIN active a ON a.start <= m.start
    GROUP BY ALL
)
SELECT anio_mes,
       count(*) FILTER (buys) AS activos,
       count(*) FILTER (buys AND NOT ever_bought) AS nuevos,
       count(*) FILTER (buys AND just_bought) AS retenidos,
       count(*) FILTER (buys AND ever_bought AND NOT just_bought) AS reactivados,
       count(*) FILTER (just_bought AND NOT buys) AS perdidos
FROM standing
GROUP BY anio_mes
