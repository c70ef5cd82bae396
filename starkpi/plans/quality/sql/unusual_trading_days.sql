WITH zones AS (
    SELECT DISTINCT zona FROM fact_ventas
), days AS (
    SELECT d.zona, d.fecha, count(id_venta) AS filas
    FROM (SELECT zona, unnest((SELECT list(fecha) FROM dim_calendario)) AS fecha FROM zones) d
    LEFT JOIN fact_ventas s ON s.zona IS NOT DISTINCT FROM d.zona AND s.fecha = d.fecha
    GROUP BY d.zona, d.fecha
), judged AS (
    SELECT *, median(filas) OVER earlier AS habitual FROM days
    WINDOW earlier AS (PARTITION BY zona, isodow(fecha) ORDER BY fecha ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier = 7
)
SELECT *, if(filas > habitual, 'exceso', 'falta') AS desvio
FROM judged
WHERE abs(filas - habitual) > greatest(habitual / 2, 5 * sqrt(habitual + 1))
