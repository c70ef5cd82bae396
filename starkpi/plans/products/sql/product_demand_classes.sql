WITH monthly AS (
    SELECT id_producto, anio_mes, sum(monto_total) AS revenue, coalesce(sum(cantidad), 0) AS units
    FROM fact_ventas JOIN dim_calendario USING (fecha) WHERE estado = 'Completada' GROUP BY ALL
), products AS (
    SELECT id_producto, categoria, sum(revenue) AS earned, sum(units) AS sold,
           (SELECT count(DISTINCT anio_mes) FROM dim_calendario) * sum(units * units) - sold * sold AS spread
    FROM monthly JOIN dim_producto USING (id_producto) GROUP BY id_producto, categoria HAVING earned > 0
), placed AS (
    SELECT *, sum(earned) OVER (ORDER BY earned DESC, id_producto) - earned AS ahead, sum(earned) OVER () AS overall
    FROM products
)
SELECT id_producto, categoria, earned::DECIMAL(28, 2) AS total_ventas, sold::BIGINT AS unidades,
       CASE WHEN ahead < overall * 0.8 THEN 'A' WHEN ahead < overall * 0.95 THEN 'B' ELSE 'C' END AS clase,
       CASE WHEN sold > 0 THEN sqrt(spread) / sold END AS variacion,
       CASE WHEN sold > 0 AND 4 * spread < sold * sold THEN 'X'
            WHEN sold > 0 AND spread < sold * sold THEN 'Y' ELSE 'Z' END AS regularidad
FROM placed
