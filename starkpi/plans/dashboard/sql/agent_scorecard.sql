WITH members AS (
    SELECT a.id_agente, a.nombre, a.zona, a.target_mensual AS target, sum(monto_total) AS revenue
    FROM dim_agente a FULL JOIN (FROM fact_ventas WHERE estado = 'Completada') s ON s.id_agente = a.id_agente
    GROUP BY ALL
), cells AS (
    SELECT CASE grouping(nombre, zona) WHEN 0 THEN 'zona' WHEN 1 THEN 'nombre' ELSE 'total' END AS nivel,
           nombre, zona,
           sum(revenue)::DECIMAL(28, 2) AS total_ventas,
           sum(revenue) / (SELECT nullif(count(DISTINCT anio_mes), 0) FROM dim_calendario) AS ventas_prom_mensual,
           avg(target) AS target_mensual
    FROM members
    GROUP BY ROLLUP (nombre, zona)
)
SELECT *,
       ventas_prom_mensual / nullif(target_mensual, 0) AS cumplimiento,
       CASE WHEN cumplimiento < 0.8 THEN 'rojo' WHEN cumplimiento > 1 THEN 'verde'
            WHEN cumplimiento IS NOT NULL THEN 'medio' END AS banda,
       CASE WHEN nivel <> 'total'
            THEN dense_rank() OVER (PARTITION BY nivel, zona ORDER BY coalesce(total_ventas, 0) DESC) END::INT AS ranking
FROM cells
