WITH months AS (
    SELECT id_agente, target_mensual, anio_mes,
           (SELECT coalesce(sum(monto_total), 0)
            FROM fact_ventas s JOIN dim_calendario d USING (fecha)
            WHERE estado = 'Completada' AND s.id_agente = a.id_agente AND d.anio_mes = m.anio_mes) AS revenue
    FROM dim_agente a
    JOIN (SELECT DISTINCT anio_mes FROM dim_calendario) m ON anio_mes >= coalesce(strftime(fecha_ingreso, '%Y-%m'), '')
    WHERE target_mensual > 0
), marked AS (
    SELECT *, revenue < 0.8 * target_mensual AS red,
           count(*) FILTER (NOT red) OVER (PARTITION BY id_agente ORDER BY anio_mes) AS good_so_far
    FROM months
)
SELECT id_agente, min(anio_mes) AS desde, max(anio_mes) AS hasta, count(*)::INT AS meses,
       sum(target_mensual - revenue)::DECIMAL(28, 2) AS faltante,
       hasta = (SELECT max(anio_mes) FROM dim_calendario) AS vigente
FROM marked
WHERE red
GROUP BY id_agente, good_so_far
HAVING count(*) >= 3
