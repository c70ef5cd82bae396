WITH sold AS (
    SELECT id_agente, sum(monto_total) AS revenue FROM fact_ventas WHERE estado = 'Completada' GROUP BY id_agente
)
SELECT if(grouping(gerente) = 1, 'total', 'gerente') AS nivel, gerente,
       sum(revenue) / (SELECT nullif(count(DISTINCT anio_mes), 0) FROM dim_calendario)
           / nullif(avg(target_mensual), 0) AS cumplimiento,
       0::DOUBLE AS minimo, 1.5::DOUBLE AS maximo, 1::DOUBLE AS meta
FROM dim_agente FULL JOIN sold USING (id_agente)
GROUP BY ROLLUP (gerente)
HAVING grouping(gerente) = 1 OR gerente IS NOT NULL
