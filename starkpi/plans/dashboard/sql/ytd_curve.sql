WITH built_up AS (
    SELECT anio, mes, (sum(sum(monto_total)) OVER (PARTITION BY anio ORDER BY mes))::DECIMAL(28, 2) AS ytd
    FROM dim_calendario LEFT JOIN (FROM fact_ventas WHERE estado = 'Completada') USING (fecha)
    GROUP BY anio, mes
), curve AS (
    SELECT m.anio::INT AS anio, m.mes::INT AS mes, m.ytd AS ventas_ytd, e.ytd AS ytd_anio_anterior
    FROM built_up m LEFT JOIN built_up e ON e.anio = m.anio - 1 AND e.mes = m.mes
    WHERE coalesce(m.ytd, e.ytd) IS NOT NULL
)
SELECT * FROM curve
UNION ALL
SELECT * REPLACE (NULL AS anio) FROM curve WHERE anio = (SELECT max(anio) FROM dim_calendario)
