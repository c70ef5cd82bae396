WITH sold AS (
    SELECT id_cliente, anio, mes, sum(monto_total) AS revenue
    FROM fact_ventas JOIN dim_calendario USING (fecha)
    WHERE estado = 'Completada'
    GROUP BY ALL
)
SELECT id_cliente, m.anio_mes,
       (sum(revenue) FILTER (s.anio = m.anio AND s.mes = m.mes))::DECIMAL(28, 2) AS total_ventas,
       (sum(revenue) FILTER (s.anio * 12 + s.mes = m.anio * 12 + m.mes - 1))::DECIMAL(28, 2) AS ventas_mes_anterior,
       (sum(revenue) FILTER (s.anio = m.anio - 1 AND s.mes = m.mes))::DECIMAL(28, 2) AS ventas_anio_anterior,
       (sum(revenue) FILTER (s.anio = m.anio AND s.mes <= m.mes))::DECIMAL(28, 2) AS ventas_ytd,
       (sum(revenue) FILTER (s.anio = m.anio - 1 AND s.mes <= m.mes))::DECIMAL(28, 2) AS ytd_anio_anterior
FROM (SELECT DISTINCT anio_mes, anio, mes FROM dim_calendario) m JOIN sold s ON s.anio <= m.anio
GROUP BY id_cliente, m.anio_mes
HAVING coalesce(ventas_mes_anterior, ventas_ytd, ytd_anio_anterior) IS NOT NULL
