WITH days AS (
    SELECT id_vista, fecha, anio_mes
    FROM vistas_panel LEFT JOIN dim_calendario
      ON (coalesce(len(anios), 0) = 0 OR list_contains(anios, anio))
     AND (coalesce(len(trimestres), 0) = 0 OR list_contains(trimestres, trimestre_label))
     AND anio_mes BETWEEN coalesce(mes_desde, anio_mes) AND coalesce(mes_hasta, anio_mes)
), cells AS (
    SELECT id_vista, anio_mes, list(fecha) AS shown, min(fecha) AS first_day, max(fecha) AS final_day,
           list(DISTINCT last_day(fecha - INTERVAL 1 YEAR)) AS earlier_months
    FROM days
    GROUP BY id_vista, ROLLUP (anio_mes)
    HAVING anio_mes IS NOT NULL OR grouping(anio_mes) = 1
), sold AS (
    SELECT id_vista, fecha, sum(monto_total) AS amount
    FROM vistas_panel v
    JOIN fact_ventas s
      ON v.rol = 'Gerencia_General'
      OR (v.rol IN ('AMBA', 'Centro', 'NOA_NEA', 'Patagonia_Cuyo') AND list_contains(string_split(v.rol, '_'), s.zona))
    SEMI JOIN dim_calendario USING (fecha)
    LEFT JOIN dim_agente a USING (id_agente)
    LEFT JOIN dim_producto USING (id_producto)
    WHERE estado = 'Completada'
      AND (list_contains(zonas, a.zona) OR coalesce(len(zonas), 0) = 0)
      AND (list_contains(gerentes, gerente) OR coalesce(len(gerentes), 0) = 0)
      AND (list_contains(categorias, categoria) OR coalesce(len(categorias), 0) = 0)
    GROUP BY id_vista, fecha
), sums AS (
    SELECT id_vista, anio_mes,
           sum(amount) FILTER (list_contains(shown, fecha)) AS total_ventas,
           sum(amount) FILTER (fecha BETWEEN date_trunc('month', final_day) AND final_day) AS ventas_mtd,
           sum(amount) FILTER (fecha BETWEEN date_trunc('quarter', final_day) AND final_day) AS ventas_qtd,
           sum(amount) FILTER (fecha BETWEEN date_trunc('year', final_day) AND final_day) AS ventas_ytd,
           sum(amount) FILTER (last_day(fecha) = last_day(first_day - INTERVAL 1 MONTH)) AS ventas_mes_anterior,
           sum(amount) FILTER (list_contains(earlier_months, last_day(fecha))) AS ventas_anio_anterior,
           sum(amount) FILTER (year(fecha) = year(final_day) - 1 AND month(fecha) <= month(final_day)) AS ytd_anio_anterior
    FROM cells LEFT JOIN sold USING (id_vista)
    GROUP BY id_vista, anio_mes
)
SELECT id_vista, anio_mes, COLUMNS(* EXCLUDE (id_vista, anio_mes))::DECIMAL(28, 2),
       (coalesce(total_ventas, 0) - ventas_mes_anterior) / nullif(ventas_mes_anterior, 0) AS var_mom_pct,
       (coalesce(total_ventas, 0) - ventas_anio_anterior) / nullif(ventas_anio_anterior, 0) AS var_yoy_pct,
       (coalesce(ventas_ytd, 0) - ytd_anio_anterior) / nullif(ytd_anio_anterior, 0) AS crecimiento_ytd_pct
FROM sums
