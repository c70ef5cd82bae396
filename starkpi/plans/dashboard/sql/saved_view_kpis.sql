WITH days AS (
    SELECT id_vista, fecha, anio_mes
    FROM vistas_panel JOIN dim_calendario
      ON (coalesce(len(anios), 0) = 0 OR list_contains(anios, anio))
     AND (coalesce(len(trimestres), 0) = 0 OR list_contains(trimestres, trimestre_label))
     AND anio_mes BETWEEN coalesce(mes_desde, anio_mes) AND coalesce(mes_hasta, anio_mes)
), agents AS (
    SELECT id_vista, id_agente, target_mensual
    FROM vistas_panel JOIN dim_agente
      ON (coalesce(len(zonas), 0) = 0 OR list_contains(zonas, zona))
     AND (coalesce(len(gerentes), 0) = 0 OR list_contains(gerentes, gerente))
), sold AS (
    SELECT v.id_vista, sum(monto_total) AS revenue, count(DISTINCT [id_cliente]) AS customers
    FROM vistas_panel v
    JOIN fact_ventas s
      ON v.rol = 'Gerencia_General'
      OR (v.rol IN ('AMBA', 'Centro', 'NOA_NEA', 'Patagonia_Cuyo') AND list_contains(string_split(v.rol, '_'), s.zona))
    LEFT JOIN days d ON d.id_vista = v.id_vista AND d.fecha = s.fecha
    LEFT JOIN agents a ON a.id_vista = v.id_vista AND a.id_agente = s.id_agente
    LEFT JOIN dim_producto p ON p.id_producto = s.id_producto
    WHERE estado = 'Completada'
      AND (d.fecha IS NOT NULL
           OR (coalesce(len(anios), 0) + coalesce(len(trimestres), 0) = 0 AND coalesce(mes_desde, mes_hasta) IS NULL))
      AND (a.id_agente IS NOT NULL OR coalesce(len(zonas), 0) + coalesce(len(gerentes), 0) = 0)
      AND (list_contains(categorias, categoria) OR coalesce(len(categorias), 0) = 0)
    GROUP BY v.id_vista
)
SELECT id_vista, revenue::DECIMAL(28, 2) AS total_ventas, customers AS clientes_unicos,
       revenue / months AS ventas_prom_mensual, target AS target_mensual,
       ventas_prom_mensual / nullif(target, 0) AS cumplimiento
FROM vistas_panel
LEFT JOIN sold USING (id_vista)
LEFT JOIN (SELECT id_vista, count(DISTINCT anio_mes) AS months FROM days GROUP BY id_vista) USING (id_vista)
LEFT JOIN (SELECT id_vista, avg(target_mensual) AS target FROM agents GROUP BY id_vista) USING (id_vista)
