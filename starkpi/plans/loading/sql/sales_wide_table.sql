SELECT s.*, anio::INT AS anio, trimestre_label, anio_mes,
       c.nombre AS cliente, segmento, ciudad, region,
       p.nombre AS producto, categoria, subcategoria,
       a.nombre AS agente, a.zona AS zona_agente, gerente,
       (cantidad * costo)::DECIMAL(28, 2) AS costo_total
FROM fact_ventas s
LEFT JOIN dim_calendario USING (fecha)
LEFT JOIN dim_cliente c USING (id_cliente)
LEFT JOIN dim_producto p USING (id_producto)
LEFT JOIN dim_agente a USING (id_agente)
