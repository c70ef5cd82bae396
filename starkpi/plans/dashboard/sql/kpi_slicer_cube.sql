WITH sales AS (
    SELECT anio::INT AS anio, trimestre_label, a.zona, categoria, segmento,
           id_cliente, cantidad, costo, monto_total, estado, estado = 'Completada' AS done
    FROM fact_ventas
    LEFT JOIN dim_calendario USING (fecha)
    LEFT JOIN dim_agente a USING (id_agente)
    LEFT JOIN dim_producto USING (id_producto)
    LEFT JOIN dim_cliente USING (id_cliente)
)
SELECT grouping(anio, trimestre_label, zona, categoria, segmento)::INT AS agrupacion,
       anio, trimestre_label, zona, categoria, segmento,
       (sum(monto_total) FILTER (done))::DECIMAL(28, 2) AS total_ventas,
       nullif(count(*) FILTER (done), 0) AS transacciones,
       (sum(cantidad) FILTER (done))::BIGINT AS unidades,
       nullif(count(DISTINCT id_cliente) FILTER (done) + sign(count(*) FILTER (done AND id_cliente IS NULL)), 0)
           AS clientes_unicos,
       (sum(cantidad * costo) FILTER (done))::DECIMAL(28, 2) AS costo_total,
       coalesce(total_ventas - costo_total, total_ventas, -costo_total)::DECIMAL(28, 2) AS margen_bruto,
       nullif(count(*) FILTER (estado = 'Anulada'), 0) / count(*) AS tasa_anulacion
FROM sales
GROUP BY CUBE (anio, trimestre_label, zona, categoria, segmento)
HAVING count(*) > 0
