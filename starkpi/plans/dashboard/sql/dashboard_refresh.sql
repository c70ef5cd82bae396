WITH roles AS (
    SELECT unnest(['AMBA', 'Centro', 'NOA_NEA', 'Patagonia_Cuyo', 'Gerencia_General']) AS rol
)
SELECT rol, sum(monto_total)::DECIMAL(28, 2) AS total_ventas,
       nullif(count(id_venta), 0) AS transacciones,
       total_ventas / transacciones AS ticket_promedio,
       (total_ventas - coalesce(sum(cantidad * costo), 0)) / nullif(total_ventas, 0) AS margen_pct,
       nullif(count(DISTINCT [id_cliente]) FILTER (id_venta IS NOT NULL), 0) AS clientes_unicos
FROM roles
LEFT JOIN (FROM fact_ventas WHERE estado = 'Completada')
       ON rol = 'Gerencia_General' OR list_contains(string_split(rol, '_'), zona)
LEFT JOIN dim_producto USING (id_producto)
GROUP BY rol
