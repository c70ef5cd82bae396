WITH products AS (
    SELECT categoria,
           coalesce(sum(cantidad) FILTER (year(fecha) = 2023), 0) AS old_units,
           coalesce(sum(cantidad) FILTER (year(fecha) = 2024), 0) AS new_units,
           coalesce(sum(monto_total) FILTER (year(fecha) = 2023), 0) AS old_revenue,
           coalesce(sum(monto_total) FILTER (year(fecha) = 2024), 0) AS new_revenue,
           CASE WHEN least(old_units, new_units) > 0 THEN
               round(((new_units - old_units) * (old_revenue * 1000)::HUGEINT // old_units)::DECIMAL(30, 0) * 0.001, 2)
           END AS volume
    FROM fact_ventas JOIN dim_producto USING (id_producto)
    WHERE estado = 'Completada' AND year(fecha) IN (2023, 2024) AND cantidad IS NOT NULL AND monto_total IS NOT NULL
    GROUP BY id_producto, categoria
)
SELECT categoria,
       sum(old_revenue)::DECIMAL(28, 2) AS ventas_2023,
       sum(new_revenue)::DECIMAL(28, 2) AS ventas_2024,
       coalesce(sum(volume), 0)::DECIMAL(28, 2) AS efecto_volumen,
       coalesce(sum(new_revenue - old_revenue - volume), 0)::DECIMAL(28, 2) AS efecto_precio,
       (ventas_2024 - ventas_2023 - efecto_volumen - efecto_precio)::DECIMAL(28, 2) AS efecto_surtido
FROM products
GROUP BY categoria
