SELECT min(c.ciudad) AS ciudad, min(s.tipo_pago) AS tipo_pago, count(*) AS transacciones,
       count(DISTINCT id_cliente) AS clientes_unicos, sum(monto_total)::DECIMAL(28, 2) AS total_ventas
FROM fact_ventas s JOIN dim_cliente c USING (id_cliente)
WHERE rtrim(lower(strip_accents(estado)), ' ') = 'completada'
GROUP BY rtrim(lower(strip_accents(c.ciudad)), ' '), rtrim(lower(strip_accents(s.tipo_pago)), ' ')
