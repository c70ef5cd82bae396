SELECT nullif(count(DISTINCT [id_cliente]) FILTER (estado = 'Completada'), 0) AS clientes_unicos,
       sum(monto_total) FILTER (estado = 'Completada') / clientes_unicos AS valor_promedio_cliente,
       nullif(count(*) FILTER (estado = 'Anulada'), 0) / count(*) AS tasa_anulacion
FROM fact_ventas
