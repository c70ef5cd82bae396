SELECT fecha, zona,
       (sum(monto_total) FILTER (estado = 'Completada'))::DECIMAL(28, 2) AS total_ventas,
       (sum(cantidad) FILTER (estado = 'Completada'))::BIGINT AS unidades,
       count(*) FILTER (estado = 'Completada') AS transacciones,
       count(*) FILTER (estado = 'Anulada') AS anuladas,
       count(*) AS filas
FROM fact_ventas
GROUP BY fecha, zona
