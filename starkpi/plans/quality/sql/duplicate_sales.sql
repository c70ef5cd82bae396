SELECT min(id_venta) AS primera, max(id_venta) AS ultima, count(*) AS copias, * EXCLUDE (id_venta),
       if(min(estado) = 'Completada', sum(monto_total) - min(monto_total), 0)::DECIMAL(28, 2) AS exceso
FROM fact_ventas
GROUP BY ALL
HAVING count(*) > 1
