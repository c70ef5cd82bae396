SELECT *
FROM (
    SELECT unnest(['Gerencia_General', CASE WHEN zona IN ('AMBA', 'Centro') THEN zona
                                            WHEN zona IN ('NOA', 'NEA') THEN 'NOA_NEA'
                                            WHEN zona IN ('Patagonia', 'Cuyo') THEN 'Patagonia_Cuyo' END]) AS rol,
           id_venta, fecha, zona, estado, monto_total
    FROM fact_ventas
)
WHERE rol IS NOT NULL
