WITH users AS (
    SELECT lower(trim(usuario, ' ')) AS usuario,
           string_agg(DISTINCT rol, '_' ORDER BY rol)
               FILTER (rol IN ('AMBA', 'Centro', 'NOA_NEA', 'Patagonia_Cuyo', 'Gerencia_General')) AS held
    FROM usuarios_rol
    GROUP BY 1
), cells AS (
    SELECT held, ['detalle', 'segmento', 'region', 'total'][grouping(segmento, region) + 1] AS nivel, segmento, region,
           sum(monto_total) FILTER (estado = 'Completada') AS revenue,
           nullif(count(DISTINCT [id_cliente]) FILTER (estado = 'Completada'), 0) AS customers,
           count(*) FILTER (estado = 'Completada') AS completed,
           nullif(count(*) FILTER (estado = 'Anulada'), 0) / count(*) AS tasa_anulacion
    FROM (SELECT DISTINCT held FROM users)
    JOIN fact_ventas ON contains(held, 'Gerencia_General') OR list_contains(string_split(held, '_'), zona)
    LEFT JOIN dim_cliente USING (id_cliente)
    GROUP BY held, CUBE (segmento, region)
)
SELECT usuario, coalesce(nivel, 'total') AS nivel, segmento, region, revenue::DECIMAL(28, 2) AS total_ventas,
       customers AS clientes_unicos, revenue / completed AS ticket_promedio,
       revenue / customers AS valor_promedio_cliente, tasa_anulacion
FROM users LEFT JOIN cells USING (held)
