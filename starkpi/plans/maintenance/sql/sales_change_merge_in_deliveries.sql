WITH runs AS (
    SELECT unnest([0, 1, 2, 3, 4]) AS entrega
), versions AS (
    SELECT *, 4 - (id_novedad % 4 + 4) % 4 AS delivered_in FROM novedades_venta
    UNION ALL BY NAME
    SELECT *, 0 AS delivered_in FROM fact_ventas
), standing AS (
    SELECT *, operacion IS DISTINCT FROM 'baja' AS is_stored FROM runs JOIN versions ON delivered_in <= entrega
    QUALIFY row_number() OVER (PARTITION BY entrega, id_venta ORDER BY emitida DESC NULLS LAST, id_novedad DESC) = 1
), outcomes AS (
    SELECT now.*,
           CASE WHEN (now.entrega, now.id_venta) NOT IN (SELECT (delivered_in::INT, id_venta) FROM versions) THEN NULL
                WHEN now.delivered_in < now.entrega THEN 'obsoletas'
                WHEN NOT now.is_stored THEN 'bajas'
                WHEN earlier.is_stored THEN 'cambios' ELSE 'altas' END AS outcome
    FROM standing now LEFT JOIN standing earlier ON earlier.id_venta = now.id_venta AND earlier.entrega = now.entrega - 1
)
SELECT entrega, count(*) FILTER (outcome = 'altas') AS altas, count(*) FILTER (outcome = 'cambios') AS cambios,
       count(*) FILTER (outcome = 'bajas') AS bajas, count(*) FILTER (outcome = 'obsoletas') AS obsoletas,
       count(*) FILTER (is_stored) AS filas,
       (sum(monto_total) FILTER (is_stored AND estado = 'Completada'))::DECIMAL(28, 2) AS total_ventas
FROM runs LEFT JOIN outcomes USING (entrega)
WHERE entrega > 0
GROUP BY entrega
