WITH users AS (
    SELECT lower(trim(usuario, ' ')) AS usuario,
           count(DISTINCT known)::INT AS roles,
           string_agg(DISTINCT known, '_' ORDER BY known) AS held
    FROM (
        SELECT usuario, if(rol IN ('AMBA', 'Centro', 'NOA_NEA', 'Patagonia_Cuyo', 'Gerencia_General'), rol, NULL) AS known
        FROM usuarios_rol
    )
    GROUP BY 1
), seen AS (
    SELECT held, count(*) AS sales,
           sum(monto_total) FILTER (estado = 'Completada') AS revenue,
           count(DISTINCT [id_cliente]) FILTER (estado = 'Completada') AS customers
    FROM (SELECT DISTINCT held FROM users)
    JOIN fact_ventas ON contains(held, 'Gerencia_General') OR list_contains(string_split(held, '_'), zona)
    GROUP BY held
)
SELECT usuario, roles, coalesce(sales, 0) AS filas_visibles, revenue::DECIMAL(28, 2) AS total_ventas,
       nullif(customers, 0) AS clientes_unicos
FROM users LEFT JOIN seen USING (held)
