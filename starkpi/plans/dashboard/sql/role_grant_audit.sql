WITH grants AS (
    SELECT lower(trim(usuario, ' ')) AS usuario, rol, count(*) AS filas FROM usuarios_rol GROUP BY ALL
)
SELECT *, CASE WHEN rol IS NULL OR rol NOT IN ('AMBA', 'Centro', 'NOA_NEA', 'Patagonia_Cuyo', 'Gerencia_General')
               THEN 'desconocido'
               WHEN rol <> 'Gerencia_General' AND bool_or(rol = 'Gerencia_General') OVER (PARTITION BY usuario)
               THEN 'redundante'
               WHEN filas > 1 THEN 'repetido' END AS hallazgo
FROM grants
QUALIFY hallazgo IS NOT NULL
