WITH dates AS (
    SELECT fecha FROM fact_ventas UNION SELECT fecha_alta FROM dim_cliente UNION SELECT fecha_ingreso FROM dim_agente
), days AS (
    SELECT unnest(generate_series(make_date(min(year(fecha)), 1, 1), make_date(max(year(fecha)), 12, 31),
                                  INTERVAL 1 DAY))::DATE AS fecha
    FROM dates
)
SELECT fecha, year(fecha)::SMALLINT AS anio, quarter(fecha)::TINYINT AS trimestre,
       'Q' || quarter(fecha) AS trimestre_label, month(fecha)::TINYINT AS mes,
       ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio',
        'Julio', 'Agosto', 'Septiembre', 'Octubre', 'Noviembre', 'Diciembre'][month(fecha)] AS nombre_mes,
       week(fecha)::TINYINT AS semana, day(fecha)::TINYINT AS dia, (isodow(fecha) - 1)::TINYINT AS dia_semana_num,
       ['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo'][isodow(fecha)] AS dia_semana,
       (isodow(fecha) > 5)::TINYINT AS es_fin_semana, strftime(fecha, '%Y-%m') AS anio_mes
FROM days ANTI JOIN dim_calendario USING (fecha)
