SELECT DISTINCT
       (date_diff('day', DATE '0001-01-01', fecha_local) * 25
        + CASE WHEN hora_del_dia BETWEEN 0 AND 23 THEN hora_del_dia + 1 ELSE 0 END)::INTEGER AS id_tiempo,
       fecha_local AS fecha, anio::SMALLINT AS anio, mes::TINYINT AS mes, dia::TINYINT AS dia,
       hora_del_dia::TINYINT AS hora_del_dia, dia_semana, estacion, decada::SMALLINT AS decada
FROM silver
