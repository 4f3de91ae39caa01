SELECT
    (SELECT count(*) FROM checked) AS bronze,
    (SELECT count(*) FROM rejects) AS rechazados,
    (SELECT count(*) FROM ranked WHERE rn > 1) AS duplicados,
    (SELECT count(*) FROM kept WHERE fecha_local IS NULL) AS sin_fecha,
    (SELECT count(*) FROM silver) AS silver,
    (SELECT count(*) FROM silver WHERE magnitud IS NULL) AS sin_magnitud,
    (SELECT count(*) FROM silver WHERE hora_del_dia = -1) AS hora_invalida,
    (SELECT count(*) FROM silver WHERE estado = 'DESCONOCIDO') AS estado_desconocido
