SELECT 'dim_ubicacion' AS tabla, (SELECT count(*) FROM (SELECT DISTINCT referencia FROM silver)) AS filas
UNION ALL SELECT 'dim_tiempo', (SELECT count(*) FROM (SELECT DISTINCT fecha_local, hora_del_dia FROM silver))
UNION ALL SELECT 'dim_clasificacion_magnitud', 7
UNION ALL SELECT 'fact_sismos', (SELECT count(*) FROM silver)
