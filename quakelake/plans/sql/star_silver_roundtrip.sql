SELECT fecha_local, hora_local, latitud, longitud, magnitud, profundidad_km, referencia, estado, region_sismica,
       zona_geografica, anio, mes, hora_del_dia, dia_semana, clasificacion_magnitud
FROM silver
