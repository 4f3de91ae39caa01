SELECT fecha_local, magnitud, estado, region_sismica, profundidad_km, distancia_cdmx_km
FROM gold_significant
ORDER BY magnitud DESC, fecha_local ASC NULLS FIRST, hora_local ASC NULLS FIRST, latitud ASC NULLS FIRST, longitud ASC NULLS FIRST
LIMIT 10
