SELECT fecha_local, hora_local, latitud, longitud, magnitud, clasificacion_magnitud, estado, region_sismica,
       profundidad_km, distancia_cdmx_km,
       CASE WHEN magnitud >= 7 THEN '#d9534f' WHEN magnitud >= 6 THEN '#ff6b35' ELSE '#f7c548' END AS color,
       greatest(3.0, 3.0 * (magnitud - 4)) AS radio
FROM fsig
ORDER BY magnitud DESC, fecha_local ASC NULLS FIRST, hora_local ASC NULLS FIRST, latitud ASC NULLS FIRST, longitud ASC NULLS FIRST
LIMIT 3000
