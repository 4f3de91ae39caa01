SELECT profundidad_km, magnitud, region_sismica, fecha_local, estado, distancia_cdmx_km FROM fsig
