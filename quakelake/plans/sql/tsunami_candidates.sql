SELECT fecha_local, magnitud, estado, profundidad_km, latitud, longitud
FROM gold_significant WHERE tsunami_probable ORDER BY magnitud DESC
