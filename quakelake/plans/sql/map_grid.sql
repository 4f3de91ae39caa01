SELECT floor(latitud / 0.5)::INTEGER AS celda_lat, floor(longitud / 0.5)::INTEGER AS celda_lon,
       count(*) AS eventos, sum(magnitud) AS mag_suma, max(magnitud) AS mag_max,
       avg(latitud) AS lat_centro, avg(longitud) AS lon_centro
FROM fsig GROUP BY 1, 2
