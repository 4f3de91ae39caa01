SELECT latitud, longitud, magnitud FROM fsig
WHERE latitud IS NOT NULL AND longitud IS NOT NULL AND magnitud IS NOT NULL
