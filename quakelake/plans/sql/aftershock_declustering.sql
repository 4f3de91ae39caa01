WITH timed AS (
    SELECT *, datediff('day', DATE '1970-01-01', fecha_local) * 86400
              + split_part(hora_local, ':', 1)::INTEGER * 3600 + split_part(hora_local, ':', 2)::INTEGER * 60
              + split_part(hora_local, ':', 3)::INTEGER AS instante,
           pow(10, 0.1238 * magnitud + 0.983) AS km,
           CASE WHEN magnitud >= 6.5 THEN pow(10, 0.032 * magnitud + 2.7389) ELSE pow(10, 0.5409 * magnitud - 0.547) END AS dias
    FROM silver WHERE hora_del_dia <> -1 AND clasificacion_magnitud <> 'Sin magnitud'
),
pairs AS (
    SELECT b.fecha_local, b.hora_local, b.latitud, b.longitud,
           row_number() OVER (PARTITION BY b.fecha_local, b.hora_local, b.latitud, b.longitud
                              ORDER BY a.magnitud DESC, a.instante, a.latitud, a.longitud, a.hora_local) AS rn,
           a.fecha_local AS principal_fecha, a.hora_local AS principal_hora, a.latitud AS principal_latitud,
           a.longitud AS principal_longitud, a.magnitud AS principal_magnitud
    FROM timed b JOIN timed a
      ON a.magnitud > b.magnitud AND a.instante <= b.instante AND b.instante - a.instante <= a.dias * 86400
     AND 2 * {radius} * asin(sqrt(pow(sin(radians(b.latitud - a.latitud) / 2), 2)
             + cos(radians(a.latitud)) * cos(radians(b.latitud)) * pow(sin(radians(b.longitud - a.longitud) / 2), 2))) <= a.km
)
SELECT s.fecha_local, s.hora_local, s.latitud, s.longitud, s.magnitud,
       CASE WHEN s.hora_del_dia = -1 OR s.clasificacion_magnitud = 'Sin magnitud' THEN 'sin clasificar'
            WHEN p.rn = 1 THEN 'replica' ELSE 'principal' END AS tipo,
       principal_fecha, principal_hora, principal_latitud, principal_longitud, principal_magnitud
FROM silver s LEFT JOIN (SELECT * FROM pairs WHERE rn = 1) p
  ON p.fecha_local = s.fecha_local AND p.hora_local = s.hora_local AND p.latitud = s.latitud AND p.longitud = s.longitud
