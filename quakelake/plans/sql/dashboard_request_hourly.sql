SELECT r.request_id, s.hora_del_dia, count(*) AS total, avg(s.magnitud) AS mag
FROM requests r JOIN silver s ON s.anio BETWEEN r.anio_desde AND r.anio_hasta
WHERE s.hora_del_dia >= 0 GROUP BY r.request_id, s.hora_del_dia
