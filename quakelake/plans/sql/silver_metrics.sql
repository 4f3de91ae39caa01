SELECT count(*) AS total, count(magnitud) AS con_magnitud, 100.0 * count(magnitud) / count(*) AS pct_magnitud,
       count(*) FILTER (WHERE estado <> 'DESCONOCIDO') AS estados_ok,
       100.0 * count(*) FILTER (WHERE estado <> 'DESCONOCIDO') / count(*) AS pct_estados,
       min(anio) AS anio_min, max(anio) AS anio_max
FROM silver
