WITH cells AS (
    SELECT r.request_id, r.mag_min, r.mag_max, y.anio, g.region_sismica
    FROM requests r,
         (SELECT min(anio) AS lo, max(anio) AS hi FROM silver) span,
         LATERAL (SELECT unnest(range(greatest(r.anio_desde, span.lo), least(r.anio_hasta, span.hi) + 1)) AS anio) y,
         LATERAL (SELECT DISTINCT unnest(r.regiones) AS region_sismica) g
),
sel AS (SELECT c.request_id, g.* FROM (SELECT DISTINCT request_id, anio, region_sismica FROM cells) c
          JOIN gold_regional g ON g.anio = c.anio AND g.region_sismica = c.region_sismica),
per AS (SELECT request_id, estado, sum(total_sismos)::BIGINT AS total, max(magnitud_maxima) AS mag_max,
               avg(magnitud_promedio) AS mag_prom FROM sel GROUP BY 1, 2),
picked AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY total DESC, estado ASC)::INTEGER AS rango FROM per)
SELECT request_id, rango, estado, total, mag_max, mag_prom FROM picked WHERE rango <= 15
