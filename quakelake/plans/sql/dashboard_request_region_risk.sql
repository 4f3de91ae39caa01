WITH cells AS (
    SELECT r.request_id, r.mag_min, r.mag_max, y.anio, g.region_sismica
    FROM requests r,
         (SELECT min(anio) AS lo, max(anio) AS hi FROM silver) span,
         LATERAL (SELECT unnest(range(greatest(r.anio_desde, span.lo), least(r.anio_hasta, span.hi) + 1)) AS anio) y,
         LATERAL (SELECT DISTINCT unnest(r.regiones) AS region_sismica) g
),
sel AS (SELECT c.request_id, s.* FROM cells c JOIN gold_significant s
          ON s.anio = c.anio AND s.region_sismica = c.region_sismica AND s.magnitud BETWEEN c.mag_min AND c.mag_max)
SELECT request_id, region_sismica, count(*) AS eventos, avg(magnitud) AS mag_prom, max(magnitud) AS mag_max
FROM sel GROUP BY request_id, region_sismica
