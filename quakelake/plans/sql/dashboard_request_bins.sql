WITH cells AS (
    SELECT r.request_id, r.mag_min, r.mag_max, y.anio, g.region_sismica
    FROM requests r,
         (SELECT min(anio) AS lo, max(anio) AS hi FROM silver) span,
         LATERAL (SELECT unnest(range(greatest(r.anio_desde, span.lo), least(r.anio_hasta, span.hi) + 1)) AS anio) y,
         LATERAL (SELECT DISTINCT unnest(r.regiones) AS region_sismica) g
),
sel AS (SELECT c.request_id, s.magnitud FROM cells c JOIN gold_significant s
          ON s.anio = c.anio AND s.region_sismica = c.region_sismica AND s.magnitud BETWEEN c.mag_min AND c.mag_max),
bins AS (SELECT i::INTEGER AS bin, (4.5 + 0.5 * i)::DOUBLE AS desde, (5.0 + 0.5 * i)::DOUBLE AS hasta FROM range(1, 8) t(i))
SELECT r.request_id, b.bin, b.desde, b.hasta,
       (SELECT count(*) FROM sel WHERE sel.request_id = r.request_id
          AND CASE WHEN b.bin = 1 THEN sel.magnitud >= b.desde ELSE sel.magnitud > b.desde END
          AND sel.magnitud <= b.hasta) AS eventos
FROM requests r CROSS JOIN bins b
