WITH cells AS (
    SELECT r.request_id, r.mag_min, r.mag_max, y.anio, g.region_sismica
    FROM requests r,
         (SELECT min(anio) AS lo, max(anio) AS hi FROM silver) span,
         LATERAL (SELECT unnest(range(greatest(r.anio_desde, span.lo), least(r.anio_hasta, span.hi) + 1)) AS anio) y,
         LATERAL (SELECT DISTINCT unnest(r.regiones) AS region_sismica) g
),
sel AS (SELECT c.request_id, s.* FROM cells c JOIN gold_significant s
          ON s.anio = c.anio AND s.region_sismica = c.region_sismica AND s.magnitud BETWEEN c.mag_min AND c.mag_max),
reg AS (SELECT c.request_id, sum(g.total_sismos) AS t FROM cells c JOIN gold_regional g
          ON g.anio = c.anio AND g.region_sismica = c.region_sismica GROUP BY 1),
ss AS (SELECT request_id, count(*) AS n5, count(*) FILTER (WHERE magnitud >= 7) AS n7, max(magnitud) AS mx,
              count(DISTINCT estado) AS ne FROM sel GROUP BY 1)
SELECT r.request_id, coalesce(reg.t, 0)::BIGINT AS total_filtrado, coalesce(ss.n5, 0) AS mag5_filtrado,
       coalesce(ss.n7, 0) AS mag7_filtrado, coalesce(ss.mx, 0.0) AS mag_max_filtrado, coalesce(ss.ne, 0) AS estados_activos
FROM requests r LEFT JOIN reg USING (request_id) LEFT JOIN ss USING (request_id)
