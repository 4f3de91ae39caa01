SELECT estacion, count(*) AS total, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM fsilver GROUP BY estacion
