SELECT region_sismica, count(*) AS eventos, avg(magnitud) AS mag_prom, max(magnitud) AS mag_max
FROM fsig GROUP BY region_sismica ORDER BY eventos DESC
