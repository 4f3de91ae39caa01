SELECT region_sismica, count(*) AS eventos_significativos,
       floor(avg(magnitud) * 100 + 0.5 + 1e-7) / 100 AS mag_prom, max(magnitud) AS mag_max
FROM gold_significant GROUP BY region_sismica ORDER BY eventos_significativos DESC
