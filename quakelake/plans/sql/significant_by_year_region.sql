SELECT anio, region_sismica, count(*) AS eventos
FROM gold_significant GROUP BY anio, region_sismica ORDER BY anio DESC, eventos DESC
