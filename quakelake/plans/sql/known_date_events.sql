SELECT fecha_local, magnitud, estado, region_sismica
FROM gold_significant WHERE fecha_local IN (DATE '1985-09-19', DATE '2017-09-07', DATE '2017-09-19')
ORDER BY fecha_local
