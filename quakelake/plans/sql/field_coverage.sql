SELECT 'Magnitud' AS campo, 100.0 * count(magnitud) / count(*) AS pct_completo FROM silver
UNION ALL SELECT 'Estado', 100.0 * count(*) FILTER (WHERE estado <> 'DESCONOCIDO') / count(*) FROM silver
UNION ALL SELECT 'Coordenadas', 100.0 * count(*) FILTER (WHERE latitud IS NOT NULL AND longitud IS NOT NULL) / count(*) FROM silver
UNION ALL SELECT 'Fecha', 100.0 * count(fecha_local) / count(*) FROM silver
