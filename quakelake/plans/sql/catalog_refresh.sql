SELECT 'manifest' AS tabla, (SELECT count(DISTINCT file_name) FROM catalog_lines) AS filas
UNION ALL SELECT 'sismos_raw', (SELECT count(*) FROM bronze)
UNION ALL SELECT 'sismos_clean', (SELECT count(*) FROM silver)
UNION ALL SELECT 'sismos_rechazados', (SELECT count(*) FROM rejects)
UNION ALL SELECT 'gold_sismicidad_regional', (SELECT count(*) FROM gold_regional)
UNION ALL SELECT 'gold_patrones_temporales', (SELECT count(*) FROM gold_temporal)
UNION ALL SELECT 'gold_sismos_significativos', (SELECT count(*) FROM gold_significant)
UNION ALL SELECT 'gold_evolucion_historica_anual', (SELECT count(*) FROM gold_annual)
UNION ALL SELECT 'gold_evolucion_historica_mensual', (SELECT count(*) FROM gold_monthly)
