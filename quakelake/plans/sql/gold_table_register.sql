SELECT 'gold_sismicidad_regional' AS tabla, (SELECT count(*) FROM gold_regional) AS filas
UNION ALL SELECT 'gold_patrones_temporales', (SELECT count(*) FROM gold_temporal)
UNION ALL SELECT 'gold_sismos_significativos', (SELECT count(*) FROM gold_significant)
UNION ALL SELECT 'gold_evolucion_historica_anual', (SELECT count(*) FROM gold_annual)
UNION ALL SELECT 'gold_evolucion_historica_mensual', (SELECT count(*) FROM gold_monthly)
