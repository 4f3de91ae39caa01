SELECT 'fact_sismos' AS vista, (SELECT count(*) FROM silver) AS filas
UNION ALL SELECT 'gold_sismicidad_regional', (SELECT count(*) FROM gold_regional)
UNION ALL SELECT 'gold_patrones_temporales', (SELECT count(*) FROM gold_temporal)
UNION ALL SELECT 'gold_sismos_significativos', (SELECT count(*) FROM gold_significant)
UNION ALL SELECT 'gold_evolucion_historica_anual', (SELECT count(*) FROM gold_annual)
