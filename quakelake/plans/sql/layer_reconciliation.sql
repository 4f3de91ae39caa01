SELECT regla, esperado, obtenido, esperado = obtenido AS ok FROM (
SELECT 'bronze_balance' AS regla, (SELECT count(*) FROM checked) AS esperado,
       (SELECT count(*) FROM rejects) + (SELECT count(*) FROM ranked WHERE rn > 1)
       + (SELECT count(*) FROM kept WHERE fecha_local IS NULL) + (SELECT count(*) FROM silver) AS obtenido
UNION ALL SELECT 'regional_total', (SELECT count(*) FROM silver), (SELECT sum(total_sismos)::BIGINT FROM gold_regional)
UNION ALL SELECT 'temporal_total', (SELECT count(*) FROM silver), (SELECT sum(total_sismos)::BIGINT FROM gold_temporal)
UNION ALL SELECT 'annual_total', (SELECT count(*) FROM silver), (SELECT sum(total_sismos)::BIGINT FROM gold_annual)
UNION ALL SELECT 'monthly_total', (SELECT count(*) FROM silver), (SELECT sum(total_sismos)::BIGINT FROM gold_monthly)
UNION ALL SELECT 'significant_total', (SELECT sum(sismos_mag5_plus)::BIGINT FROM gold_regional), (SELECT count(*) FROM gold_significant)
) t
