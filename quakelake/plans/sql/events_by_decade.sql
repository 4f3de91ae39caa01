SELECT decada, sum(total_sismos)::BIGINT AS total, sum(sismos_mag5_plus)::BIGINT AS mag5_plus,
       sum(sismos_mag7_plus)::BIGINT AS mag7_plus, max(magnitud_maxima) AS mag_max
FROM gold_annual GROUP BY decada ORDER BY decada
