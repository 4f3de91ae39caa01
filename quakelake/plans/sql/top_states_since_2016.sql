SELECT estado, sum(total_sismos)::BIGINT AS total_sismos,
       floor(avg(magnitud_promedio) * 100 + 0.5 + 1e-7) / 100 AS mag_prom,
       max(magnitud_maxima) AS mag_max, sum(sismos_mag5_plus)::BIGINT AS eventos_mag5_plus
FROM gold_regional WHERE anio >= 2016 GROUP BY estado
ORDER BY total_sismos DESC, estado ASC LIMIT 10
