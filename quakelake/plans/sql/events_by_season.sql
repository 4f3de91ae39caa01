SELECT estacion, sum(total_sismos)::BIGINT AS total,
       floor(avg(magnitud_promedio) * 100 + 0.5 + 1e-7) / 100 AS mag_prom
FROM gold_temporal GROUP BY estacion ORDER BY total DESC
