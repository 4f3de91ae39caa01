SELECT zona_geografica, floor(avg(profundidad_promedio) * 100 + 0.5 + 1e-7) / 100 AS prof_prom_km,
       sum(total_sismos)::BIGINT AS total
FROM gold_regional GROUP BY zona_geografica ORDER BY total DESC
