SELECT hora_del_dia, sum(total_sismos)::BIGINT AS total,
       floor(avg(magnitud_promedio) * 100 + 0.5 + 1e-7) / 100 AS mag_prom
FROM gold_temporal WHERE hora_del_dia IS NOT NULL GROUP BY hora_del_dia ORDER BY hora_del_dia
