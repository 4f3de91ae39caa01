SELECT * FROM (
    SELECT estado, sum(total_sismos)::BIGINT AS total, max(magnitud_maxima) AS mag_max, avg(magnitud_promedio) AS mag_prom
    FROM freg GROUP BY estado ORDER BY total DESC, estado ASC LIMIT 15
) ORDER BY total ASC
