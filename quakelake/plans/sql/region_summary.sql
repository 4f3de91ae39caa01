SELECT region_sismica, sum(total_sismos)::BIGINT AS total, sum(sismos_mag5_plus)::BIGINT AS mag5,
       sum(sismos_mag7_plus)::BIGINT AS mag7
FROM freg GROUP BY region_sismica
