SELECT estado, sum(total_sismos)::BIGINT AS total, max(magnitud_maxima) AS mag_max,
       sum(sismos_mag5_plus)::BIGINT AS mag5
FROM freg, fdomain d WHERE freg.anio >= greatest(2016, d.anio_desde)
GROUP BY estado ORDER BY total DESC, estado ASC LIMIT 10
