SELECT r._src_file, r._src_line, k._src_file AS kept_file, k._src_line AS kept_line,
       r.magnitud, k.magnitud AS magnitud_kept, r.magnitud IS NOT DISTINCT FROM k.magnitud AS misma_magnitud
FROM ranked r JOIN kept k
  ON r.fecha_local IS NOT DISTINCT FROM k.fecha_local AND r.hora_local IS NOT DISTINCT FROM k.hora_local
 AND r.latitud IS NOT DISTINCT FROM k.latitud AND r.longitud IS NOT DISTINCT FROM k.longitud
WHERE r.rn > 1
