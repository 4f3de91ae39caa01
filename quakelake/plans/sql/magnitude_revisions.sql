WITH per_key AS (
    SELECT fecha_local, hora_local, latitud, longitud,
           arg_min(struct_pack(m := magnitud, f := _src_file), rn) AS first_rec,
           arg_max(struct_pack(m := magnitud, f := _src_file), rn) AS last_rec,
           count(*) AS copias, count(DISTINCT coalesce(CAST(magnitud AS VARCHAR), '-')) AS magnitudes
    FROM ranked WHERE fecha_local IS NOT NULL GROUP BY fecha_local, hora_local, latitud, longitud
)
SELECT fecha_local, hora_local, latitud, longitud,
       first_rec.m AS magnitud_kept, first_rec.f AS kept_file,
       last_rec.m AS magnitud_ultima, last_rec.f AS ultimo_file, copias, magnitudes
FROM per_key WHERE magnitudes > 1
