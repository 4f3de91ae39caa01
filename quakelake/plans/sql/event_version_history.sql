WITH digests AS (
    SELECT file_name, sha256(unhex(string_agg(hex(line) || '0A', '' ORDER BY line_no))) AS hash_sha256
    FROM catalog_lines GROUP BY file_name
),
counted AS (
    SELECT file_name FROM digests JOIN catalog_files USING (file_name)
    QUALIFY row_number() OVER (PARTITION BY hash_sha256 ORDER BY landed_at NULLS LAST, file_name) = 1
),
in_file AS (
    SELECT * FROM checked WHERE ok AND fecha_local IS NOT NULL AND _src_file IN (SELECT file_name FROM counted)
    QUALIFY row_number() OVER (PARTITION BY fecha_local, hora_local, latitud, longitud, _src_file ORDER BY _src_line) = 1
),
compared AS (
    SELECT *, lag(_src_file) OVER w IS NULL OR lag(magnitud) OVER w IS DISTINCT FROM magnitud
              OR lag(profundidad_km) OVER w IS DISTINCT FROM profundidad_km
              OR lag(referencia) OVER w IS DISTINCT FROM referencia OR lag(estatus) OVER w IS DISTINCT FROM estatus AS changed
    FROM in_file
    WINDOW w AS (PARTITION BY fecha_local, hora_local, latitud, longitud ORDER BY landed_at NULLS LAST, _src_file)
)
SELECT fecha_local, hora_local, latitud, longitud, row_number() OVER w AS version, magnitud, profundidad_km, referencia, estatus,
       landed_at AS vigente_desde, lead(landed_at) OVER w AS vigente_hasta, _src_file, _src_line
FROM compared WHERE changed
WINDOW w AS (PARTITION BY fecha_local, hora_local, latitud, longitud ORDER BY landed_at NULLS LAST, _src_file)
