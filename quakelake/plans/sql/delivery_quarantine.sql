WITH long_records AS (
    SELECT _src_file AS file_name, count(*) FILTER (WHERE len(vals) > len(header)) AS n FROM records GROUP BY _src_file
),
known AS (
    SELECT file_name, header, list_filter(header, lambda x: list_contains([{field_names}], x)) AS fields FROM headers
),
forms AS (
    SELECT file_name,
           CASE WHEN header IS NULL THEN 'sin encabezado'
                WHEN len(fields) <> 10 OR len(list_distinct(fields)) <> 10 THEN 'encabezado incompleto'
                WHEN n > 0 THEN 'registro largo' END AS motivo,
           coalesce(n, 0) AS n
    FROM (SELECT file_name FROM catalog_files UNION SELECT file_name FROM catalog_lines)
    LEFT JOIN known USING (file_name) LEFT JOIN long_records USING (file_name)
),
sound AS (
    SELECT _src_file, fecha_local, row_number() OVER (PARTITION BY fecha_local, hora_local, latitud, longitud
                                                      ORDER BY landed_at NULLS LAST, _src_file, _src_line) AS rn
    FROM checked WHERE ok AND _src_file IN (SELECT file_name FROM forms WHERE motivo IS NULL)
)
SELECT file_name, any_value(motivo) AS motivo,
       CASE WHEN any_value(motivo) IS NULL OR any_value(motivo) = 'registro largo' THEN any_value(n) END AS registros_largos,
       count(_src_file) AS silver
FROM forms LEFT JOIN sound ON _src_file = file_name AND rn = 1 AND fecha_local IS NOT NULL
GROUP BY file_name
