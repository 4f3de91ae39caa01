WITH per_file AS (
    SELECT _src_file AS file_name, count(*) AS eventos, min(fecha_local) AS fecha_min, max(fecha_local) AS fecha_max
    FROM kept WHERE fecha_local IS NOT NULL GROUP BY 1
),
log AS (
    SELECT f.file_name, f.landed_at, p.eventos, p.fecha_min, p.fecha_max,
           max(p.fecha_max) OVER (ORDER BY f.landed_at NULLS LAST, f.file_name
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS fecha_max_previa
    FROM catalog_files f LEFT JOIN per_file p USING (file_name)
),
late AS (
    SELECT k._src_file AS file_name, count(*) AS atrasados
    FROM kept k JOIN log l ON l.file_name = k._src_file
    WHERE k.fecha_local IS NOT NULL AND k.fecha_local < l.fecha_max_previa GROUP BY 1
)
SELECT l.file_name, l.landed_at, coalesce(l.eventos, 0) AS eventos, l.fecha_min, l.fecha_max, l.fecha_max_previa,
       coalesce(late.atrasados, 0) AS atrasados
FROM log l LEFT JOIN late USING (file_name)
