WITH b AS (SELECT _src_file, Referencia_de_localizacion AS referencia FROM bronze),
s AS (
    SELECT _src_file, referencia, {state_case} AS estado,
           CASE WHEN contains(referencia, ',')
                THEN regexp_replace(regexp_extract(referencia, ',([^,]*)$', 1), '^{ws}+|{ws}+$', '', 'g') END AS sufijo
    FROM b
),
per_file AS (
    SELECT _src_file AS file_name, count(*) AS registros,
           count(*) FILTER (WHERE estado = 'DESCONOCIDO') AS sin_estado,
           count(DISTINCT sufijo) FILTER (WHERE estado = 'DESCONOCIDO') AS sufijos_distintos
    FROM s GROUP BY 1
)
SELECT f.file_name, f.landed_at, coalesce(p.registros, 0) AS registros, coalesce(p.sin_estado, 0) AS sin_estado,
       CASE WHEN coalesce(p.registros, 0) > 0 THEN 100.0 * p.sin_estado / p.registros END AS pct_sin_estado,
       coalesce(p.sufijos_distintos, 0) AS sufijos_distintos
FROM catalog_files f LEFT JOIN per_file p USING (file_name)
