WITH outcomes AS (
    SELECT _src_file AS file_name, 0 AS duplicado, 1 AS rechazado, 0 AS sin_fecha, 0 AS silver FROM rejects
    UNION ALL
    SELECT _src_file, (rn > 1)::INTEGER, 0, (rn = 1 AND fecha_local IS NULL)::INTEGER, (rn = 1 AND fecha_local IS NOT NULL)::INTEGER FROM ranked
),
names AS (SELECT file_name FROM catalog_files UNION SELECT file_name FROM catalog_lines)
SELECT file_name, any_value(f.landed_at) AS landed_at, count(o.silver) AS registros,
       coalesce(sum(rechazado), 0)::BIGINT AS rechazados, coalesce(sum(duplicado), 0)::BIGINT AS duplicados,
       coalesce(sum(o.sin_fecha), 0)::BIGINT AS sin_fecha, coalesce(sum(o.silver), 0)::BIGINT AS silver
FROM names LEFT JOIN catalog_files f USING (file_name) LEFT JOIN outcomes o USING (file_name)
GROUP BY file_name
