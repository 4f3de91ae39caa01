WITH l AS (
    SELECT file_name, count(*) - 5 AS registros_esperados,
           count(*) FILTER (WHERE line_no > 5 AND text = '') AS lineas_vacias
    FROM lines GROUP BY file_name),
b AS (SELECT _src_file AS file_name, count(*) AS n FROM bronze GROUP BY 1),
r AS (SELECT _src_file AS file_name, count(*) AS n FROM rejects GROUP BY 1)
SELECT l.file_name, l.registros_esperados, l.lineas_vacias, coalesce(b.n, 0) AS registros_bronze,
       coalesce(r.n, 0) AS rechazados, l.registros_esperados = l.lineas_vacias + coalesce(b.n, 0) AS ok
FROM l LEFT JOIN b USING (file_name) LEFT JOIN r USING (file_name)
