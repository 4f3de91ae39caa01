WITH digests AS (
    SELECT file_name, sha256(unhex(string_agg(hex(line) || '0A', '' ORDER BY line_no))) AS hash_sha256
    FROM catalog_lines GROUP BY file_name
),
landed AS (
    SELECT d.file_name, d.hash_sha256, f.landed_at FROM digests d LEFT JOIN catalog_files f USING (file_name)
),
originals AS (
    SELECT hash_sha256, arg_min(file_name, struct_pack(late := landed_at IS NULL, t := landed_at, n := file_name)) AS original_file,
           count(*) AS copies
    FROM landed GROUP BY hash_sha256
)
SELECT l.file_name, l.hash_sha256, o.original_file, l.landed_at
FROM landed l JOIN originals o USING (hash_sha256)
WHERE o.copies > 1 AND l.file_name <> o.original_file
