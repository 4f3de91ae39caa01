SELECT CASE WHEN contains(referencia, ',')
            THEN regexp_replace(regexp_extract(referencia, ',([^,]*)$', 1), '^{ws}+|{ws}+$', '', 'g') END AS sufijo,
       count(*) AS filas
FROM silver WHERE estado = 'DESCONOCIDO' GROUP BY 1
