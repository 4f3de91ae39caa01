SELECT *,
       coalesce(year(CASE WHEN regexp_full_match(Fecha, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                          THEN try_strptime(Fecha, '%Y-%m-%d')::DATE END), -1)::INTEGER AS anio_evento,
       'bronze' AS capa
FROM bronze
