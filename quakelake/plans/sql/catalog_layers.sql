-- The catalog layers rebuilt in DuckDB SQL straight from catalog_lines and
-- catalog_files, as an independent statement of what the Spark jobs compute.
-- Placeholders in braces are filled from the domain constants.
lines AS (
    SELECT file_name, line_no,
           regexp_replace(
               (string_split(line::VARCHAR, '\x'))[1]
               || array_to_string(list_transform((string_split(line::VARCHAR, '\x'))[2:],
                      lambda p: chr(('0x' || substr(p, 1, 2))::INTEGER) || substr(p, 3)), ''),
               '\r$', '') AS text
    FROM catalog_lines
),
headers AS (
    SELECT file_name,
           any_value(list_transform(string_split(text, ','),
               lambda x: replace(regexp_replace(x, '^\s+|\s+$', '', 'g'), ' ', '_'))) AS header
    FROM lines WHERE line_no = 5 GROUP BY file_name
),
records AS (
    SELECT l.file_name AS _src_file, l.line_no AS _src_line, h.header,
           list_transform(regexp_extract_all(',' || l.text, ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda f: CASE WHEN length(f) >= 2 AND f[1] = '"' AND f[-1] = '"'
                         THEN replace(f[2:-2], '""', '"') ELSE f END) AS vals
    FROM lines l JOIN headers h USING (file_name)
    WHERE l.line_no > 5 AND l.text <> ''
),
bound AS (
    SELECT _src_file, _src_line, {bind_fields}
    FROM records
),
bronze AS (
    SELECT _src_file, _src_line, {null_fields}
    FROM bound
),
typed AS (
    SELECT b._src_file, b._src_line, b.Fecha, b.Hora,
           CASE WHEN regexp_full_match(b.Fecha, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_strptime(b.Fecha, '%Y-%m-%d')::DATE END AS fecha_local,
           b.Hora AS hora_local,
           CASE WHEN regexp_full_match(b.Fecha_UTC, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_strptime(b.Fecha_UTC, '%Y-%m-%d')::DATE END AS fecha_utc,
           b.Hora_UTC AS hora_utc,
           {number_fields},
           b.Referencia_de_localizacion AS referencia,
           b.Estatus AS estatus,
           f.landed_at
    FROM bronze b LEFT JOIN catalog_files f ON f.file_name = b._src_file
),
checked AS (
    SELECT *, coalesce(latitud BETWEEN {lat_min} AND {lat_max}
                       AND longitud BETWEEN {lon_min} AND {lon_max}
                       AND profundidad_km BETWEEN {depth_min} AND {depth_max}, false) AS ok
    FROM typed
),
rejects AS (
    SELECT Fecha, Hora, latitud, longitud, profundidad_km, referencia, _src_file, _src_line
    FROM checked WHERE NOT ok
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY fecha_local, hora_local, latitud, longitud
                                 ORDER BY landed_at NULLS LAST, _src_file, _src_line) AS rn
    FROM checked WHERE ok
),
kept AS (SELECT * FROM ranked WHERE rn = 1),
located AS (
    SELECT *, {state_case} AS estado
    FROM kept
),
silver_all AS (
    SELECT fecha_local, hora_local, fecha_utc, hora_utc, magnitud,
           magnitud IS NOT NULL AS magnitud_disponible,
           {class_case} AS clasificacion_magnitud,
           latitud, longitud, profundidad_km, referencia, estado,
           {region_case} AS region_sismica,
           {zone_case} AS zona_geografica,
           estatus,
           year(fecha_local)::INTEGER AS anio,
           month(fecha_local)::INTEGER AS mes,
           day(fecha_local)::INTEGER AS dia,
           CASE WHEN regexp_full_match(hora_local, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
                 AND TRY_CAST(split_part(hora_local, ':', 1) AS INTEGER) <= 23
                 AND TRY_CAST(split_part(hora_local, ':', 2) AS INTEGER) <= 59
                 AND TRY_CAST(split_part(hora_local, ':', 3) AS INTEGER) <= 59
                THEN TRY_CAST(split_part(hora_local, ':', 1) AS INTEGER) ELSE -1 END AS hora_del_dia,
           dayname(fecha_local) AS dia_semana,
           {season_case} AS estacion,
           (year(fecha_local) // 10 * 10)::INTEGER AS decada
    FROM located
),
silver AS (SELECT * FROM silver_all WHERE fecha_local IS NOT NULL),
gold_regional AS (
    SELECT estado, region_sismica, zona_geografica, anio,
           count(*) AS total_sismos, avg(magnitud) AS magnitud_promedio, max(magnitud) AS magnitud_maxima,
           avg(profundidad_km) AS profundidad_promedio,
           count(*) FILTER (WHERE magnitud >= 5) AS sismos_mag5_plus,
           count(*) FILTER (WHERE magnitud >= 7) AS sismos_mag7_plus
    FROM silver GROUP BY estado, region_sismica, zona_geografica, anio
),
gold_temporal AS (
    SELECT hora_del_dia, dia_semana, mes, estacion,
           count(*) AS total_sismos, avg(magnitud) AS magnitud_promedio, max(magnitud) AS magnitud_maxima
    FROM silver GROUP BY hora_del_dia, dia_semana, mes, estacion
),
gold_significant AS (
    SELECT fecha_local, hora_local, magnitud, clasificacion_magnitud, latitud, longitud, profundidad_km,
           estado, region_sismica, zona_geografica,
           round_even(2 * {radius} * asin(sqrt(
               pow(sin(radians(latitud - {lat0}) / 2), 2)
               + cos(radians({lat0})) * cos(radians(latitud)) * pow(sin(radians(longitud - {lon0}) / 2), 2)
           )) * 100, 0) / 100 AS distancia_cdmx_km,
           coalesce(magnitud >= 7 AND region_sismica IN ('Costa', 'Pacifico'), false) AS tsunami_probable,
           estatus, anio
    FROM silver WHERE magnitud >= 5
),
gold_annual AS (
    SELECT anio, decada, count(*) AS total_sismos, avg(magnitud) AS magnitud_promedio,
           max(magnitud) AS magnitud_maxima,
           count(*) FILTER (WHERE magnitud >= 5) AS sismos_mag5_plus,
           count(*) FILTER (WHERE magnitud >= 7) AS sismos_mag7_plus
    FROM silver GROUP BY anio, decada
),
gold_monthly AS (
    SELECT anio, mes, count(*) AS total_sismos, avg(magnitud) AS magnitud_promedio,
           max(magnitud) AS magnitud_maxima
    FROM silver GROUP BY anio, mes
),
fdomain AS (
    SELECT min(s.anio) AS anio_min, max(s.anio) AS anio_max,
           greatest(min(s.anio), 2000) AS anio_desde, max(s.anio) AS anio_hasta,
           5.0::DOUBLE AS mag_min, 8.5::DOUBLE AS mag_max,
           (SELECT coalesce(list_sort(list(DISTINCT region_sismica)), []::VARCHAR[])
              FROM gold_significant WHERE region_sismica IS NOT NULL) AS regiones
    FROM silver s
),
fsig AS (
    SELECT g.* FROM gold_significant g, fdomain d
    WHERE g.anio BETWEEN d.anio_desde AND d.anio_hasta
      AND g.magnitud BETWEEN d.mag_min AND d.mag_max
      AND list_contains(d.regiones, g.region_sismica)
),
freg AS (
    SELECT g.* FROM gold_regional g, fdomain d
    WHERE g.anio BETWEEN d.anio_desde AND d.anio_hasta AND list_contains(d.regiones, g.region_sismica)
),
fsilver AS (
    SELECT s.* FROM silver s, fdomain d WHERE s.anio BETWEEN d.anio_desde AND d.anio_hasta
),
requests AS (
    SELECT request_id, any_value(anio_desde) AS anio_desde, any_value(anio_hasta) AS anio_hasta,
           any_value(mag_min) AS mag_min, any_value(mag_max) AS mag_max, any_value(regiones) AS regiones
    FROM dashboard_filters GROUP BY request_id
)
