WITH gained AS (
    SELECT date_trunc('month', landed_at)::DATE AS mes_entrega, year(fecha_local)::INTEGER AS anio, count(*) AS sismos_nuevos
    FROM kept WHERE fecha_local IS NOT NULL GROUP BY ALL
)
SELECT mes_entrega, anio, (sum(sismos_nuevos) OVER so_far - sismos_nuevos)::BIGINT AS sismos_antes, sismos_nuevos,
       (sum(sismos_nuevos) OVER so_far)::BIGINT AS sismos_despues
FROM gained WINDOW so_far AS (PARTITION BY anio ORDER BY mes_entrega)
