WITH sized AS (
    SELECT region_sismica, decada, magnitud, count(*) AS n
    FROM silver WHERE clasificacion_magnitud <> 'Sin magnitud' GROUP BY ALL
),
mc AS (
    SELECT region_sismica, decada, arg_max(magnitud, (n, magnitud)) AS mc FROM sized GROUP BY ALL
),
fit AS (
    SELECT region_sismica, decada, any_value(mc) AS magnitud_completitud, sum(n)::BIGINT AS eventos,
           sum(n) FILTER (WHERE magnitud >= mc)::BIGINT AS eventos_completos,
           sum(n * magnitud) FILTER (WHERE magnitud >= mc) / sum(n) FILTER (WHERE magnitud >= mc) AS magnitud_media
    FROM sized JOIN mc USING (region_sismica, decada) GROUP BY region_sismica, decada
)
SELECT *, log10(exp(1)) / (magnitud_media - (magnitud_completitud - 0.05)) AS valor_b,
       log10(eventos_completos) + log10(exp(1)) / (magnitud_media - (magnitud_completitud - 0.05)) * magnitud_completitud AS valor_a
FROM fit
