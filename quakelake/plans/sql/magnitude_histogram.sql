WITH m AS (SELECT magnitud FROM silver WHERE magnitud IS NOT NULL),
     r AS (SELECT min(magnitud) AS lo, max(magnitud) AS hi, count(*) AS n FROM m),
     binned AS (SELECT least(40, floor((magnitud - r.lo) / ((r.hi - r.lo) / 40)) + 1)::INTEGER AS bin
                FROM m, r WHERE r.hi > r.lo),
     counts AS (SELECT bin, count(*) AS c FROM binned GROUP BY bin)
SELECT i::INTEGER AS bin, r.lo + (i - 1) * ((r.hi - r.lo) / 40) AS desde, r.lo + i * ((r.hi - r.lo) / 40) AS hasta,
       coalesce(c.c, 0) AS eventos
FROM r CROSS JOIN range(1, 41) t(i) LEFT JOIN counts c ON c.bin = i WHERE r.hi > r.lo
UNION ALL
SELECT 1, r.lo, r.hi, r.n FROM r WHERE r.hi = r.lo
