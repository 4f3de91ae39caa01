SELECT b.bin::INTEGER AS bin, b.desde, b.hasta,
       (SELECT count(*) FROM fsig s WHERE CASE WHEN b.bin = 1 THEN s.magnitud >= b.desde ELSE s.magnitud > b.desde END
                                        AND s.magnitud <= b.hasta) AS eventos
FROM (SELECT i AS bin, (4.5 + 0.5 * i)::DOUBLE AS desde, (5.0 + 0.5 * i)::DOUBLE AS hasta FROM range(1, 8) t(i)) b
ORDER BY bin
