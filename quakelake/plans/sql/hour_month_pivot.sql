SELECT hora_del_dia,
       count(magnitud) FILTER (WHERE mes = 1) AS Ene,
       count(magnitud) FILTER (WHERE mes = 2) AS Feb,
       count(magnitud) FILTER (WHERE mes = 3) AS Mar,
       count(magnitud) FILTER (WHERE mes = 4) AS Abr,
       count(magnitud) FILTER (WHERE mes = 5) AS May,
       count(magnitud) FILTER (WHERE mes = 6) AS Jun,
       count(magnitud) FILTER (WHERE mes = 7) AS Jul,
       count(magnitud) FILTER (WHERE mes = 8) AS Ago,
       count(magnitud) FILTER (WHERE mes = 9) AS Sep,
       count(magnitud) FILTER (WHERE mes = 10) AS Oct,
       count(magnitud) FILTER (WHERE mes = 11) AS Nov,
       count(magnitud) FILTER (WHERE mes = 12) AS Dic
FROM fsilver WHERE hora_del_dia >= 0 GROUP BY hora_del_dia ORDER BY hora_del_dia
