SELECT hora_del_dia, count(*) AS total, avg(magnitud) AS mag
FROM fsilver WHERE hora_del_dia >= 0 GROUP BY hora_del_dia ORDER BY hora_del_dia
