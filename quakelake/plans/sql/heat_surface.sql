WITH steps AS (SELECT unnest(range(-37, 38)) AS d),
weights AS (
    SELECT x.d AS dx, y.d AS dy, sqrt(x.d * x.d + y.d * y.d) AS r, CASE WHEN r <= 15 THEN 1 ELSE (37 - r) / 22 END AS w
    FROM steps x, steps y WHERE sqrt(x.d * x.d + y.d * y.d) < 37
),
points AS (
    SELECT floor(8192 * (longitud + 180) / 360)::INTEGER AS x,
           floor(8192 * (0.5 - ln(tan(pi() / 4 + radians(latitud) / 2)) / (2 * pi())))::INTEGER AS y, magnitud
    FROM fsig WHERE latitud IS NOT NULL AND longitud IS NOT NULL AND magnitud IS NOT NULL
)
SELECT (x + dx)::INTEGER AS pixel_x, (y + dy)::INTEGER AS pixel_y,
       sum(magnitud * w / (SELECT sum(w) FROM weights)) AS intensidad
FROM points, weights GROUP BY ALL
