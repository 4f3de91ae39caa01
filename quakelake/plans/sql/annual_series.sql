SELECT g.anio, g.total_sismos, g.sismos_mag5_plus FROM gold_annual g, fdomain d
WHERE g.anio BETWEEN d.anio_desde AND d.anio_hasta AND g.anio IS NOT NULL AND g.total_sismos IS NOT NULL
ORDER BY g.anio
