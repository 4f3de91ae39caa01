SELECT g.* FROM gold_annual g, fdomain d WHERE g.anio BETWEEN d.anio_desde AND d.anio_hasta
