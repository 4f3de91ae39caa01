SELECT anio_min, anio_max, anio_desde, anio_hasta, mag_min, mag_max,
       3.0::DOUBLE AS mag_floor, 8.5::DOUBLE AS mag_ceiling, regiones
FROM fdomain
