"""Declared schemas of every input and layer; nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CATALOG_LINES = "file_name string, line_no bigint, line binary"
CATALOG_FILES = "file_name string, ruta string, landed_at timestamp, fuente string, doi string"
DASHBOARD_FILTERS = (
    "request_id bigint, requested_at timestamp, anio_desde int, anio_hasta int, "
    "mag_min double, mag_max double, regiones array<string>"
)

MANIFEST = (
    "archivo string, ruta string, tamano_bytes bigint, hash_md5 string, hash_sha256 string, "
    "fecha_ingesta string, total_lineas_archivo bigint, lineas_header_omitidas int, "
    "registros_esperados bigint, fuente string, doi string"
)

BRONZE = (
    "Fecha string, Hora string, Magnitud string, Latitud string, Longitud string, "
    "Profundidad string, Referencia_de_localizacion string, Fecha_UTC string, Hora_UTC string, "
    "Estatus string, anio_evento int, ingesta_ts string, capa string, _src_file string, _src_line bigint"
)

SILVER = (
    "fecha_local date, hora_local string, fecha_utc date, hora_utc string, magnitud double, "
    "magnitud_disponible boolean, clasificacion_magnitud string, latitud double, longitud double, "
    "profundidad_km double, referencia string, estado string, region_sismica string, "
    "zona_geografica string, estatus string, anio int, mes int, dia int, hora_del_dia int, "
    "dia_semana string, estacion string, decada int"
)

REJECTS = (
    "Fecha string, Hora string, latitud double, longitud double, profundidad_km double, "
    "referencia string, _src_file string, _src_line bigint"
)

GOLD_REGIONAL = (
    "estado string, region_sismica string, zona_geografica string, anio int, total_sismos bigint, "
    "magnitud_promedio double, magnitud_maxima double, profundidad_promedio double, "
    "sismos_mag5_plus bigint, sismos_mag7_plus bigint"
)
GOLD_TEMPORAL = (
    "hora_del_dia int, dia_semana string, mes int, estacion string, total_sismos bigint, "
    "magnitud_promedio double, magnitud_maxima double"
)
GOLD_SIGNIFICANT = (
    "fecha_local date, hora_local string, magnitud double, clasificacion_magnitud string, "
    "latitud double, longitud double, profundidad_km double, estado string, region_sismica string, "
    "zona_geografica string, distancia_cdmx_km double, tsunami_probable boolean, estatus string, anio int"
)
GOLD_ANNUAL = (
    "anio int, decada int, total_sismos bigint, magnitud_promedio double, magnitud_maxima double, "
    "sismos_mag5_plus bigint, sismos_mag7_plus bigint"
)
GOLD_MONTHLY = "anio int, mes int, total_sismos bigint, magnitud_promedio double, magnitud_maxima double"

DIM_LOCATION = (
    "id_ubicacion bigint, referencia_original string, estado string, region_sismica string, "
    "zona_geografica string"
)
DIM_TIME = (
    "id_tiempo int, fecha date, anio smallint, mes tinyint, dia tinyint, hora_del_dia tinyint, "
    "dia_semana string, estacion string, decada smallint"
)
DIM_MAGNITUDE_CLASS = (
    "id_clasificacion int, categoria string, rango_min double, rango_max double, descripcion string"
)
FACT_EVENTS = (
    "id_sismo bigint, fecha_local date, hora_local string, fecha_utc date, hora_utc string, "
    "magnitud double, latitud double, longitud double, profundidad_km double, estatus string, "
    "id_ubicacion bigint, id_tiempo int, id_clasificacion int"
)

# Event key of Silver: one kept row per key.
EVENT_KEY = ["fecha_local", "hora_local", "latitud", "longitud"]


def struct(ddl: str) -> StructType:
    """StructType of a DDL column list."""
    return StructType.fromDDL(ddl)


def names(ddl: str) -> list[str]:
    return struct(ddl).fieldNames()


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in struct(ddl).fields])
