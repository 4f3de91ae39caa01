"""Enrichment of validated events: location labels, magnitude class, calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakelake import schemas
from quakelake.functions.calendar import decade_of, season_of, weekday_name
from quakelake.functions.geo import region_of, state_from_reference, zone_of
from quakelake.functions.magnitude import magnitude_class
from quakelake.functions.parsing import hour_of_day


def add_location(df: DataFrame) -> DataFrame:
    """estado from the reference's trailing code, then its region and zone."""
    df = df.withColumn("estado", state_from_reference(F.col("referencia")))
    df = df.withColumn("region_sismica", region_of(F.col("estado")))
    return df.withColumn("zona_geografica", zone_of(F.col("region_sismica")))


def add_magnitude_info(df: DataFrame) -> DataFrame:
    """Availability flag and class; missing magnitudes are kept, never imputed."""
    return df.withColumns(
        {
            "magnitud_disponible": F.col("magnitud").isNotNull(),
            "clasificacion_magnitud": magnitude_class(F.col("magnitud")),
        }
    )


def add_calendar(df: DataFrame) -> DataFrame:
    """Calendar parts of the local date and the hour of the local time (-1 if unreadable)."""
    d = F.col("fecha_local")
    df = df.withColumns(
        {
            "anio": F.year(d),
            "mes": F.month(d),
            "dia": F.dayofmonth(d),
            "hora_del_dia": hour_of_day(F.col("hora_local")),
            "dia_semana": weekday_name(d),
        }
    )
    return df.withColumns({"estacion": season_of(F.col("mes")), "decada": decade_of(F.col("anio"))})


def derive(df: DataFrame) -> DataFrame:
    """All Silver derivations beside the columns at hand."""
    return add_calendar(add_magnitude_info(add_location(df)))


def enrich(df: DataFrame) -> DataFrame:
    """All Silver derivations, returned in the Silver column order."""
    return schemas.conform(derive(df), schemas.SILVER)
