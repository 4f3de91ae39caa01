"""Gold summary tables built from Silver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakelake import domain, schemas
from quakelake.functions.geo import distance_km


def _base_measures() -> list[Column]:
    """Rows (magnitude or not), mean and max of the known magnitudes."""
    return [
        F.count(F.lit(1)).alias("total_sismos"),
        F.avg("magnitud").alias("magnitud_promedio"),
        F.max("magnitud").alias("magnitud_maxima"),
    ]


def _strong_counts() -> list[Column]:
    """Counts of magnitude >= 5 and >= 7; 0 for a group without magnitudes."""
    return [
        F.count_if(F.col("magnitud") >= domain.SIGNIFICANT_MIN_MAGNITUDE).alias("sismos_mag5_plus"),
        F.count_if(F.col("magnitud") >= domain.STRONG_MIN_MAGNITUDE).alias("sismos_mag7_plus"),
    ]


def gold_regional(silver: DataFrame) -> DataFrame:
    """Seismicity per state and year with depth and strong-event counts."""
    out = silver.groupBy("estado", "region_sismica", "zona_geografica", "anio").agg(
        *_base_measures(),
        F.avg("profundidad_km").alias("profundidad_promedio"),
        *_strong_counts(),
    )
    return schemas.conform(out, schemas.GOLD_REGIONAL)


def gold_regional_order() -> list[Column]:
    """Stored order of the regional table: most active groups first, key as tie-break."""
    return [
        F.col("total_sismos").desc(),
        F.col("estado").asc(),
        F.col("region_sismica").asc(),
        F.col("zona_geografica").asc(),
        F.col("anio").asc(),
    ]


def gold_temporal(silver: DataFrame) -> DataFrame:
    """Events per hour of day, weekday, month and season."""
    out = silver.groupBy("hora_del_dia", "dia_semana", "mes", "estacion").agg(*_base_measures())
    return schemas.conform(out, schemas.GOLD_TEMPORAL)


def add_distance(df: DataFrame) -> DataFrame:
    """Great-circle distance to the capital, km, two decimals."""
    return df.withColumn("distancia_cdmx_km", distance_km(F.col("latitud"), F.col("longitud")))


def flag_tsunami(df: DataFrame) -> DataFrame:
    """Possible tsunami source: magnitude >= 7 on the Costa or Pacifico region."""
    flag = (F.col("magnitud") >= domain.TSUNAMI_MIN_MAGNITUDE) & F.col("region_sismica").isin(domain.TSUNAMI_REGIONS)
    return df.withColumn("tsunami_probable", F.coalesce(flag, F.lit(False)))


def gold_significant(silver: DataFrame, min_magnitude: float = domain.SIGNIFICANT_MIN_MAGNITUDE) -> DataFrame:
    """Significant events (magnitude >= 5) with distance and tsunami flag."""
    sig = silver.where(F.col("magnitud") >= min_magnitude)
    return schemas.conform(flag_tsunami(add_distance(sig)), schemas.GOLD_SIGNIFICANT)


def strongest_first() -> list[Column]:
    """Strongest first; the event key breaks ties so the order is total."""
    return [
        F.col("magnitud").desc_nulls_last(),
        *event_key_order(),
    ]


def event_key_order() -> list[Column]:
    """Event key ascending, NULLs first."""
    return [
        F.col("fecha_local").asc_nulls_first(),
        F.col("hora_local").asc_nulls_first(),
        F.col("latitud").asc_nulls_first(),
        F.col("longitud").asc_nulls_first(),
    ]


def gold_annual(silver: DataFrame) -> DataFrame:
    """Historical evolution per year (years without events are absent)."""
    out = silver.groupBy("anio", "decada").agg(*_base_measures(), *_strong_counts())
    return schemas.conform(out, schemas.GOLD_ANNUAL)


def gold_monthly(silver: DataFrame) -> DataFrame:
    """Historical evolution per year and month."""
    out = silver.groupBy("anio", "mes").agg(*_base_measures())
    return schemas.conform(out, schemas.GOLD_MONTHLY)
