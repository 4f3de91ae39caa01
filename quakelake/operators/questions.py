"""The catalog's named business questions, answered from the Gold tables.

Several questions average per-group means without weights (a mean of
state-year or hour-group means); that is their definition, so they read
Gold and never recompute from Silver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakelake import domain
from quakelake.functions.rounding import round_half_up
from quakelake.operators.marts import event_key_order, strongest_first


def top_states_since(regional: DataFrame, since: int = domain.RECENT_SINCE_YEAR, k: int = 10) -> DataFrame:
    """The k states with most events from ``since`` on (DESCONOCIDO counts as a state)."""
    return (
        regional.where(F.col("anio") >= since)
        .groupBy("estado")
        .agg(
            F.sum("total_sismos").alias("total_sismos"),
            round_half_up(F.avg("magnitud_promedio")).alias("mag_prom"),
            F.max("magnitud_maxima").alias("mag_max"),
            F.sum("sismos_mag5_plus").alias("eventos_mag5_plus"),
        )
        .orderBy(F.col("total_sismos").desc(), F.col("estado").asc())
        .limit(k)
    )


def events_by_hour(temporal: DataFrame) -> DataFrame:
    """Events per local hour (hour -1 = unreadable time) and mean of group means."""
    return (
        temporal.where(F.col("hora_del_dia").isNotNull())
        .groupBy("hora_del_dia")
        .agg(
            F.sum("total_sismos").alias("total"),
            round_half_up(F.avg("magnitud_promedio")).alias("mag_prom"),
        )
        .orderBy("hora_del_dia")
    )


def events_by_season(temporal: DataFrame) -> DataFrame:
    """Events per season and mean of group means."""
    return (
        temporal.groupBy("estacion")
        .agg(
            F.sum("total_sismos").alias("total"),
            round_half_up(F.avg("magnitud_promedio")).alias("mag_prom"),
        )
        .orderBy(F.col("total").desc(), F.col("estacion").asc())
    )


def region_risk_significant(significant: DataFrame) -> DataFrame:
    """Regions ranked by significant events, with their true mean and max magnitude."""
    return (
        significant.groupBy("region_sismica")
        .agg(
            F.count(F.lit(1)).alias("eventos_significativos"),
            round_half_up(F.avg("magnitud")).alias("mag_prom"),
            F.max("magnitud").alias("mag_max"),
        )
        .orderBy(F.col("eventos_significativos").desc(), F.col("region_sismica").asc())
    )


def strongest_events(significant: DataFrame, k: int = 10) -> DataFrame:
    """The k strongest events with state, region, depth and distance."""
    return significant.orderBy(*strongest_first()).limit(k).select(
        "fecha_local", "magnitud", "estado", "region_sismica", "profundidad_km", "distancia_cdmx_km"
    )


def events_by_decade(annual: DataFrame) -> DataFrame:
    """Totals, strong-event counts and max magnitude per decade."""
    return (
        annual.groupBy("decada")
        .agg(
            F.sum("total_sismos").alias("total"),
            F.sum("sismos_mag5_plus").alias("mag5_plus"),
            F.sum("sismos_mag7_plus").alias("mag7_plus"),
            F.max("magnitud_maxima").alias("mag_max"),
        )
        .orderBy("decada")
    )


def depth_by_zone(regional: DataFrame) -> DataFrame:
    """Mean of state-year mean depths and total events per geographic zone."""
    return (
        regional.groupBy("zona_geografica")
        .agg(
            round_half_up(F.avg("profundidad_promedio")).alias("prof_prom_km"),
            F.sum("total_sismos").alias("total"),
        )
        .orderBy(F.col("total").desc(), F.col("zona_geografica").asc())
    )


def significant_by_year_region(significant: DataFrame) -> DataFrame:
    """Significant events per (year, region), for a heat map."""
    return (
        significant.groupBy("anio", "region_sismica")
        .agg(F.count(F.lit(1)).alias("eventos"))
        .orderBy(F.col("anio").desc(), F.col("eventos").desc(), F.col("region_sismica").asc())
    )


def tsunami_candidates(significant: DataFrame) -> DataFrame:
    """Events flagged as possible tsunami sources, strongest first."""
    return (
        significant.where(F.col("tsunami_probable"))
        .orderBy(*strongest_first())
        .select("fecha_local", "magnitud", "estado", "profundidad_km", "latitud", "longitud")
    )


def known_date_events(significant: DataFrame, dates: list[str] = domain.KNOWN_DATES) -> DataFrame:
    """Significant events on well-known earthquake dates (local date)."""
    wanted = [F.lit(d).cast("date") for d in dates]
    return (
        significant.where(F.col("fecha_local").isin(wanted))
        .orderBy(F.col("fecha_local").asc(), F.col("magnitud").desc_nulls_last(), *event_key_order()[1:])
        .select("fecha_local", "magnitud", "estado", "region_sismica")
    )
