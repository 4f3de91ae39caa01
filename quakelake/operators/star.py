"""Star schema over Silver: location, time and magnitude-class dimensions and the event fact.

Keys are pure expressions of the natural key, so the fact table computes
its foreign keys directly instead of joining to the (growing) dimensions,
and every build gives the same key for the same text, date or event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelake import domain, schemas
from quakelake.functions.magnitude import magnitude_class_id


def location_key(reference: Column) -> Column:
    """64-bit key of a location text (a NULL text has its own key)."""
    return F.xxhash64(F.lit("ubicacion"), reference.isNull(), F.coalesce(reference, F.lit("")))


def time_key(date: Column, hour: Column) -> Column:
    """25 slots a day since the first day of year 1: one for an unreadable hour, then one for each hour."""
    slot = F.when(hour.between(0, 23), hour + 1).otherwise(F.lit(0))
    return (F.datediff(date, F.lit("0001-01-01").cast("date")) * 25 + slot).cast("int")


def event_key() -> Column:
    """64-bit key of an event's natural key (date, time, latitude, longitude).

    A regular event, with a time of two-digit parts and coordinates of two decimals inside the
    valid box, packs its natural key into a number from 0 up, so no two of them share a key.
    Any other event has a negative number from a hash.
    """
    days = F.datediff("fecha_local", F.lit("1000-01-01").cast("date"))
    part = lambda i: F.split("hora_local", ":")[i].try_cast("int")
    second = part(0) * 3600 + part(1) * 60 + part(2)
    steps = lambda name, least: F.rint((F.col(name) - least) * 100).cast("long")
    north, east = steps("latitud", domain.LAT_MIN), steps("longitud", domain.LON_MIN)
    # Each factor is the number of values that the part behind it can take.
    packed = ((days.cast("long") * 86400 + second) * 2000 + north) * 4000 + east
    exact = lambda name, least, n: F.col(name) == F.round(F.lit(least) + n / 100, 2)
    regular = (
        F.col("hora_local").rlike("^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$")
        & F.col("fecha_local").between(F.lit("1000-01-01").cast("date"), F.lit("3999-12-31").cast("date"))
        & north.between(0, 1999) & exact("latitud", domain.LAT_MIN, north)
        & east.between(0, 3999) & exact("longitud", domain.LON_MIN, east)
    )
    hashed = F.xxhash64(F.lit("sismo"), *schemas.EVENT_KEY).bitwiseOR(F.lit(-(2**63)))
    return F.when(F.coalesce(regular, F.lit(False)), packed).otherwise(hashed)


def dim_location(silver: DataFrame) -> DataFrame:
    """One row per distinct location text with its state, region and zone."""
    out = (
        silver.select("referencia", "estado", "region_sismica", "zona_geografica")
        .dropDuplicates(["referencia"])
        .withColumn("id_ubicacion", location_key(F.col("referencia")))
        .withColumnRenamed("referencia", "referencia_original")
    )
    return schemas.conform(out, schemas.DIM_LOCATION)


def dim_time(silver: DataFrame) -> DataFrame:
    """One row per distinct (local date, hour of day) with calendar parts."""
    out = (
        silver.select("fecha_local", "hora_del_dia", "anio", "mes", "dia", "dia_semana", "estacion", "decada")
        .dropDuplicates(["fecha_local", "hora_del_dia"])
        .withColumn("id_tiempo", time_key(F.col("fecha_local"), F.col("hora_del_dia")))
        .withColumnRenamed("fecha_local", "fecha")
    )
    return schemas.conform(out, schemas.DIM_TIME)


def dim_magnitude_class(spark: SparkSession) -> DataFrame:
    """The seven magnitude classes with their half-open ranges."""
    rows = [(cid, name, lo, hi, text) for cid, lo, hi, name, text in domain.MAGNITUDE_CLASSES]
    return spark.createDataFrame(rows, schemas.DIM_MAGNITUDE_CLASS)


def fact_events(silver: DataFrame) -> DataFrame:
    """One row per Silver event with measures and keys to the three dimensions."""
    out = silver.select(
        event_key().alias("id_sismo"),
        "fecha_local",
        "hora_local",
        "fecha_utc",
        "hora_utc",
        "magnitud",
        "latitud",
        "longitud",
        "profundidad_km",
        "estatus",
        location_key(F.col("referencia")).alias("id_ubicacion"),
        time_key(F.col("fecha_local"), F.col("hora_del_dia")).alias("id_tiempo"),
        magnitude_class_id(F.col("magnitud")).alias("id_clasificacion"),
    )
    return schemas.conform(out, schemas.FACT_EVENTS)


def _pk_violations(name: str, df: DataFrame, key: str) -> DataFrame:
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    bad = F.when(F.col(key).isNull() | (F.col("n") > 1), F.col("n")).otherwise(F.lit(0))
    return per_key.agg(F.coalesce(F.sum(bad), F.lit(0)).cast("bigint").alias("violaciones")).select(
        F.lit(name).alias("regla"), "violaciones"
    )


def _fk_violations(name: str, fact: DataFrame, fk: str, dim: DataFrame, pk: str) -> DataFrame:
    keys = dim.select(F.col(pk).alias(fk)).where(F.col(fk).isNotNull())
    orphans = fact.where(F.col(fk).isNotNull()).join(keys, fk, "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("violaciones")).select(F.lit(name).alias("regla"), "violaciones")


def star_integrity(fact: DataFrame, locations: DataFrame, times: DataFrame, classes: DataFrame) -> DataFrame:
    """Violations of the four primary keys and three foreign keys; all 0 when sound."""
    parts = [
        _pk_violations("pk_dim_ubicacion", locations, "id_ubicacion"),
        _pk_violations("pk_dim_tiempo", times, "id_tiempo"),
        _pk_violations("pk_dim_clasificacion", classes, "id_clasificacion"),
        _pk_violations("pk_fact_sismos", fact, "id_sismo"),
        _fk_violations("fk_ubicacion", fact, "id_ubicacion", locations, "id_ubicacion"),
        _fk_violations("fk_tiempo", fact, "id_tiempo", times, "id_tiempo"),
        _fk_violations("fk_clasificacion", fact, "id_clasificacion", F.broadcast(classes), "id_clasificacion"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def star_silver_roundtrip(fact: DataFrame, locations: DataFrame, times: DataFrame, classes: DataFrame) -> DataFrame:
    """Enriched events rebuilt by joining the fact table to its dimensions."""
    joined = (
        fact.join(locations, "id_ubicacion", "left")
        .join(times, "id_tiempo", "left")
        # The class dimension has seven rows.
        .join(F.broadcast(classes), "id_clasificacion", "left")
    )
    return joined.select(
        "fecha_local",
        "hora_local",
        "latitud",
        "longitud",
        "magnitud",
        "profundidad_km",
        F.col("referencia_original").alias("referencia"),
        "estado",
        "region_sismica",
        "zona_geografica",
        F.col("anio").cast("int").alias("anio"),
        F.col("mes").cast("int").alias("mes"),
        F.col("hora_del_dia").cast("int").alias("hora_del_dia"),
        "dia_semana",
        F.coalesce(F.col("categoria"), F.lit(domain.NO_MAGNITUDE_CLASS)).alias("clasificacion_magnitud"),
    )
