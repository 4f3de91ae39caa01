"""Typing, validation and first-wins deduplication of Bronze records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quakelake import domain, schemas
from quakelake.functions.parsing import strict_date, to_number
from quakelake.operators.joins import broadcast_if_small

def source_order() -> list[Column]:
    """Source order of records: files by landing time then name, lines by number."""
    return [
        F.col("_landed_at").asc_nulls_last(),
        F.col("_src_file").asc(),
        F.col("_src_line").asc(),
    ]


def type_records(bronze: DataFrame) -> DataFrame:
    """Typed columns of each Bronze record; unreadable values become NULL.

    Lineage columns are dropped; the source position (_src_file,
    _src_line) and the raw date and time are carried for auditing.
    """
    return bronze.select(
        strict_date(F.col("Fecha")).alias("fecha_local"),
        F.col("Hora").alias("hora_local"),
        strict_date(F.col("Fecha_UTC")).alias("fecha_utc"),
        F.col("Hora_UTC").alias("hora_utc"),
        to_number(F.col("Magnitud")).alias("magnitud"),
        to_number(F.col("Latitud")).alias("latitud"),
        to_number(F.col("Longitud")).alias("longitud"),
        to_number(F.col("Profundidad")).alias("profundidad_km"),
        F.col("Referencia_de_localizacion").alias("referencia"),
        F.col("Estatus").alias("estatus"),
        F.col("Fecha").alias("_raw_fecha"),
        F.col("Hora").alias("_raw_hora"),
        "_src_file",
        "_src_line",
    )


def in_bounds(
    lat_range: tuple = (domain.LAT_MIN, domain.LAT_MAX),
    lon_range: tuple = (domain.LON_MIN, domain.LON_MAX),
    depth_range: tuple = (domain.DEPTH_MIN, domain.DEPTH_MAX),
) -> Column:
    """True when latitude, longitude and depth are present and inside the box."""
    ok = (
        F.col("latitud").between(*lat_range)
        & F.col("longitud").between(*lon_range)
        & F.col("profundidad_km").between(*depth_range)
    )
    return F.coalesce(ok, F.lit(False))


def split_by_bounds(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected) rows of the bounds check; a missing value rejects.

    As an exploded array of one, the check reads the typed values. A plain condition would be
    moved down to where the lines are split, and would read every text several times more.
    """
    flagged = typed.select("*", F.explode(F.array(in_bounds())).alias("_ok"))
    return flagged.where("_ok").drop("_ok"), flagged.where(~F.col("_ok")).drop("_ok")


def rejects_table(rejected: DataFrame) -> DataFrame:
    """Audit columns of rejected records: raw date and time, typed position."""
    return rejected.select(
        F.col("_raw_fecha").alias("Fecha"),
        F.col("_raw_hora").alias("Hora"),
        "latitud",
        "longitud",
        "profundidad_km",
        "referencia",
        "_src_file",
        "_src_line",
    )


def with_source_order(df: DataFrame, files: DataFrame) -> DataFrame:
    """Attach each record's file landing time, the first key of source order."""
    landed = files.select(F.col("file_name").alias("_src_file"), F.col("landed_at").alias("_landed_at"))
    return df.join(broadcast_if_small(landed), "_src_file", "left")


def keep_first(valid: DataFrame, keys: list[str] = schemas.EVENT_KEY) -> DataFrame:
    """First row per event key in source order; NULL key values compare equal.

    Planned as a row_number window with limit 1, which Spark runs as a
    partial top-1 per key before the shuffle, so even a key with a huge
    number of copies sends at most one row per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*source_order())
    return valid.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def keep_new(valid: DataFrame, known: DataFrame, keys: list[str] = schemas.EVENT_KEY) -> DataFrame:
    """First row in source order of each event key that ``known`` does not hold; NULL key values compare equal.

    Known keys take part in the search for first rows and win it, so the rows are dealt out by key
    once, not a second time for a join.
    """
    held = known.select(*keys, F.lit(True).alias("_known"))
    both = valid.withColumn("_known", F.lit(False)).unionByName(held, allowMissingColumns=True)
    w = Window.partitionBy(*keys).orderBy(F.col("_known").desc(), *source_order())
    return both.withColumn("_rn", F.row_number().over(w)).where((F.col("_rn") == 1) & ~F.col("_known")).drop("_rn", "_known")


def duplicates_with_kept(valid: DataFrame, kept: DataFrame, keys: list[str] = schemas.EVENT_KEY) -> DataFrame:
    """Every valid row removed as a duplicate, next to the row kept for its key.

    Removed rows are the valid rows that are not the kept row of their key;
    they are matched to the kept row with NULL-safe key equality.
    """
    k = kept.select(
        *[F.col(c).alias(f"_k_{c}") for c in keys],
        F.col("_src_file").alias("kept_file"),
        F.col("_src_line").alias("kept_line"),
        F.col("magnitud").alias("magnitud_kept"),
    )
    cond = [valid[c].eqNullSafe(k[f"_k_{c}"]) for c in keys]
    joined = valid.join(k, cond, "inner")
    return joined.where(
        (F.col("_src_file") != F.col("kept_file")) | (F.col("_src_line") != F.col("kept_line"))
    ).select(
        "_src_file",
        "_src_line",
        "kept_file",
        "kept_line",
        "magnitud",
        "magnitud_kept",
        F.col("magnitud").eqNullSafe(F.col("magnitud_kept")).alias("misma_magnitud"),
    )


def drop_undated(kept: DataFrame) -> DataFrame:
    """Remove kept rows without a local date (they cannot be placed in time)."""
    return kept.where(F.col("fecha_local").isNotNull())
