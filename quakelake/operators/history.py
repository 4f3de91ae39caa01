"""Every revision of an earthquake that later deliveries brought, with the time for which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quakelake import schemas
from quakelake.operators.joins import broadcast_if_small

#: Fields whose change makes a new version of an event.
REVISED = ["magnitud", "profundidad_km", "referencia", "estatus"]


def event_versions(valid: DataFrame, files: DataFrame, redelivered: DataFrame) -> DataFrame:
    """One row per version of each event, in the order in which its files landed.

    ``valid`` holds the in-bounds records with their source order. Undated records, files that
    repeat an earlier one byte for byte and files missing from the delivery log take no part.
    Only an event's first record in each file counts. A file makes a new version if that record
    differs from the version before; going back to older values is a change too.
    """
    logged = files.select(F.col("file_name").alias("_src_file")).distinct()
    counted = broadcast_if_small(logged.join(redelivered.select(F.col("file_name").alias("_src_file")), "_src_file", "left_anti"))
    dated = valid.where(F.col("fecha_local").isNotNull()).join(counted, "_src_file", "left_semi")
    # Combined before the shuffle, so an event with many copies sends one row per file and task.
    record = F.struct("_src_line", F.struct(*REVISED).alias("values"))
    in_file = dated.groupBy(*schemas.EVENT_KEY, "_landed_at", "_src_file").agg(F.min_by(record, "_src_line").alias("record"))
    order = Window.partitionBy(*schemas.EVENT_KEY).orderBy(F.col("_landed_at").asc_nulls_last(), "_src_file")
    values = F.col("record.values")
    changed = F.lag("_src_file").over(order).isNull() | ~values.eqNullSafe(F.lag(values).over(order))
    versions = in_file.withColumn("changed", changed).where("changed")
    return versions.select(
        *schemas.EVENT_KEY,
        F.row_number().over(order).alias("version"),
        *[values[c].alias(c) for c in REVISED],
        F.col("_landed_at").alias("vigente_desde"),
        F.lead("_landed_at").over(order).alias("vigente_hasta"),
        "_src_file",
        F.col("record._src_line").alias("_src_line"),
    )
