"""Incremental ingest of newly landed files, safe to stop and restart.

Files are taken in delivery order (landing time, then name) in batches.
Every output of a batch is written under its own ``batch_id=N`` folder and
replaced if the batch runs again; the batch becomes visible only when its
row is written to the ledger, which is the last step.  A stop at any point
therefore leaves either a committed batch or an invisible one that the next
run redoes, never a partial or doubled one.

First-wins deduplication spans batches: a batch keeps its own first row per
event key and then drops every key already kept by a committed earlier
batch.  The kept keys are stored partitioned by the year of the event date,
so the anti-join reads only the years the new batch touches.
"""

from __future__ import annotations

import bisect
import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelake import schemas
from quakelake.lake import default_root, run_timestamp
from quakelake.operators import cleaning, enrich, ingest, marts
from quakelake.sources import inputs, layers
from quakelake.sources.layers import run_together

_KEY_YEAR = "anio_clave"
#: Lines that a batch takes in when its number of files is not given; a longer file is a batch of its own.
BATCH_LINES = 8_000_000
#: Files that such a batch takes in at most.
BATCH_FILES = 10_000
#: Size of the row groups of written layers, so that several tasks can share the file of a busy year.
ROW_GROUP_BYTES = 16 << 20

# Partial aggregates of the state-by-year table, one row per group and batch.
REGIONAL_PARTS = (
    "estado string, region_sismica string, zona_geografica string, anio int, n bigint, "
    "n_mag bigint, s_mag double, max_mag double, n_prof bigint, s_prof double, n5 bigint, n7 bigint"
)

# Typed columns of the event key.
_TYPED = "fecha_local date, hora_local string, latitud double, longitud double"


class IncrementalCatalog:
    """Layers maintained batch by batch under ``<root>/incremental``."""

    def __init__(self, spark: SparkSession, root: str, files: DataFrame):
        self.spark = spark
        self.files = files
        self.base = root.rstrip("/") + "/incremental"

    def path(self, name: str) -> str:
        return f"{self.base}/{name}"

    # -- reading committed state ---------------------------------------------

    def ledger(self) -> DataFrame:
        """(batch_id, file_name) of every committed batch."""
        if not layers.path_exists(self.spark, self.path("_ledger")):
            return self.spark.createDataFrame([], "batch_id int, file_name string")
        return self.spark.read.schema("file_name string, batch_id int").parquet(self.path("_ledger"))

    def next_batch_id(self) -> int:
        top = self.ledger().agg(F.max("batch_id").alias("m")).first()["m"]
        return 0 if top is None else int(top) + 1

    def committed(self, name: str, ddl: str, before: int | None = None) -> DataFrame:
        """Rows of one output from committed batches (optionally only those before a batch)."""
        struct = schemas.struct(ddl + ", batch_id int")
        if not layers.path_exists(self.spark, self.path(name)):
            return self.spark.createDataFrame([], struct)
        df = self.spark.read.schema(struct).parquet(self.path(name))
        ids = self.ledger().select("batch_id").distinct()
        if before is not None:
            ids = ids.where(F.col("batch_id") < before)
            df = df.where(F.col("batch_id") < before)
        return df.join(ids, "batch_id", "left_semi")

    def silver(self) -> DataFrame:
        return schemas.conform(self.committed("silver", schemas.SILVER), schemas.SILVER)

    def bronze(self) -> DataFrame:
        return schemas.conform(self.committed("bronze", schemas.BRONZE), schemas.BRONZE)

    def rejects(self) -> DataFrame:
        return schemas.conform(self.committed("rejects", schemas.REJECTS), schemas.REJECTS)

    def significant(self) -> DataFrame:
        return schemas.conform(self.committed("significant", schemas.GOLD_SIGNIFICANT), schemas.GOLD_SIGNIFICANT)

    def gold_regional(self) -> DataFrame:
        """The state-by-year table folded from every committed batch's partial aggregates."""
        parts = self.committed("gold_regional_parts", REGIONAL_PARTS)
        out = parts.groupBy("estado", "region_sismica", "zona_geografica", "anio").agg(
            F.sum("n").alias("total_sismos"),
            (F.sum("s_mag") / F.sum("n_mag")).alias("magnitud_promedio"),
            F.max("max_mag").alias("magnitud_maxima"),
            (F.sum("s_prof") / F.sum("n_prof")).alias("profundidad_promedio"),
            F.sum("n5").alias("sismos_mag5_plus"),
            F.sum("n7").alias("sismos_mag7_plus"),
        )
        return schemas.conform(out, schemas.GOLD_REGIONAL)

    # -- processing one batch --------------------------------------------------

    def _write(self, df: DataFrame, name: str, batch_id: int, ddl: str, by: str | None = None, grouped: bool = False) -> DataFrame:
        """Replace one output of a batch and read it back with its declared schema.

        Rows that are read from files of one value of ``by`` each are ``grouped`` and need no shuffle.
        """
        target = f"{self.path(name)}/batch_id={batch_id}"
        df = schemas.conform(df, ddl)
        if by and not grouped:
            df = df.hint("rebalance", by)
        writer = df.write.mode("overwrite").option("parquet.block.size", ROW_GROUP_BYTES)
        (writer.partitionBy(by) if by else writer).parquet(target)
        return schemas.conform(self.spark.read.schema(schemas.struct(ddl)).parquet(target), ddl)

    def process(self, lines: DataFrame, batch_id: int, ingest_ts: str | None = None, names: list[str] | None = None) -> None:
        """Ingest the lines of whole files as batch ``batch_id`` and commit it.

        ``names`` are the files that the batch takes, so that one without lines is
        committed too; by default they are found in the lines.
        """
        ts = ingest_ts or run_timestamp()
        bronze = self._write(ingest.bronze_records(lines, ts), "bronze", batch_id, schemas.BRONZE, "anio_evento")

        typed = cleaning.with_source_order(cleaning.type_records(bronze), self.files)
        valid, rejected = cleaning.split_by_bounds(typed)

        first = cleaning.drop_undated(cleaning.keep_first(valid)).withColumn(_KEY_YEAR, F.year("fecha_local"))
        # Only earlier keys of the years this batch touches can match; the years
        # (a few hundred values at most) become a partition filter on the kept keys.
        # Bronze is partitioned by the same year, so they are known without reading its records.
        years = [r[0] for r in bronze.select("anio_evento").distinct().collect()]
        earlier = (
            self.committed("kept", _TYPED + f", {_KEY_YEAR} int", before=batch_id)
            .where(F.col(_KEY_YEAR).isin(years))
            .select(F.col(_KEY_YEAR).alias("_y"), *[F.col(c).alias(f"_k_{c}") for c in schemas.EVENT_KEY])
        )
        same_key = [F.col(_KEY_YEAR) == F.col("_y")] + [
            F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in schemas.EVENT_KEY
        ]
        new = first.join(earlier, same_key, "left_anti")
        _, silver = run_together(
            lambda: self._write(cleaning.rejects_table(rejected), "rejects", batch_id, schemas.REJECTS),
            lambda: self._write(enrich.enrich(new), "silver", batch_id, schemas.SILVER, "anio"),
        )
        keys = silver.select(*schemas.EVENT_KEY, F.col("anio").alias(_KEY_YEAR))
        run_together(
            lambda: self._write(keys, "kept", batch_id, _TYPED + f", {_KEY_YEAR} int", _KEY_YEAR, grouped=True),
            lambda: self._write(regional_parts(silver), "gold_regional_parts", batch_id, REGIONAL_PARTS),
            lambda: self._write(marts.gold_significant(silver), "significant", batch_id, schemas.GOLD_SIGNIFICANT),
        )

        if names is None:
            done = lines.select("file_name").distinct()
        else:
            done = self.spark.createDataFrame([(n,) for n in names], "file_name string")
        # One file, so that a batch is committed as a whole or not at all.
        done.withColumn("batch_id", F.lit(batch_id)).coalesce(1).write.mode("overwrite").parquet(f"{self.path('_ledger')}/batch_id={batch_id}")


def regional_parts(silver: DataFrame) -> DataFrame:
    """Mergeable partial aggregates of the state-by-year table."""
    out = silver.groupBy("estado", "region_sismica", "zona_geografica", "anio").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("magnitud").alias("n_mag"),
        F.sum("magnitud").alias("s_mag"),
        F.max("magnitud").alias("max_mag"),
        F.count("profundidad_km").alias("n_prof"),
        F.sum("profundidad_km").alias("s_prof"),
        F.count_if(F.col("magnitud") >= 5).alias("n5"),
        F.count_if(F.col("magnitud") >= 7).alias("n7"),
    )
    return schemas.conform(out, REGIONAL_PARTS)


def pending_files(catalog: IncrementalCatalog, files: DataFrame, limit: int) -> list[str]:
    """Names of the next ``limit`` files not yet committed, in delivery order."""
    todo = files.join(catalog.ledger().select("file_name"), "file_name", "left_anti")
    first = todo.orderBy(F.col("landed_at").asc_nulls_last(), F.col("file_name")).limit(limit)
    return [r["file_name"] for r in first.select("file_name").collect()]


def ingest_pending(
    spark: SparkSession,
    source_dir: str,
    root: str,
    files_per_batch: int | None = None,
    max_batches: int | None = None,
    batch_lines: int = BATCH_LINES,
) -> int:
    """Ingest pending files batch by batch; returns the number of batches run.

    Each batch is compared with all events kept before it, so a backlog is taken in
    few large batches: as many whole files as ``batch_lines`` hold, or ``files_per_batch``.
    """
    files = inputs.read_catalog_files(spark, source_dir)
    lines = inputs.read_catalog_lines(spark, source_dir)
    catalog = IncrementalCatalog(spark, root, files)
    sizes = None if files_per_batch else dict(lines.groupBy("file_name").count().collect())
    runs = 0
    while max_batches is None or runs < max_batches:
        names = pending_files(catalog, files, files_per_batch or BATCH_FILES)
        if sizes is not None:
            total = list(itertools.accumulate(sizes.get(name, 0) for name in names))
            names = names[: max(1, bisect.bisect_right(total, batch_lines))]
        if not names:
            break
        catalog.process(lines.where(F.col("file_name").isin(names)), catalog.next_batch_id(), names=names)
        runs += 1
    return runs


def incremental_ingest(
    spark: SparkSession, source_dir: str, root: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Bring Bronze, Silver and rejects up to date with every landed file; return Silver."""
    root = root or default_root(spark, source_dir)
    ingest_pending(spark, source_dir, root, files_per_batch)
    files = inputs.read_catalog_files(spark, source_dir)
    return IncrementalCatalog(spark, root, files).silver()
