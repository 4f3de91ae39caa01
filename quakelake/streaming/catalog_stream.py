"""Catalog ingest as a Structured Streaming query.

Catalog files land in a folder as drops of whole files (Parquet files of
``catalog_lines`` rows), oldest delivery first.  Each micro-batch is handed
to :class:`IncrementalCatalog`, which parses, validates and deduplicates it
first-wins against everything committed before and writes Bronze, Silver,
rejects, the significant-event feed and mergeable state-by-year aggregates
under the batch's id.  The stream's checkpoint makes a restart resume at
the first unfinished micro-batch; replaying it overwrites that batch's own
outputs, so nothing is skipped or repeated.

Ordering inside a micro-batch comes from the files' landing times, so a
micro-batch may hold several files.  Each one is compared with all events
kept before it, so a backlog is taken in few large micro-batches, bounded by
their bytes or, with ``max_files_per_trigger``, by their files.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quakelake import schemas
from quakelake.lake import checkpoint_root, run_timestamp
from quakelake.plans.incremental import IncrementalCatalog


#: Bytes of landed drops in one micro-batch; a larger drop is a micro-batch of its own.
BATCH_BYTES = 512 << 20
#: Tasks for each core over which the lines of a micro-batch are dealt.
TASKS_PER_CORE = 3


@dataclass
class StreamOutputs:
    """Final tables of a catalog stream, read from its committed batches."""

    catalog: IncrementalCatalog

    @property
    def silver(self) -> DataFrame:
        return self.catalog.silver()

    @property
    def rejects(self) -> DataFrame:
        return self.catalog.rejects()

    @property
    def gold_regional(self) -> DataFrame:
        return self.catalog.gold_regional()

    @property
    def significant(self) -> DataFrame:
        return self.catalog.significant()


def read_landing(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming scan of landed file drops, oldest first."""
    bound = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(schemas.struct(schemas.CATALOG_LINES)).option(*bound).parquet(landing_dir)


def run_catalog_stream(
    spark: SparkSession,
    landing_dir: str,
    files: DataFrame,
    root: str,
    max_files_per_trigger: int | None = None,
    name: str = "catalog",
) -> StreamOutputs:
    """Process every landed drop available now, then stop; returns the outputs.

    The checkpoint lives in the cluster's checkpoint folder
    (``spark.checkpoint.dir``), or under the lake root when none is set.
    """
    catalog = IncrementalCatalog(spark, root, files)
    ingest_ts = run_timestamp()

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        # A micro-batch is read by several jobs (headers, records, ledger), so it
        # is kept for the duration of its processing; its size is bounded. Its lines
        # are dealt out evenly, as a single drop may hold most of them.
        batch = batch.repartition(TASKS_PER_CORE * spark.sparkContext.defaultParallelism, "file_name", "line_no").persist()
        try:
            catalog.process(batch, int(batch_id), ingest_ts)
        finally:
            batch.unpersist()

    tag = hashlib.sha1(root.encode()).hexdigest()[:12]
    checkpoint = f"{checkpoint_root(spark, root)}/streams/{tag}/{name}"
    query = (
        read_landing(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return StreamOutputs(catalog)
