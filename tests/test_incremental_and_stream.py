"""Incremental and streaming ingest equal the batch build, across stops and restarts."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from quakelake import schemas
from quakelake.operators import ingest
from quakelake.plans import incremental
from quakelake.plans.build import CatalogBuild
from quakelake.sources import inputs
from quakelake.streaming.catalog_stream import run_catalog_stream


def _norm(row):
    return tuple(round(v, 9) if isinstance(v, float) else v for v in row)


def _same(a, b):
    return sorted(map(_norm, a.collect()), key=repr) == sorted(map(_norm, b.collect()), key=repr)


@pytest.fixture(scope="module")
def expected(spark, small_dir):
    b = CatalogBuild(spark, small_dir)
    return {"silver": b.silver, "rejects": b.rejects, "gold_regional": b.gold_regional, "significant": b.gold_significant}


def test_incremental_survives_an_interrupted_batch(spark, small_dir, scratch, expected):
    root = os.path.join(scratch, "incremental-restart")
    files = inputs.read_catalog_files(spark, small_dir)
    assert incremental.ingest_pending(spark, small_dir, root, files_per_batch=1, max_batches=2) == 2
    catalog = incremental.IncrementalCatalog(spark, root, files)

    # A stop in the middle of batch 2: some outputs written, no ledger row.
    names = incremental.pending_files(catalog, files, 1)
    lines = inputs.read_catalog_lines(spark, small_dir).where(F.col("file_name").isin(names))
    bronze = ingest.bronze_records(lines, "ts")
    bronze.write.mode("overwrite").partitionBy("anio_evento").parquet(os.path.join(root, "incremental", "bronze", "batch_id=2"))

    assert incremental.ingest_pending(spark, small_dir, root, files_per_batch=1) >= 1
    assert incremental.ingest_pending(spark, small_dir, root, files_per_batch=1) == 0
    assert _same(catalog.silver(), expected["silver"])
    assert _same(catalog.rejects(), expected["rejects"])
    assert _same(catalog.gold_regional(), expected["gold_regional"])
    assert catalog.bronze().count() == CatalogBuild(spark, small_dir).bronze.count()


def test_stream_equals_batch_and_restarts_cleanly(spark, small_dir, scratch, expected):
    base = os.path.join(scratch, "stream")
    landing = os.path.join(base, "landing")
    os.makedirs(landing, exist_ok=True)
    files = inputs.read_catalog_files(spark, small_dir)
    lines = inputs.read_catalog_lines(spark, small_dir)
    order = [r.file_name for r in files.orderBy("landed_at", "file_name").collect()]

    def land(i, name):
        part = os.path.join(base, "parts", f"{i:04d}")
        lines.where(F.col("file_name") == name).coalesce(1).write.mode("overwrite").parquet(part)
        drop = os.path.join(landing, f"{i:04d}.parquet")
        shutil.copyfile(sorted(glob.glob(os.path.join(part, "part-*.parquet")))[0], drop)
        os.utime(drop, (1_000_000 + i, 1_000_000 + i))

    # Two files land, the stream runs and stops; the rest land and it resumes.
    for i, name in enumerate(order[:2]):
        land(i, name)
    run_catalog_stream(spark, landing, files, os.path.join(base, "lake"))
    for i, name in enumerate(order[2:], start=2):
        land(i, name)
    out = run_catalog_stream(spark, landing, files, os.path.join(base, "lake"))
    # A third run with nothing new changes nothing.
    out = run_catalog_stream(spark, landing, files, os.path.join(base, "lake"))

    assert _same(out.silver, expected["silver"])
    assert _same(out.rejects, expected["rejects"])
    assert _same(out.gold_regional, expected["gold_regional"])
    assert _same(out.significant, expected["significant"])


def test_earlier_keys_are_read_only_for_the_batch_years(spark, small_dir, scratch):
    root = os.path.join(scratch, "incremental-pruning")
    files = inputs.read_catalog_files(spark, small_dir)
    incremental.ingest_pending(spark, small_dir, root, files_per_batch=1, max_batches=1)
    catalog = incremental.IncrementalCatalog(spark, root, files)
    kept = catalog.committed("kept", incremental._TYPED + ", anio_clave int", before=1).where(F.col("anio_clave").isin([2001]))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    partition_filters = plan.split("PartitionFilters: ")[1].split("]")[0]
    assert "isnotnull(anio_clave" in partition_filters and "(anio_clave" in partition_filters.replace("isnotnull(anio_clave", "")


def test_a_backlog_is_taken_in_few_batches(spark, small_dir, scratch, expected):
    files = inputs.read_catalog_files(spark, small_dir)
    root = os.path.join(scratch, "incremental-backlog")
    assert incremental.ingest_pending(spark, small_dir, root) == 1 < files.count()
    catalog = incremental.IncrementalCatalog(spark, root, files)
    assert _same(catalog.silver(), expected["silver"]) and _same(catalog.rejects(), expected["rejects"])
    # With a bound below the size of any file, each is a batch of its own.
    single = os.path.join(scratch, "incremental-single")
    assert incremental.ingest_pending(spark, small_dir, single, max_batches=2, batch_lines=1) == 2
    assert incremental.IncrementalCatalog(spark, single, files).ledger().count() == 2


def test_a_landed_backlog_is_one_micro_batch(spark, small_dir, scratch, expected):
    base = os.path.join(scratch, "stream-backlog")
    files, lines = inputs.read_catalog_files(spark, small_dir), inputs.read_catalog_lines(spark, small_dir)
    lines.repartition(files.count(), "file_name").write.partitionBy("file_name").parquet(os.path.join(base, "parts"))
    for i, row in enumerate(files.orderBy("landed_at", "file_name").collect()):
        spark.read.parquet(os.path.join(base, "parts", f"file_name={row.file_name}")).withColumn("file_name", F.lit(row.file_name)).coalesce(1).write.mode("append").parquet(os.path.join(base, "landing"))
    out = run_catalog_stream(spark, os.path.join(base, "landing"), files, os.path.join(base, "lake"))
    assert out.catalog.next_batch_id() == 1 and out.catalog.ledger().count() == files.count()
    assert _same(out.gold_regional, expected["gold_regional"]) and _same(out.significant, expected["significant"])


def test_lines_of_a_single_drop_are_dealt_over_all_cores(spark, small_dir, scratch, monkeypatch):
    base, seen = os.path.join(scratch, "stream-single-drop"), []
    inputs.read_catalog_lines(spark, small_dir).coalesce(1).write.parquet(os.path.join(base, "landing"))
    monkeypatch.setattr(incremental.IncrementalCatalog, "process", lambda self, lines, *_: seen.append(lines.groupBy(F.spark_partition_id()).count().count()))
    run_catalog_stream(spark, os.path.join(base, "landing"), inputs.read_catalog_files(spark, small_dir), os.path.join(base, "lake"))
    assert len(seen) == 1 and seen[0] >= spark.sparkContext.defaultParallelism


def test_only_the_keys_of_events_are_kept_beside_silver(spark, small_dir, scratch):
    root = os.path.join(scratch, "incremental-keys")
    incremental.ingest_pending(spark, small_dir, root)
    kept = spark.read.parquet(os.path.join(root, "incremental", "kept"))
    silver = incremental.IncrementalCatalog(spark, root, inputs.read_catalog_files(spark, small_dir)).silver()
    assert set(kept.columns) == {*schemas.EVENT_KEY, "anio_clave", "batch_id"} and kept.count() == silver.count()
