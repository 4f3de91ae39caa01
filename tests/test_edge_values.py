"""Rare values: empty layers, infinite means, far dates, tables behind views, and files without lines."""

from __future__ import annotations

import datetime
import math
import os

from pyspark.sql import functions as F

from quakelake import schemas
from quakelake.functions.rounding import round_half_up
from quakelake.operators import quality, star
from quakelake.plans.incremental import IncrementalCatalog
from quakelake.sources import layers


def test_empty_silver(spark):
    silver = spark.createDataFrame([], schemas.struct(schemas.SILVER))
    row = quality.silver_metrics(silver).first()
    assert row["total"] == 0 and row["pct_magnitud"] is None
    assert [r["pct_completo"] for r in quality.field_coverage(silver).collect()] == [None] * 4


def test_infinite_mean_stays_infinite(spark):
    values = spark.createDataFrame([(math.inf,), (2.345,), (None,)], "x double")
    assert [r[0] for r in values.select(round_half_up(F.col("x"))).collect()] == [math.inf, 2.35, None]


def test_time_keys_reach_the_last_date(spark):
    days = [datetime.date(1900, 1, 1), datetime.date(1900, 1, 2), datetime.date(9999, 12, 31)]
    rows = spark.createDataFrame([(d, h) for d in days for h in (-1, 0, 23)], "d date, h int")
    keys = [r[0] for r in rows.select(star.time_key(F.col("d"), F.col("h"))).collect()]
    assert len(set(keys)) == 9 and min(keys) > 0


def test_registering_again_beside_a_view(spark, scratch):
    path = os.path.join(scratch, "registered")
    layers.write_table(spark.range(3), path)
    for _ in range(2):
        spark.range(1).createOrReplaceTempView("edge_table")
        assert layers.register_tables(spark, {"edge_table": path, "edge_missing": path + "-none"}).collect() == [("edge_table", 3)]
    spark.catalog.dropTempView("edge_table")
    assert spark.table("edge_table").count() == 3
    spark.sql("DROP TABLE edge_table")


def test_file_without_lines_is_committed(spark, small_dir, scratch):
    files = spark.read.parquet(f"{small_dir}/catalog_files.parquet")
    lines = spark.read.parquet(f"{small_dir}/catalog_lines.parquet")
    catalog = IncrementalCatalog(spark, os.path.join(scratch, "no-lines"), files)
    catalog.process(lines.limit(0), 0, names=["empty.csv"])
    assert [r["file_name"] for r in catalog.ledger().collect()] == ["empty.csv"]
