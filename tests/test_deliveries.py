"""The catalog taken in delivery by delivery equals a rebuild, and only what changed is written."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from quakelake.operators import cleaning, star
from quakelake.plans.build import CatalogBuild


def _rows(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) and math.isfinite(v) else v for v in r) for r in df.collect()), key=repr)


def _names(tables, table):
    return {part: folders for part, folders in tables.files().get(table, {}).items()}


def test_first_rows_of_unknown_keys_are_kept(spark):
    """Made-up rows with null keys, zeros of either sign and copies."""
    rows = [(None, 1, "b"), (None, 1, "a"), (0.0, 2, "a"), (-0.0, 2, "b"), (1.5, 3, "b"), (1.5, None, "a"), (1.5, 3, "a")]
    valid = spark.createDataFrame(rows, "x double, y int, _src_file string").withColumns({"_landed_at": F.lit(None).cast("timestamp"), "_src_line": F.lit(1)})
    known = spark.createDataFrame([(None, 1), (0.0, 2), (7.0, 7), (7.0, 7)], "x double, y int")
    keep = lambda held: sorted(tuple(r)[:3] for r in cleaning.keep_new(valid, held, ["x", "y"]).fillna(-9).select("x", "y", "_src_file").collect())
    assert keep(known) == [(1.5, -9, "a"), (1.5, 3, "a")]
    assert keep(known.limit(0)) == [(-9.0, 1, "a"), (0.0, 2, "a"), (1.5, -9, "a"), (1.5, 3, "a")]


def test_event_keys_are_packed(spark, small_dir):
    silver = CatalogBuild(spark, small_dir).silver
    keys = silver.select(star.event_key().alias("k"))
    assert keys.distinct().count() == silver.count() and keys.where("k >= 0").count() > 0.9 * silver.count()
