"""Hard negatives against a search that compares all pairs, on small invented vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quakelake.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, first string"


def _plain(rows: dict, step: int) -> set:
    ints = {i: [math.floor(256 * x) for x in v] for i, (v, _) in rows.items()}
    out = set()
    for a in (i for i in rows if i % step == 0):
        score = {i: sum(x * y for x, y in zip(ints[a], ints[i])) for i in rows if i != a}
        first = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in first if rows[i][1] == rows[a][1]][:5]:
            fits = [i for i in first if rows[i][1] != rows[a][1] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            out |= {(a, p, k + 1, i, score[p], score[i]) for k, i in enumerate(fits[:5])}
    return out


def _vectors(seed: int, n: int, size: float) -> dict:
    """Clusters of close vectors, exact copies, zero vectors and a few shorter ones."""
    draw = random.Random(seed)
    centres = [[draw.gauss(0, size) for _ in range(8)] for _ in range(12)]
    found = {}
    for i in range(n):
        centre = draw.choice(centres)
        kind = draw.random()
        vector = centre if kind < 0.2 else [0.0] * 8 if kind < 0.23 else [x + draw.gauss(0, 0.05 * size) for x in centre]
        found[i] = ([float(np.float32(x)) for x in vector[: 5 if kind > 0.97 else 8]], draw.randrange(3))
    return found


@pytest.mark.parametrize("size, cells", [(0.5, 1 << 22), (0.5, 100), (40000.0, 1 << 22)])
def test_equals_the_plain_search(spark, monkeypatch, size, cells):
    monkeypatch.setattr(hard_negatives, "BLOCK_CELLS", cells)
    n = 700 if cells > 100 else 300
    rows = _vectors(3, n, size)
    table = spark.createDataFrame([(i, v, y, "extra") for i, (v, y) in rows.items()], SCHEMA)
    found = hard_negatives.mine(table, F.col("vec_id") % 20 == 0)
    expected = _plain(rows, 20)
    assert expected and sorted(map(tuple, found.collect())) == sorted(expected)


def test_coordinates_prune(monkeypatch):
    """A demanding anchor multiplies out few members of a bucket, and none that fits is missed."""
    draw = np.random.default_rng(1)
    vectors = np.floor(256 * draw.normal(size=(2000, 16)))
    vectors[:5] = vectors[7] + 3
    bucket = hard_negatives.Bucket(np.arange(2000), np.zeros(2000, int), vectors)
    least = np.array([[0.9 * vectors[7] @ vectors[7]]])
    anchors = hard_negatives.Anchors(np.array([7]), np.array([1]), vectors[7:8], least, np.full((1, 1), np.inf), False)
    pairs = list(hard_negatives.scores_above(anchors, np.array([0]), least[:, 0], bucket))
    compared = {int(m) for _, at, _ in pairs for m in at}
    assert {0, 1, 2, 3, 4, 7} <= compared and len(compared) < 500


def test_odd_rows_take_no_part(spark):
    rows = [(0, [1.0, 0.0], 1, None), (1, [1.0, 0.1], 1, None), (2, [0.9, 0.0], 2, None), (2, [0.9, 0.0], 2, None)]
    odd = [(3, None, 2, None), (4, [1.0, None], 2, None), (5, [1.0, float("nan")], 2, None), (6, [float("inf"), 0.0], 2, None), (7, [1.0, 0.0], None, None), (None, [1.0, 0.0], 2, None), (8, [], 1, None)]
    found = hard_negatives.mine(spark.createDataFrame(rows + odd, SCHEMA), F.col("vec_id") == 0)
    assert [tuple(r) for r in found.orderBy("positive_id").collect()] == [(0, 1, 1, 2, 65536, 230 * 256)]
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0


def test_scores_beyond_a_long_are_cut(spark):
    rows = [(0, [1e14], 1, None), (1, [1e14], 1, None), (2, [2e14], 2, None)]
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert all(r["positive_score"] == 2**63 - 1 for r in found)
