"""Bronze, rejects and Silver agree with an independent plain-Python rebuild."""

from __future__ import annotations

import math

import pytest

from quakelake import schemas
from quakelake.operators import enrich, quality
from quakelake.plans.build import CatalogBuild
from tests import bruteforce


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    return v


def _rows(dicts, columns):
    return sorted((tuple(_norm(d[c]) for c in columns) for d in dicts), key=repr)


@pytest.fixture(params=["small_dir", "odd_dir"])
def source(request):
    return request.getfixturevalue(request.param)


def test_bronze_matches(spark, source):
    expected = bruteforce.bronze(source)
    got = CatalogBuild(spark, source).bronze.collect()
    cols = [*bruteforce.domain.RECORD_FIELDS, "_src_file", "_src_line"]
    assert _rows([r.asDict() for r in got], cols) == _rows(expected, cols)


def test_silver_rejects_and_counts_match(spark, source):
    silver, rejected, duplicates, undated = bruteforce.silver(source)
    build = CatalogBuild(spark, source)
    cols = schemas.names(schemas.SILVER)
    got = [r.asDict() for r in build.silver.collect()]
    assert _rows(got, cols) == _rows(silver, cols)
    got_rejects = sorted((r["_src_file"], r["_src_line"]) for r in build.rejects.collect())
    assert got_rejects == sorted(rejected)
    c = build.cleaned
    counts = quality.stage_counts(c.typed, enrich.enrich(c.kept)).first()
    assert counts["rechazados"] == len(rejected)
    assert counts["duplicados"] == duplicates
    assert counts["sin_fecha"] == undated
    assert counts["silver"] == len(silver)
    assert counts["bronze"] == counts["rechazados"] + counts["duplicados"] + counts["sin_fecha"] + counts["silver"]
