"""Question jobs answer the same from published layers as from the raw lines."""

from __future__ import annotations

import os

import pytest

from quakelake.lake import LakeLayout
from quakelake.plans import jobs, refresh
from quakelake.plans.build import PublishedBuild

QUESTIONS = [
    "top_states_since_2016", "events_by_hour", "region_risk_significant", "kpi_summary", "hourly_profile",
    "top_events", "magnitude_histogram", "dashboard_request_kpis", "dashboard_request_top_events",
    "stage_counts", "layer_reconciliation", "star_integrity", "delivery_lag",
]


def _rows(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def published(spark, small_dir, scratch):
    root = os.path.join(scratch, "published-lake")
    refresh.refresh_catalog(spark, small_dir, root).collect()
    return PublishedBuild(spark, small_dir, LakeLayout(root))


@pytest.mark.parametrize("name", QUESTIONS)
def test_published_answers_equal_raw_answers(spark, small_dir, published, name):
    job = getattr(jobs, name)
    assert _rows(job(spark, small_dir, build=published)) == _rows(job(spark, small_dir))


def test_published_silver_is_pruned_by_year(spark, small_dir, published):
    plan = jobs.hourly_profile(spark, small_dir, build=published)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(anio" in plan
