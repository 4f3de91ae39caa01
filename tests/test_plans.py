"""Physical plans have the shape the design relies on."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quakelake import schemas
from quakelake.lake import LakeLayout
from quakelake.operators import explore, quality
from quakelake.plans import jobs, refresh
from quakelake.plans.build import CatalogBuild
from quakelake.sources import layers

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_silver_dedups_with_a_partial_top1_and_no_python(spark, small_dir):
    plan = _plan(CatalogBuild(spark, small_dir).silver)
    assert plan.count("WindowGroupLimit") >= 2, plan
    assert "Partial" in plan
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_gold_and_questions_run_without_python(spark, small_dir):
    build = CatalogBuild(spark, small_dir)
    for df in (build.gold_regional, build.gold_significant, build.gold_temporal):
        assert not any(node in _plan(df) for node in PYTHON_NODES)


def test_year_filter_prunes_written_silver(spark, small_dir, scratch):
    lake = LakeLayout(os.path.join(scratch, "plans-lake"))
    build = CatalogBuild(spark, small_dir)
    layers.write_partitioned(build.silver, lake.silver, "anio")
    silver = layers.read_layer(spark, lake.silver, schemas.SILVER)
    f = explore.DashboardFilter(2000, 2010, regiones=("Costa",))
    df = explore.hourly_profile(explore.filter_years(silver, f))
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(anio" in plan and "(anio" in plan, plan
    assert "magnitud" in plan and "referencia" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_filters_and_columns_reach_the_gold_scan(spark, small_dir, scratch):
    lake = LakeLayout(os.path.join(scratch, "plans-gold"))
    refresh.publish_gold(CatalogBuild(spark, small_dir).silver, lake)
    sig = refresh.read_gold(spark, lake)["gold_significant"]
    f = explore.DashboardFilter(2000, 2026, 5.0, 8.5, ("Costa", "Pacifico"))
    plan = _plan(explore.heat_points(explore.filter_significant(sig, f)))
    assert "PushedFilters: [IsNotNull(anio), IsNotNull(magnitud), GreaterThanOrEqual(anio,2000)" in plan, plan
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "estado" not in read_schema and "latitud" in read_schema


def test_per_file_tables_are_broadcast_when_small(spark, small_dir):
    plan = _plan(CatalogBuild(spark, small_dir).bronze)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_header_parse_is_not_inlined_into_joins(spark, small_dir):
    plan = _optimized(CatalogBuild(spark, small_dir).silver)
    joins = [line for line in plan.split("\n") if "Join" in line]
    assert not any("from_csv" in line for line in joins), joins


def test_season_share_window_sees_only_aggregated_rows(spark, small_dir):
    df = explore.season_share(CatalogBuild(spark, small_dir).silver.where(F.col("anio") >= 2000))
    plan = _plan(df)
    window_part = plan.split("Window")[1]
    assert "HashAggregate" in window_part


# Jobs whose plans join or combine several inputs.
JOINING_JOBS = [
    "filter_domain", "kpi_summary", "stage_counts", "duplicate_audit", "file_record_reconciliation",
    "layer_reconciliation", "dashboard_request_kpis", "dashboard_request_top_events",
    "dashboard_request_region_risk", "dashboard_request_hourly", "dashboard_request_bins",
    "dashboard_request_top_states", "star_integrity", "star_silver_roundtrip",
]


def test_no_pairwise_joins_or_python_in_query_plans(spark, small_dir):
    for name in JOINING_JOBS:
        plan = _plan(getattr(jobs, name)(spark, small_dir))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
        assert not any(node in plan for node in PYTHON_NODES), name


# Jobs that go through the records several times read them from a Bronze written once.
STAGED_JOBS = [
    "stage_counts", "duplicate_audit", "delivery_lag", "magnitude_revisions", "quality_by_delivery",
    "file_record_reconciliation", "layer_reconciliation",
]


def test_quality_jobs_do_not_parse_the_lines_again(spark, small_dir):
    for name in STAGED_JOBS:
        assert "from_csv" not in _optimized(getattr(jobs, name)(spark, small_dir)), name


def test_a_layer_that_lost_rows_is_out_of_balance(spark, small_dir):
    build = CatalogBuild(spark, small_dir)
    golds = [build.gold_regional, build.gold_temporal, build.gold_annual, build.gold_monthly, build.gold_significant]
    short = build.silver.where("not (anio = 2017 and mes = 9)")
    found = {r["regla"]: r["ok"] for r in quality.layer_reconciliation(build.cleaned.typed, short, *golds).collect()}
    assert not found["bronze_balance"] and found["significant_total"]


def test_broadcast_bound_comes_from_the_session(spark, small_dir):
    def hinted() -> bool:
        analyzed = CatalogBuild(spark, small_dir).bronze._jdf.queryExecution().analyzed().toString()
        return "strategy=broadcast" in analyzed

    spark.conf.set("spark.quakelake.broadcastMaxRows", "1")
    try:
        assert not hinted()
    finally:
        spark.conf.unset("spark.quakelake.broadcastMaxRows")
    assert hinted()
