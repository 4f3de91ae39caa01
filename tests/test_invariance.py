"""Results do not depend on how the input is split or shuffled, and the layer laws hold."""

from __future__ import annotations

from pyspark.sql import functions as F

from quakelake.operators import cleaning, enrich, marts, quality
from quakelake.plans.build import CatalogBuild, CleanedLayers
from quakelake.operators import ingest


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_silver_is_independent_of_input_partitioning(spark, odd_dir):
    build = CatalogBuild(spark, odd_dir)
    reshuffled = build.lines.repartition(13, F.rand(seed=7))
    other = CleanedLayers.from_bronze(ingest.bronze_records(reshuffled, build.ingest_ts), build.files.repartition(3))
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert _rows(other.silver) == _rows(build.silver)
        assert _rows(other.rejects) == _rows(build.rejects)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_gold_totals_add_up(spark, odd_dir):
    build = CatalogBuild(spark, odd_dir)
    silver_rows = build.silver.count()
    for gold in (build.gold_regional, build.gold_temporal, build.gold_annual, build.gold_monthly):
        assert gold.agg(F.sum("total_sismos")).first()[0] == silver_rows
    mag5 = build.gold_regional.agg(F.sum("sismos_mag5_plus")).first()[0]
    assert mag5 == build.gold_significant.count()
    c = build.cleaned
    stages = quality.stage_counts(c.typed, enrich.enrich(c.kept)).first()
    assert stages["bronze"] == stages["rechazados"] + stages["duplicados"] + stages["sin_fecha"] + stages["silver"]
    assert stages["duplicados"] == c.duplicates.count()
    monthly = build.gold_monthly.groupBy("anio").agg(F.sum("total_sismos").alias("t"))
    annual = build.gold_annual.select("anio", F.col("total_sismos").alias("t"))
    assert _rows(monthly) == _rows(annual)


def test_unknown_state_groups_sum_to_the_unknown_count(spark, odd_dir):
    build = CatalogBuild(spark, odd_dir)
    unknown = build.silver.where(F.col("estado") == "DESCONOCIDO").count()
    assert quality.unmapped_state_codes(build.silver).agg(F.sum("filas")).first()[0] == unknown


def test_significant_rows_are_copied_from_silver(spark, odd_dir):
    build = CatalogBuild(spark, odd_dir)
    sig = marts.gold_significant(build.silver)
    assert sig.where(F.col("magnitud") < 5).count() == 0
    assert sig.where(F.col("tsunami_probable") & ~F.col("region_sismica").isin("Costa", "Pacifico")).count() == 0
    assert cleaning.drop_undated(build.cleaned.kept).count() == build.silver.count()
