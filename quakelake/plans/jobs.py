"""Runnable jobs over a folder of catalog inputs.

Every job takes a SparkSession and the folder holding ``catalog_lines``,
``catalog_files`` and ``dashboard_filters`` and returns a DataFrame.  Jobs
that publish a layer write it (replacing the previous version) under the
lake root and return it read back; the others are lazy questions over the
layers derived from the same inputs.

Question jobs also take ``build=``: pass :class:`PublishedBuild` to answer
from layers already published by a refresh instead of deriving them from
the raw lines again, which is how they run against a large catalog.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelake import schemas
from quakelake.lake import GOLD_TABLES, LakeLayout, run_root, run_timestamp
from quakelake.operators import aftershocks, enrich, explore, heat, history, ingest, marts, quality, questions, requests, seismicity, star
from quakelake.operators.explore import DashboardFilter
from quakelake.plans.build import CatalogBuild, StagedBuild, StagedRecords
from quakelake.sources import layers


def _layout(spark: SparkSession, source_dir: str, root: str | None = None) -> LakeLayout:
    return LakeLayout(root or run_root(spark, source_dir))


# ---------------------------------------------------------------------------
# Ingest and cleaning


def file_fingerprint(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Write the ingest manifest (JSON, one object per file) and return it."""
    lake = _layout(spark, source_dir, root)
    build = CatalogBuild(spark, source_dir)
    layers.write_json(build.manifest, lake.manifest)
    return spark.read.schema(schemas.struct(schemas.MANIFEST)).json(lake.manifest)


def redelivered_files(spark: SparkSession, source_dir: str, build: CatalogBuild | None = None) -> DataFrame:
    """Files that repeat, byte for byte, a file delivered earlier under another name."""
    build = build or CatalogBuild(spark, source_dir)
    return ingest.redelivered_files(build.manifest, build.files)


def bronze_ingest(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Parse the delivered files into Bronze, written partitioned by anio_evento."""
    lake = _layout(spark, source_dir, root)
    build = CatalogBuild(spark, source_dir)
    layers.write_partitioned(build.bronze, lake.bronze, "anio_evento")
    return layers.read_layer(spark, lake.bronze, schemas.BRONZE)


def ingest_csv_files(lines: DataFrame, root: str) -> DataFrame:
    """Parse lines read from CSV files into Bronze under ``root``, partitioned by anio_evento, and return it."""
    path = LakeLayout(root).bronze
    layers.write_partitioned(ingest.bronze_records(lines, run_timestamp()), path, "anio_evento")
    return layers.read_layer(lines.sparkSession, path, schemas.BRONZE)


def silver_build(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Write Silver (partitioned by anio) and the rejects table; return Silver."""
    lake = _layout(spark, source_dir, root)
    cleaned = StagedRecords(spark, source_dir).cleaned
    layers.run_together(
        lambda: layers.write_partitioned(cleaned.silver, lake.silver, "anio"),
        lambda: layers.write_table(cleaned.rejects, lake.rejects),
    )
    return layers.read_layer(spark, lake.silver, schemas.SILVER)


def silver_rejects(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Write and return the records that fail the geographic and depth bounds."""
    lake = _layout(spark, source_dir, root)
    build = CatalogBuild(spark, source_dir)
    layers.write_table(build.rejects, lake.rejects)
    return layers.read_layer(spark, lake.rejects, schemas.REJECTS)


def stage_counts(spark: SparkSession, source_dir: str, build: CatalogBuild | None = None) -> DataFrame:
    """Records loaded, rejected, removed as duplicates, dropped undated and kept."""
    c = (build or StagedRecords(spark, source_dir)).cleaned
    return quality.stage_counts(c.typed, enrich.enrich(c.kept))


def duplicate_audit(spark: SparkSession, source_dir: str, build: CatalogBuild | None = None) -> DataFrame:
    """Every valid record removed as a duplicate, with the earlier record kept instead."""
    return (build or StagedRecords(spark, source_dir)).cleaned.duplicates


# ---------------------------------------------------------------------------
# Gold tables


def _write_gold(
    spark: SparkSession,
    source_dir: str,
    name: str,
    df: DataFrame,
    ddl: str,
    root,
    sort_by=None,
) -> DataFrame:
    lake = _layout(spark, source_dir, root)
    path = lake.gold(GOLD_TABLES[name])
    layers.write_table(df, path, sort_by)
    return layers.read_layer(spark, path, ddl)


def gold_regional(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Seismicity per state and year, stored most active first."""
    df = CatalogBuild(spark, source_dir).gold_regional
    return _write_gold(spark, source_dir, "gold_regional", df, schemas.GOLD_REGIONAL, root, marts.gold_regional_order())


def gold_temporal(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Events per hour of day, weekday, month and season."""
    df = CatalogBuild(spark, source_dir).gold_temporal
    return _write_gold(spark, source_dir, "gold_temporal", df, schemas.GOLD_TEMPORAL, root)


def gold_significant(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Significant events with distance and tsunami flag, stored strongest first."""
    df = CatalogBuild(spark, source_dir).gold_significant
    return _write_gold(spark, source_dir, "gold_significant", df, schemas.GOLD_SIGNIFICANT, root, marts.strongest_first())


def gold_annual(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Historical evolution per year."""
    df = CatalogBuild(spark, source_dir).gold_annual
    return _write_gold(spark, source_dir, "gold_annual", df, schemas.GOLD_ANNUAL, root, ["anio"])


def gold_monthly(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Historical evolution per year and month."""
    df = CatalogBuild(spark, source_dir).gold_monthly
    return _write_gold(spark, source_dir, "gold_monthly", df, schemas.GOLD_MONTHLY, root, ["anio", "mes"])


# ---------------------------------------------------------------------------
# Business questions


def top_states_since_2016(
    spark: SparkSession,
    source_dir: str,
    build: CatalogBuild | None = None,
) -> DataFrame:
    """The ten states with most earthquakes from 2016 on."""
    return questions.top_states_since((build or CatalogBuild(spark, source_dir)).gold_regional)


def events_by_hour(spark: SparkSession, source_dir: str, build: CatalogBuild | None = None) -> DataFrame:
    """Earthquakes per local hour with the mean of hourly mean magnitudes."""
    return questions.events_by_hour((build or CatalogBuild(spark, source_dir)).gold_temporal)


def events_by_season(spark: SparkSession, source_dir: str, build: CatalogBuild | None = None) -> DataFrame:
    """Earthquakes per season with the mean of group mean magnitudes."""
    return questions.events_by_season((build or CatalogBuild(spark, source_dir)).gold_temporal)


def region_risk_significant(
    spark: SparkSession,
    source_dir: str,
    build: CatalogBuild | None = None,
) -> DataFrame:
    """Seismic regions ranked by significant events."""
    return questions.region_risk_significant((build or CatalogBuild(spark, source_dir)).gold_significant)


def strongest_events(spark: SparkSession, source_dir: str, build: CatalogBuild | None = None) -> DataFrame:
    """The ten strongest earthquakes."""
    return questions.strongest_events((build or CatalogBuild(spark, source_dir)).gold_significant)


def events_by_decade(spark: SparkSession, source_dir: str, build: CatalogBuild | None = None) -> DataFrame:
    """Evolution per decade."""
    return questions.events_by_decade((build or CatalogBuild(spark, source_dir)).gold_annual)


def depth_by_zone(spark: SparkSession, source_dir: str, build: CatalogBuild | None = None) -> DataFrame:
    """Mean depth and total earthquakes per geographic zone."""
    return questions.depth_by_zone((build or CatalogBuild(spark, source_dir)).gold_regional)


def significant_by_year_region(
    spark: SparkSession,
    source_dir: str,
    build: CatalogBuild | None = None,
) -> DataFrame:
    """Significant events per year and region."""
    return questions.significant_by_year_region((build or CatalogBuild(spark, source_dir)).gold_significant)


def tsunami_candidates(spark: SparkSession, source_dir: str, build: CatalogBuild | None = None) -> DataFrame:
    """Events flagged as possible tsunami sources."""
    return questions.tsunami_candidates((build or CatalogBuild(spark, source_dir)).gold_significant)


def known_date_events(spark: SparkSession, source_dir: str, build: CatalogBuild | None = None) -> DataFrame:
    """Significant events on three well-known earthquake dates."""
    return questions.known_date_events((build or CatalogBuild(spark, source_dir)).gold_significant)


# ---------------------------------------------------------------------------
# Dashboard exploration


def filter_domain(spark: SparkSession, source_dir: str, build: CatalogBuild | None = None) -> DataFrame:
    """Year span, filter defaults and selectable regions."""
    build = build or StagedBuild(spark, source_dir)
    return explore.filter_domain(build.silver, build.gold_significant)


def _resolve(build: CatalogBuild, f: DashboardFilter | None) -> DashboardFilter:
    if f is not None:
        return f
    return explore.default_filter(explore.filter_domain(build.silver, build.gold_significant))


def filter_significant(
    spark: SparkSession,
    source_dir: str,
    f: DashboardFilter | None = None,
    build: CatalogBuild | None = None,
) -> DataFrame:
    """Significant events selected by the filter (defaults when none is given)."""
    build = build or StagedBuild(spark, source_dir)
    return explore.filter_significant(build.gold_significant, _resolve(build, f))


def filter_regional(
    spark: SparkSession,
    source_dir: str,
    f: DashboardFilter | None = None,
    build: CatalogBuild | None = None,
) -> DataFrame:
    """State-year rows selected by the filter's years and regions."""
    build = build or StagedBuild(spark, source_dir)
    return explore.filter_regional(build.gold_regional, _resolve(build, f))


def filter_years(
    spark: SparkSession,
    source_dir: str,
    f: DashboardFilter | None = None,
    build: CatalogBuild | None = None,
) -> DataFrame:
    """Annual rows within the filter's year range."""
    build = build or StagedBuild(spark, source_dir)
    return explore.filter_years(build.gold_annual, _resolve(build, f))


def annual_series(
    spark: SparkSession,
    source_dir: str,
    f: DashboardFilter | None = None,
    build: CatalogBuild | None = None,
) -> DataFrame:
    """Yearly totals and magnitude-5+ counts for a trend chart."""
    return explore.annual_series(filter_years(spark, source_dir, f, build))


def heat_points(
    spark: SparkSession,
    source_dir: str,
    f: DashboardFilter | None = None,
    build: CatalogBuild | None = None,
) -> DataFrame:
    """Points of a magnitude heat map."""
    return explore.heat_points(filter_significant(spark, source_dir, f, build))


def depth_magnitude_points(
    spark: SparkSession,
    source_dir: str,
    f: DashboardFilter | None = None,
    build: CatalogBuild | None = None,
) -> DataFrame:
    """Points of a depth-versus-magnitude scatter."""
    return explore.depth_magnitude_points(filter_significant(spark, source_dir, f, build))


def kpi_summary(
    spark: SparkSession,
    source_dir: str,
    f: DashboardFilter | None = None,
    build: CatalogBuild | None = None,
) -> DataFrame:
    """Headline figures of the filter."""
    build = build or StagedBuild(spark, source_dir)
    f = _resolve(build, f)
    return explore.kpi_summary(
        explore.filter_regional(build.gold_regional, f), explore.filter_significant(build.gold_significant, f)
    )


def hourly_profile(
    spark: SparkSession,
    source_dir: str,
    f: DashboardFilter | None = None,
    build: CatalogBuild | None = None,
) -> DataFrame:
    """Events per hour with their true mean magnitude, for the selected years."""
    build = build or StagedBuild(spark, source_dir)
    return explore.hourly_profile(explore.filter_years(build.silver, _resolve(build, f)))


def season_share(
    spark: SparkSession,
    source_dir: str,
    f: DashboardFilter | None = None,
    build: CatalogBuild | None = None,
) -> DataFrame:
    """Events per season and their share, for the selected years."""
    build = build or StagedBuild(spark, source_dir)
    return explore.season_share(explore.filter_years(build.silver, _resolve(build, f)))


def hour_month_pivot(
    spark: SparkSession,
    source_dir: str,
    f: DashboardFilter | None = None,
    build: CatalogBuild | None = None,
) -> DataFrame:
    """Hour-by-month matrix of events with a known magnitude."""
    build = build or StagedBuild(spark, source_dir)
    return explore.hour_month_pivot(explore.filter_years(build.silver, _resolve(build, f)))


def region_summary(
    spark: SparkSession,
    source_dir: str,
    f: DashboardFilter | None = None,
    build: CatalogBuild | None = None,
) -> DataFrame:
    """Per region totals and strong-event counts within the filter."""
    return explore.region_summary(filter_regional(spark, source_dir, f, build))


def magnitude_bins(
    spark: SparkSession,
    source_dir: str,
    f: DashboardFilter | None = None,
    build: CatalogBuild | None = None,
) -> DataFrame:
    """Seven half-unit magnitude-bin counts of the selected events."""
    return explore.magnitude_bins(filter_significant(spark, source_dir, f, build))


def region_risk(
    spark: SparkSession,
    source_dir: str,
    f: DashboardFilter | None = None,
    build: CatalogBuild | None = None,
) -> DataFrame:
    """Per region count, mean and max magnitude of the selected events."""
    return explore.region_risk(filter_significant(spark, source_dir, f, build))


def magnitude_histogram(spark: SparkSession, source_dir: str, build: CatalogBuild | None = None) -> DataFrame:
    """Forty-bin histogram of every known magnitude in Silver."""
    return explore.magnitude_histogram(spark, (build or StagedBuild(spark, source_dir)).silver)


def map_grid(
    spark: SparkSession,
    source_dir: str,
    f: DashboardFilter | None = None,
    build: CatalogBuild | None = None,
) -> DataFrame:
    """Selected events aggregated into half-degree grid cells."""
    return explore.map_grid(filter_significant(spark, source_dir, f, build))


def top_states(
    spark: SparkSession,
    source_dir: str,
    f: DashboardFilter | None = None,
    build: CatalogBuild | None = None,
) -> DataFrame:
    """The fifteen most active states within the filter."""
    return explore.top_states(filter_regional(spark, source_dir, f, build))


def top_recent_states(
    spark: SparkSession,
    source_dir: str,
    f: DashboardFilter | None = None,
    build: CatalogBuild | None = None,
) -> DataFrame:
    """The ten most active states in recent years within the filter."""
    build = build or StagedBuild(spark, source_dir)
    f = _resolve(build, f)
    return explore.top_recent_states(explore.filter_regional(build.gold_regional, f), f)


def top_events(
    spark: SparkSession,
    source_dir: str,
    f: DashboardFilter | None = None,
    build: CatalogBuild | None = None,
) -> DataFrame:
    """The twenty-five strongest selected events."""
    return explore.top_events(filter_significant(spark, source_dir, f, build))


def map_markers(
    spark: SparkSession,
    source_dir: str,
    f: DashboardFilter | None = None,
    cap: int | None = 3000,
    build: CatalogBuild | None = None,
) -> DataFrame:
    """Map markers for the strongest selected events."""
    return explore.map_markers(filter_significant(spark, source_dir, f, build), cap)


def heat_surface(
    spark: SparkSession,
    source_dir: str,
    f: DashboardFilter | None = None,
    build: CatalogBuild | None = None,
) -> DataFrame:
    """Magnitudes of the selected events spread over the map pixels around them."""
    return heat.heat_surface(heat_points(spark, source_dir, f, build))


# ---------------------------------------------------------------------------
# Seismicity


def aftershock_declustering(spark: SparkSession, source_dir: str, build: CatalogBuild | None = None) -> DataFrame:
    """Every event as an aftershock, with its main event, or as a main event."""
    return aftershocks.decluster((build or StagedBuild(spark, source_dir)).silver)


def aftershock_sequences(spark: SparkSession, source_dir: str, build: CatalogBuild | None = None) -> DataFrame:
    """Whole aftershock sequences: each main event with the number, duration and reach of all that followed from it."""
    root = run_root(spark, source_dir)
    passes = itertools.count()

    def keep(rows: DataFrame) -> DataFrame:
        path = f"{root}/sequences/pass-{next(passes)}"
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    return aftershocks.sequences(aftershock_declustering(spark, source_dir, build), keep)


def event_version_history(spark: SparkSession, source_dir: str, build: CatalogBuild | None = None) -> DataFrame:
    """Every version of each event that the deliveries brought, with its period of validity."""
    build = build or CatalogBuild(spark, source_dir)
    return history.event_versions(build.cleaned.valid, build.files, ingest.redelivered_files(build.manifest, build.files))


def frequency_magnitude_fit(spark: SparkSession, source_dir: str, build: CatalogBuild | None = None) -> DataFrame:
    """Completeness magnitude and Gutenberg-Richter values per region and decade."""
    return seismicity.frequency_magnitude_fit((build or CatalogBuild(spark, source_dir)).silver)


# ---------------------------------------------------------------------------
# Every logged request at once


def _request_inputs(spark: SparkSession, source_dir: str, build: CatalogBuild | None = None):
    build = build or StagedBuild(spark, source_dir)
    span = build.silver.agg(F.min("anio").alias("lo"), F.max("anio").alias("hi")).first()
    lo, hi = (span["lo"], span["hi"]) if span and span["lo"] is not None else (0, -1)
    reqs = requests.distinct_requests(build.filters)
    return build, reqs, lo, hi


def dashboard_request_kpis(
    spark: SparkSession,
    source_dir: str,
    build: CatalogBuild | None = None,
) -> DataFrame:
    """Headline figures of every logged filter request."""
    build, reqs, lo, hi = _request_inputs(spark, source_dir, build)
    cells = requests.request_cells(reqs, lo, hi)
    return requests.request_kpis(reqs, cells, build.gold_regional, build.gold_significant)


def dashboard_request_top_events(
    spark: SparkSession,
    source_dir: str,
    build: CatalogBuild | None = None,
) -> DataFrame:
    """Twenty-five strongest selected events of every request, ranked."""
    build, reqs, lo, hi = _request_inputs(spark, source_dir, build)
    return requests.request_top_events(requests.request_cells(reqs, lo, hi), build.gold_significant)


def dashboard_request_region_risk(
    spark: SparkSession,
    source_dir: str,
    build: CatalogBuild | None = None,
) -> DataFrame:
    """Per-region risk figures of every request."""
    build, reqs, lo, hi = _request_inputs(spark, source_dir, build)
    return requests.request_region_risk(requests.request_cells(reqs, lo, hi), build.gold_significant)


def dashboard_request_hourly(
    spark: SparkSession,
    source_dir: str,
    build: CatalogBuild | None = None,
) -> DataFrame:
    """Hourly Silver profile over every request's year range."""
    build, reqs, lo, hi = _request_inputs(spark, source_dir, build)
    return requests.request_hourly(reqs, build.silver, lo, hi)


def dashboard_request_bins(
    spark: SparkSession,
    source_dir: str,
    build: CatalogBuild | None = None,
) -> DataFrame:
    """Seven magnitude-bin counts of every request."""
    build, reqs, lo, hi = _request_inputs(spark, source_dir, build)
    return requests.request_bins(reqs, requests.request_cells(reqs, lo, hi), build.gold_significant)


def dashboard_request_top_states(
    spark: SparkSession,
    source_dir: str,
    build: CatalogBuild | None = None,
) -> DataFrame:
    """Fifteen most active states of every request, ranked."""
    build, reqs, lo, hi = _request_inputs(spark, source_dir, build)
    return requests.request_top_states(requests.request_cells(reqs, lo, hi), build.gold_regional)


def dashboard_request_map_grid(
    spark: SparkSession,
    source_dir: str,
    build: CatalogBuild | None = None,
) -> DataFrame:
    """Half-degree map grid of every request's selected significant events."""
    build, reqs, lo, hi = _request_inputs(spark, source_dir, build)
    return requests.request_map_grid(reqs, build.gold_significant, lo, hi)


# ---------------------------------------------------------------------------
# Data quality


def state_code_drift(spark: SparkSession, source_dir: str, build: CatalogBuild | None = None) -> DataFrame:
    """Per delivered file, the share of records whose location text yields no known state."""
    build = build or CatalogBuild(spark, source_dir)
    return quality.state_code_drift(build.bronze, build.files)


def delivery_lag(spark: SparkSession, source_dir: str, build: CatalogBuild | None = None) -> DataFrame:
    """Per delivered file, kept events dated before the latest event of earlier deliveries."""
    build = build or StagedRecords(spark, source_dir)
    return quality.delivery_lag(build.cleaned.kept, build.files)


def magnitude_revisions(spark: SparkSession, source_dir: str, build: CatalogBuild | None = None) -> DataFrame:
    """Events whose later deliveries revise the magnitude of the kept record."""
    return quality.magnitude_revisions((build or StagedRecords(spark, source_dir)).cleaned.valid)


def quality_by_delivery(spark: SparkSession, source_dir: str, build: CatalogBuild | None = None) -> DataFrame:
    """Per delivered file, how many of its records each cleaning step lost."""
    build = build or StagedRecords(spark, source_dir)
    return quality.quality_by_delivery(build.cleaned.typed, build.files, build.lines)


def silver_metrics(spark: SparkSession, source_dir: str, build: CatalogBuild | None = None) -> DataFrame:
    """Data-quality headline of Silver."""
    return quality.silver_metrics((build or CatalogBuild(spark, source_dir)).silver)


def field_coverage(spark: SparkSession, source_dir: str, build: CatalogBuild | None = None) -> DataFrame:
    """Percent completeness of four key Silver fields."""
    return quality.field_coverage((build or CatalogBuild(spark, source_dir)).silver)


def unmapped_state_codes(
    spark: SparkSession,
    source_dir: str,
    build: CatalogBuild | None = None,
) -> DataFrame:
    """Unknown-state events grouped by their reference's last-comma suffix."""
    return quality.unmapped_state_codes((build or CatalogBuild(spark, source_dir)).silver)


def file_record_reconciliation(
    spark: SparkSession,
    source_dir: str,
    build: CatalogBuild | None = None,
) -> DataFrame:
    """Per file: expected records against blank lines, Bronze rows and rejects."""
    build = build or StagedRecords(spark, source_dir)
    return quality.file_record_reconciliation(ingest.decode_lines(build.lines), build.bronze, build.rejects)


def layer_reconciliation(
    spark: SparkSession,
    source_dir: str,
    build: CatalogBuild | None = None,
) -> DataFrame:
    """Check that Bronze, Silver and Gold counts add up."""
    build = build or StagedRecords(spark, source_dir)
    return quality.layer_reconciliation(
        build.cleaned.typed,
        build.silver,
        build.gold_regional,
        build.gold_temporal,
        build.gold_annual,
        build.gold_monthly,
        build.gold_significant,
    )


# ---------------------------------------------------------------------------
# Star schema


def _write_star(spark, source_dir, name, df, ddl, root) -> DataFrame:
    path = _layout(spark, source_dir, root).star(name)
    layers.write_table(df, path)
    return layers.read_layer(spark, path, ddl)


def dim_location(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Write and return the location dimension (dim_ubicacion)."""
    df = star.dim_location(CatalogBuild(spark, source_dir).silver)
    return _write_star(spark, source_dir, "dim_ubicacion", df, schemas.DIM_LOCATION, root)


def dim_time(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Write and return the time dimension (dim_tiempo)."""
    df = star.dim_time(CatalogBuild(spark, source_dir).silver)
    return _write_star(spark, source_dir, "dim_tiempo", df, schemas.DIM_TIME, root)


def fact_events(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Write and return the event fact table (star_fact_sismos)."""
    df = star.fact_events(CatalogBuild(spark, source_dir).silver)
    return _write_star(spark, source_dir, "star_fact_sismos", df, schemas.FACT_EVENTS, root)


def _star_tables(spark: SparkSession, source_dir: str, build: CatalogBuild | None = None):
    silver = (build or StagedBuild(spark, source_dir)).silver
    return star.fact_events(silver), star.dim_location(silver), star.dim_time(silver), star.dim_magnitude_class(spark)


def star_integrity(spark: SparkSession, source_dir: str, build: CatalogBuild | None = None) -> DataFrame:
    """Key violations of the star schema."""
    return star.star_integrity(*_star_tables(spark, source_dir, build))


def star_silver_roundtrip(
    spark: SparkSession,
    source_dir: str,
    build: CatalogBuild | None = None,
) -> DataFrame:
    """Enriched events rebuilt from the fact table and its dimensions."""
    return star.star_silver_roundtrip(*_star_tables(spark, source_dir, build))
