"""Exploration queries behind the catalog dashboard.

A dashboard filter is a year range, a magnitude range and a list of seismic
regions.  Each table is filtered its own way: significant events by all
three, state-year rows by years and regions, annual rows and Silver by
years only.  Filter values are plain literals, so Spark pushes them into
the scans (and prunes Silver's year partitions).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quakelake import domain
from quakelake.operators.marts import strongest_first


@dataclass(frozen=True)
class DashboardFilter:
    """Year range, magnitude range (both inclusive) and selected regions."""

    anio_desde: int
    anio_hasta: int
    mag_min: float = domain.DEFAULT_MAG_MIN
    mag_max: float = domain.DEFAULT_MAG_MAX
    regiones: tuple = ()


def filter_domain(silver: DataFrame, significant: DataFrame) -> DataFrame:
    """One row: year span of Silver, the filter defaults and selectable regions."""
    years = silver.select(F.col("anio"), F.lit(None).cast("string").alias("region"))
    regions = significant.select(F.lit(None).cast("int").alias("anio"), F.col("region_sismica").alias("region"))
    stats = years.unionByName(regions).agg(
        F.min("anio").alias("anio_min"),
        F.max("anio").alias("anio_max"),
        F.sort_array(F.collect_set("region")).alias("regiones"),
    )
    return stats.select(
        "anio_min",
        "anio_max",
        F.greatest(F.col("anio_min"), F.lit(domain.DEFAULT_FIRST_YEAR)).alias("anio_desde"),
        F.col("anio_max").alias("anio_hasta"),
        F.lit(domain.DEFAULT_MAG_MIN).alias("mag_min"),
        F.lit(domain.DEFAULT_MAG_MAX).alias("mag_max"),
        F.lit(domain.MAG_FLOOR).alias("mag_floor"),
        F.lit(domain.MAG_CEILING).alias("mag_ceiling"),
        "regiones",
    )


def default_filter(domain_row: DataFrame) -> DashboardFilter:
    """The default filter, read from the one-row result of :func:`filter_domain`."""
    row = domain_row.first()
    if row is None or row["anio_min"] is None:
        return DashboardFilter(domain.DEFAULT_FIRST_YEAR, domain.DEFAULT_FIRST_YEAR - 1, regiones=())
    return DashboardFilter(
        int(row["anio_desde"]),
        int(row["anio_hasta"]),
        float(row["mag_min"]),
        float(row["mag_max"]),
        tuple(row["regiones"] or ()),
    )


def _years(f: DashboardFilter):
    return F.col("anio").between(F.lit(f.anio_desde), F.lit(f.anio_hasta))


def _regions(f: DashboardFilter):
    return F.col("region_sismica").isin(list(dict.fromkeys(f.regiones)))


def filter_significant(significant: DataFrame, f: DashboardFilter) -> DataFrame:
    """Significant events in the year range, magnitude range and region list."""
    mags = F.col("magnitud").between(F.lit(f.mag_min), F.lit(f.mag_max))
    return significant.where(_years(f) & mags & _regions(f))


def filter_regional(regional: DataFrame, f: DashboardFilter) -> DataFrame:
    """State-year rows in the year range and region list; magnitudes do not apply."""
    return regional.where(_years(f) & _regions(f))


def filter_years(df: DataFrame, f: DashboardFilter) -> DataFrame:
    """Rows of the annual table (or Silver) within the year range."""
    return df.where(_years(f))


def annual_series(annual_in_range: DataFrame) -> DataFrame:
    """Year, total and magnitude-5+ events for a trend chart."""
    return (
        annual_in_range.select("anio", "total_sismos", "sismos_mag5_plus")
        .dropna(subset=["anio", "total_sismos"])
        .orderBy("anio")
    )


def heat_points(selected: DataFrame) -> DataFrame:
    """(latitude, longitude, magnitude) of every selected event with all three known."""
    return selected.select("latitud", "longitud", "magnitud").dropna()


def depth_magnitude_points(selected: DataFrame) -> DataFrame:
    """Depth-versus-magnitude scatter points of the selected events."""
    return selected.select(
        "profundidad_km", "magnitud", "region_sismica", "fecha_local", "estado", "distancia_cdmx_km"
    )


def kpi_summary(regional_sel: DataFrame, significant_sel: DataFrame) -> DataFrame:
    """Headline figures of a filter in one row, from one aggregate over both inputs."""
    reg = regional_sel.select(
        F.col("total_sismos").alias("t"),
        F.lit(False).alias("sig"),
        F.lit(None).cast("double").alias("m"),
        F.lit(None).cast("string").alias("e"),
    )
    sig = significant_sel.select(
        F.lit(None).cast("bigint").alias("t"),
        F.lit(True).alias("sig"),
        F.col("magnitud").alias("m"),
        F.col("estado").alias("e"),
    )
    return reg.unionByName(sig).agg(
        F.coalesce(F.sum("t"), F.lit(0)).cast("bigint").alias("total_filtrado"),
        F.count_if(F.col("sig")).alias("mag5_filtrado"),
        F.count_if(F.col("sig") & (F.col("m") >= domain.STRONG_MIN_MAGNITUDE)).alias("mag7_filtrado"),
        F.coalesce(F.max("m"), F.lit(0.0)).alias("mag_max_filtrado"),
        F.count_distinct("e").alias("estados_activos"),
    )


def hourly_profile(silver_in_range: DataFrame) -> DataFrame:
    """Events and true mean magnitude per readable local hour."""
    return (
        silver_in_range.where(F.col("hora_del_dia") >= 0)
        .groupBy("hora_del_dia")
        .agg(F.count(F.lit(1)).alias("total"), F.avg("magnitud").alias("mag"))
        .orderBy("hora_del_dia")
    )


def season_share(silver_in_range: DataFrame) -> DataFrame:
    """Events per season and their percent of all events in range."""
    per_season = silver_in_range.groupBy("estacion").agg(F.count(F.lit(1)).alias("total"))
    # At most five season labels reach this window, so one partition is fine.
    everything = Window.partitionBy()
    return per_season.withColumn(
        "pct", F.col("total") * 100.0 / F.sum("total").over(everything)
    ).orderBy(F.col("total").desc(), F.col("estacion"))


def hour_month_pivot(silver_in_range: DataFrame) -> DataFrame:
    """Hour x month counts of events with a known magnitude; empty cells are 0."""
    months = list(range(1, 13))
    pivot = (
        silver_in_range.where(F.col("hora_del_dia") >= 0)
        .groupBy("hora_del_dia")
        .pivot("mes", months)
        .agg(F.count("magnitud"))
    )
    return pivot.select(
        "hora_del_dia",
        *[F.coalesce(F.col(str(m)), F.lit(0)).cast("bigint").alias(label) for m, label in zip(months, domain.MONTH_LABELS)],
    ).orderBy("hora_del_dia")


def region_summary(regional_sel: DataFrame) -> DataFrame:
    """Per region: total events and magnitude 5+ and 7+ counts."""
    return regional_sel.groupBy("region_sismica").agg(
        F.sum("total_sismos").alias("total"),
        F.sum("sismos_mag5_plus").alias("mag5"),
        F.sum("sismos_mag7_plus").alias("mag7"),
    )


def magnitude_bin_of(magnitude, edges: list = domain.MAGNITUDE_BIN_EDGES):
    """Right-closed half-unit bin number (the first bin also holds its lower edge); NULL outside."""
    expr = F.when((magnitude >= edges[0]) & (magnitude <= edges[1]), F.lit(1))
    for k in range(2, len(edges)):
        expr = expr.when((magnitude > edges[k - 1]) & (magnitude <= edges[k]), F.lit(k))
    return expr


def magnitude_bins(selected: DataFrame, edges: list = domain.MAGNITUDE_BIN_EDGES) -> DataFrame:
    """Counts in every half-unit magnitude bin, empty bins included.

    One global aggregate produces a count per bin; the bin rows are then
    unpivoted, so no bin can go missing and no join is needed.
    """
    counts = selected.agg(
        *[F.count_if(magnitude_bin_of(F.col("magnitud"), edges) == k).alias(f"b{k}") for k in range(1, len(edges))]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(k).alias("bin"),
                F.lit(float(edges[k - 1])).alias("desde"),
                F.lit(float(edges[k])).alias("hasta"),
                F.col(f"b{k}").alias("eventos"),
            )
            for k in range(1, len(edges))
        ]
    )
    return counts.select(F.inline(rows))


def region_risk(selected: DataFrame) -> DataFrame:
    """Per region: count, unrounded mean and max magnitude of the selected events."""
    return (
        selected.groupBy("region_sismica")
        .agg(
            F.count(F.lit(1)).alias("eventos"),
            F.avg("magnitud").alias("mag_prom"),
            F.max("magnitud").alias("mag_max"),
        )
        .orderBy(F.col("eventos").desc(), F.col("region_sismica"))
    )


def magnitude_histogram(spark: SparkSession, silver: DataFrame, bins: int = 40) -> DataFrame:
    """Equal-width histogram of every known magnitude, empty bins included.

    The range is one small aggregate read back as two numbers; the bin of
    each value is then a plain expression and the counts one group-by.
    """
    known = silver.where(F.col("magnitud").isNotNull()).select("magnitud")
    bounds = known.agg(F.min("magnitud").alias("lo"), F.max("magnitud").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], "bin int, desde double, hasta double, eventos bigint")
    lo, hi = float(bounds["lo"]), float(bounds["hi"])
    if lo == hi:
        return known.agg(F.count(F.lit(1)).alias("eventos")).select(
            F.lit(1).alias("bin"), F.lit(lo).alias("desde"), F.lit(hi).alias("hasta"), "eventos"
        )
    width = (hi - lo) / bins
    bin_no = F.least(F.lit(bins), (F.floor((F.col("magnitud") - F.lit(lo)) / F.lit(width)) + 1).cast("int"))
    counts = known.groupBy(bin_no.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    # The bin list and the counts both have at most `bins` rows.
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (
        all_bins.join(F.broadcast(counts), "bin", "left")
        .select(
            "bin",
            (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("desde"),
            (F.lit(lo) + F.col("bin") * F.lit(width)).alias("hasta"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("eventos"),
        )
        .orderBy("bin")
    )


def map_grid(selected: DataFrame, cell_deg: float = domain.MAP_CELL_DEG) -> DataFrame:
    """Selected events aggregated into grid cells of ``cell_deg`` degrees."""
    return selected.groupBy(
        F.floor(F.col("latitud") / cell_deg).cast("int").alias("celda_lat"),
        F.floor(F.col("longitud") / cell_deg).cast("int").alias("celda_lon"),
    ).agg(
        F.count(F.lit(1)).alias("eventos"),
        F.sum("magnitud").alias("mag_suma"),
        F.max("magnitud").alias("mag_max"),
        F.avg("latitud").alias("lat_centro"),
        F.avg("longitud").alias("lon_centro"),
    )


def top_states(regional_sel: DataFrame, k: int = 15) -> DataFrame:
    """The k states with most events, presented by total ascending."""
    per_state = regional_sel.groupBy("estado").agg(
        F.sum("total_sismos").alias("total"),
        F.max("magnitud_maxima").alias("mag_max"),
        F.avg("magnitud_promedio").alias("mag_prom"),
    )
    top = per_state.orderBy(F.col("total").desc(), F.col("estado").asc()).limit(k)
    return top.orderBy(F.col("total").asc(), F.col("estado").desc())


def top_recent_states(
    regional_sel: DataFrame, f: DashboardFilter, since: int = domain.RECENT_SINCE_YEAR, k: int = 10
) -> DataFrame:
    """The k most active states from max(since, filter start) on."""
    start = max(since, f.anio_desde)
    return (
        regional_sel.where(F.col("anio") >= start)
        .groupBy("estado")
        .agg(
            F.sum("total_sismos").alias("total"),
            F.max("magnitud_maxima").alias("mag_max"),
            F.sum("sismos_mag5_plus").alias("mag5"),
        )
        .orderBy(F.col("total").desc(), F.col("estado").asc())
        .limit(k)
    )


def top_events(selected: DataFrame, k: int = 25) -> DataFrame:
    """The k strongest selected events."""
    return selected.orderBy(*strongest_first()).limit(k).select(
        "fecha_local",
        "magnitud",
        "clasificacion_magnitud",
        "estado",
        "region_sismica",
        "profundidad_km",
        "distancia_cdmx_km",
        "tsunami_probable",
    )


def map_markers(selected: DataFrame, cap: int | None = domain.MARKER_CAP) -> DataFrame:
    """Markers for the strongest selected events with a colour tier and radius.

    ``cap=None`` is the cluster mode: every selected event gets a marker.
    """
    ordered = selected.orderBy(*strongest_first())
    if cap is not None:
        ordered = ordered.limit(cap)
    m = F.col("magnitud")
    color = (
        F.when(m >= 7, F.lit(domain.MARKER_COLOR_MAJOR))
        .when(m >= 6, F.lit(domain.MARKER_COLOR_STRONG))
        .otherwise(F.lit(domain.MARKER_COLOR_OTHER))
    )
    return ordered.select(
        "fecha_local",
        "hora_local",
        "latitud",
        "longitud",
        "magnitud",
        "clasificacion_magnitud",
        "estado",
        "region_sismica",
        "profundidad_km",
        "distancia_cdmx_km",
        color.alias("color"),
        F.greatest(F.lit(3.0), 3.0 * (m - 4)).alias("radio"),
    )
