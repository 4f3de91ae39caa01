"""Data-quality reports: stage counts, coverage, unmapped codes, reconciliations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quakelake import domain, schemas
from quakelake.functions.geo import state_from_reference, unmapped_suffix
from quakelake.operators import cleaning
from quakelake.operators.joins import broadcast_if_small


def _one_row_sum(parts: list[DataFrame], columns: list[str]) -> DataFrame:
    """Combine one-row partial counts that fill disjoint columns (others NULL)."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in columns])


def stage_counts(typed: DataFrame, enriched_kept: DataFrame) -> DataFrame:
    """Records loaded, rejected, removed as duplicates, dropped undated and kept.

    ``typed`` holds every Bronze record; ``enriched_kept`` the first row per
    event key, enriched but before undated rows are dropped.  The counts
    obey bronze = rechazados + duplicados + sin_fecha + silver.
    """
    ok = cleaning.in_bounds()
    loaded = typed.agg(
        F.count(F.lit(1)).alias("bronze"),
        F.count_if(~ok).alias("rechazados"),
        F.count_if(ok).alias("_valid"),
    )
    dated = F.col("fecha_local").isNotNull()
    kept = enriched_kept.agg(
        F.count(F.lit(1)).alias("_kept"),
        F.count_if(~dated).alias("sin_fecha"),
        F.count_if(dated).alias("silver"),
        F.count_if(dated & F.col("magnitud").isNull()).alias("sin_magnitud"),
        F.count_if(dated & (F.col("hora_del_dia") == -1)).alias("hora_invalida"),
        F.count_if(dated & (F.col("estado") == domain.UNKNOWN_STATE)).alias("estado_desconocido"),
    )
    cols = ["bronze", "rechazados", "_valid", "_kept", "sin_fecha", "silver", "sin_magnitud", "hora_invalida", "estado_desconocido"]
    sums = _one_row_sum([loaded, kept], cols)
    return sums.select(
        "bronze",
        "rechazados",
        (F.col("_valid") - F.col("_kept")).alias("duplicados"),
        "sin_fecha",
        "silver",
        "sin_magnitud",
        "hora_invalida",
        "estado_desconocido",
    )


def silver_metrics(silver: DataFrame) -> DataFrame:
    """Rows, magnitude coverage, state-extraction coverage and year span of Silver."""
    m = silver.agg(
        F.count(F.lit(1)).alias("total"),
        F.count("magnitud").alias("con_magnitud"),
        F.count_if(F.col("estado") != domain.UNKNOWN_STATE).alias("estados_ok"),
        F.min("anio").alias("anio_min"),
        F.max("anio").alias("anio_max"),
    )
    return m.select(
        "total",
        "con_magnitud",
        F.try_divide(F.col("con_magnitud") * 100.0, F.col("total")).alias("pct_magnitud"),
        "estados_ok",
        F.try_divide(F.col("estados_ok") * 100.0, F.col("total")).alias("pct_estados"),
        "anio_min",
        "anio_max",
    )


def _pct(cond):
    return F.try_divide(F.count_if(cond) * 100.0, F.count(F.lit(1)))


def field_coverage(silver: DataFrame) -> DataFrame:
    """Percent completeness of magnitude, state, coordinates and date."""
    stats = silver.agg(
        _pct(F.col("magnitud").isNotNull()).alias("Magnitud"),
        _pct(F.col("estado") != domain.UNKNOWN_STATE).alias("Estado"),
        _pct(F.col("latitud").isNotNull() & F.col("longitud").isNotNull()).alias("Coordenadas"),
        _pct(F.col("fecha_local").isNotNull()).alias("Fecha"),
    )
    rows = F.array(
        *[F.struct(F.lit(c).alias("campo"), F.col(c).alias("pct_completo")) for c in ["Magnitud", "Estado", "Coordenadas", "Fecha"]]
    )
    return stats.select(F.inline(rows))


def unmapped_state_codes(silver: DataFrame) -> DataFrame:
    """Unknown-state events grouped by the text after the last comma of their reference."""
    return (
        silver.where(F.col("estado") == domain.UNKNOWN_STATE)
        .groupBy(unmapped_suffix(F.col("referencia")).alias("sufijo"))
        .agg(F.count(F.lit(1)).alias("filas"))
        .orderBy(F.col("filas").desc(), F.col("sufijo").asc_nulls_first())
    )


def file_record_reconciliation(text_lines: DataFrame, bronze: DataFrame, rejects: DataFrame) -> DataFrame:
    """Per file: expected records (lines - 5) against blank lines, Bronze rows and rejects."""
    lines = text_lines.groupBy("file_name").agg(
        (F.count(F.lit(1)) - domain.HEADER_LINE_NO).alias("registros_esperados"),
        F.count_if((F.col("line_no") > domain.HEADER_LINE_NO) & (F.col("text") == "")).alias("lineas_vacias"),
    )
    loaded = bronze.groupBy(F.col("_src_file").alias("file_name")).agg(F.count(F.lit(1)).alias("registros_bronze"))
    rejected = rejects.groupBy(F.col("_src_file").alias("file_name")).agg(F.count(F.lit(1)).alias("rechazados"))
    out = lines.join(loaded, "file_name", "left").join(rejected, "file_name", "left")
    out = out.select(
        "file_name",
        "registros_esperados",
        "lineas_vacias",
        F.coalesce("registros_bronze", F.lit(0)).alias("registros_bronze"),
        F.coalesce("rechazados", F.lit(0)).alias("rechazados"),
    )
    return out.withColumn(
        "ok", F.col("registros_esperados") == F.col("lineas_vacias") + F.col("registros_bronze")
    )


def _rule(name: str, expected: DataFrame, expected_col: str, obtained: DataFrame, obtained_col: str) -> DataFrame:
    e = expected.select(F.col(expected_col).cast("bigint").alias("e"))
    o = obtained.select(F.col(obtained_col).cast("bigint").alias("o"))
    both = e.unionByName(o, allowMissingColumns=True).agg(
        F.coalesce(F.sum("e"), F.lit(0)).cast("bigint").alias("esperado"),
        F.coalesce(F.sum("o"), F.lit(0)).cast("bigint").alias("obtenido"),
    )
    return both.select(F.lit(name).alias("regla"), "esperado", "obtenido")


def lost_records(typed: DataFrame) -> DataFrame:
    """How many records may not reach Silver, as one number ``n``: rejected, repeated or undated ones.

    It is worked out from the size of each event key's group, not from the rows that Silver kept.
    """
    ok = cleaning.in_bounds()
    key = [F.when(ok, F.col(c)).alias(c) for c in schemas.EVENT_KEY]
    groups = typed.groupBy(ok.alias("ok"), *key).agg(F.count(F.lit(1)).alias("n"))
    one_is_kept = F.col("ok") & F.col("fecha_local").isNotNull()
    return groups.agg(F.sum(F.col("n") - one_is_kept.cast("int")).alias("n"))


def layer_reconciliation(
    typed: DataFrame,
    silver: DataFrame,
    regional: DataFrame,
    temporal: DataFrame,
    annual: DataFrame,
    monthly: DataFrame,
    significant: DataFrame,
) -> DataFrame:
    """Check that layer counts add up; one row per rule with ok = (esperado = obtenido)."""
    ones = silver.select(F.lit(1).alias("n"))
    rules = [
        _rule("bronze_balance", typed.select(F.lit(1).alias("n")), "n", ones.unionByName(lost_records(typed)), "n"),
        _rule("regional_total", ones, "n", regional, "total_sismos"),
        _rule("temporal_total", ones, "n", temporal, "total_sismos"),
        _rule("annual_total", ones, "n", annual, "total_sismos"),
        _rule("monthly_total", ones, "n", monthly, "total_sismos"),
        _rule("significant_total", regional, "sismos_mag5_plus", significant.select(F.lit(1).alias("n")), "n"),
    ]
    out = rules[0]
    for r in rules[1:]:
        out = out.unionByName(r)
    return out.withColumn("ok", F.col("esperado") == F.col("obtenido"))


def magnitude_revisions(valid: DataFrame) -> DataFrame:
    """Events whose later delivered copies carry a different magnitude than the kept one.

    ``valid`` holds every in-bounds record with its source order.  Per event
    key: the kept (first) record and the last delivered copy, how many
    copies there were and how many distinct magnitudes (missing counted as
    one value) they carry.  Only keys with more than one magnitude are
    reported.  Undated records name no event and are left out.  One aggregate with partial combining, so a key with very many
    copies is reduced before the shuffle.
    """
    order = F.struct(
        F.col("_landed_at").isNull(), F.col("_landed_at"), F.col("_src_file"), F.col("_src_line")
    )
    record = F.struct(F.col("magnitud"), F.col("_src_file"), F.col("_src_line"))
    per_key = cleaning.drop_undated(valid).groupBy(*schemas.EVENT_KEY).agg(
        F.min_by(record, order).alias("first"),
        F.max_by(record, order).alias("last"),
        F.count(F.lit(1)).alias("copias"),
        F.count_distinct(F.coalesce(F.col("magnitud").cast("string"), F.lit("-"))).alias("magnitudes"),
    )
    return per_key.where(F.col("magnitudes") > 1).select(
        *schemas.EVENT_KEY,
        F.col("first.magnitud").alias("magnitud_kept"),
        F.col("first._src_file").alias("kept_file"),
        F.col("last.magnitud").alias("magnitud_ultima"),
        F.col("last._src_file").alias("ultimo_file"),
        F.col("copias"),
        F.col("magnitudes"),
    )


def delivery_lag(kept: DataFrame, files: DataFrame) -> DataFrame:
    """Per delivered file: its kept events and how many are dated before the
    latest event date of every earlier delivery (late rows).

    ``kept`` holds the first row per event key with its source file (undated
    rows are ignored).  The latest date of earlier deliveries is a prefix
    maximum over files in delivery order, taken in two levels so no window
    ever spans all files: a per-landing-day maximum with a prefix over days
    (one row per day), then a prefix inside each day.
    """
    dated = kept.where(F.col("fecha_local").isNotNull())
    per_file = dated.groupBy(F.col("_src_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("eventos"),
        F.min("fecha_local").alias("fecha_min"),
        F.max("fecha_local").alias("fecha_max"),
    )
    log = files.select("file_name", "landed_at", F.to_date("landed_at").alias("_day")).join(
        per_file, "file_name", "left"
    )
    days = log.groupBy("_day").agg(F.max("fecha_max").alias("_day_max"))
    # One row per landing day: the prefix runs over days, not files or events.
    before_day = Window.orderBy(F.col("_day").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_prev_days", F.max("_day_max").over(before_day)).drop("_day_max")
    within_day = (
        Window.partitionBy("_day")
        .orderBy(F.col("landed_at").asc_nulls_last(), F.col("file_name"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    log = log.withColumn("_prev_same_day", F.max("fecha_max").over(within_day)).join(
        days, "_day", "left"
    )
    log = log.withColumn("fecha_max_previa", F.greatest("_prev_days", "_prev_same_day"))
    prev = log.select(F.col("file_name").alias("_src_file"), "fecha_max_previa")
    late = (
        dated.join(broadcast_if_small(prev), "_src_file")
        .where(F.col("fecha_local") < F.col("fecha_max_previa"))
        .groupBy(F.col("_src_file").alias("file_name"))
        .agg(F.count(F.lit(1)).alias("atrasados"))
    )
    return log.join(late, "file_name", "left").select(
        "file_name",
        "landed_at",
        F.coalesce("eventos", F.lit(0)).cast("bigint").alias("eventos"),
        "fecha_min",
        "fecha_max",
        "fecha_max_previa",
        F.coalesce("atrasados", F.lit(0)).cast("bigint").alias("atrasados"),
    )


def state_code_drift(bronze: DataFrame, files: DataFrame) -> DataFrame:
    """Per delivered file: share of records whose location text yields no known state.

    Counted on every Bronze record of the file (before validation), with the
    number of distinct unmapped suffixes, so a delivery that changes how
    state codes are written stands out.
    """
    ref = F.col("Referencia_de_localizacion")
    unknown = state_from_reference(ref) == domain.UNKNOWN_STATE
    per_file = bronze.groupBy(F.col("_src_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("registros"),
        F.count_if(unknown).alias("sin_estado"),
        F.count_distinct(F.when(unknown, unmapped_suffix(ref))).alias("sufijos_distintos"),
    )
    out = files.select("file_name", "landed_at").join(per_file, "file_name", "left")
    registros = F.coalesce(F.col("registros"), F.lit(0)).cast("bigint")
    return out.select(
        "file_name",
        "landed_at",
        registros.alias("registros"),
        F.coalesce(F.col("sin_estado"), F.lit(0)).cast("bigint").alias("sin_estado"),
        F.when(registros > 0, F.col("sin_estado") * 100.0 / registros).alias("pct_sin_estado"),
        F.coalesce(F.col("sufijos_distintos"), F.lit(0)).cast("bigint").alias("sufijos_distintos"),
    )


def quality_by_delivery(typed: DataFrame, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per delivered file, what became of its records: rejected, duplicate, undated or kept in Silver.

    ``typed`` holds every record with its source order. Records are counted per event key and
    file, which reduces even a key with very many copies before the shuffle; the first file
    of a key then keeps one record, and all others are duplicates.
    """
    ok = cleaning.in_bounds()
    key = [F.when(ok, F.col(c)).alias(c) for c in schemas.EVENT_KEY]
    per_file = typed.groupBy(ok.alias("ok"), *key, "_src_file", "_landed_at").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("ok", *schemas.EVENT_KEY).orderBy(F.col("_landed_at").asc_nulls_last(), "_src_file")
    # Rejected records have no key here, so only valid ones go through the window.
    first = per_file.where("ok").withColumn("first", (F.row_number().over(order) == 1).cast("int"))
    dated = F.col("fecha_local").isNotNull()
    valid = first.select(
        F.col("_src_file").alias("file_name"),
        F.col("n").alias("registros"),
        (F.col("n") - F.col("first")).alias("duplicados"),
        F.when(~dated, F.col("first")).alias("sin_fecha"),
        F.when(dated, F.col("first")).alias("silver"),
    )
    rejected = per_file.where("not ok").select(F.col("_src_file").alias("file_name"), F.col("n").alias("registros"), F.col("n").alias("rechazados"))
    known = files.select("file_name", "landed_at").unionByName(lines.select("file_name").distinct(), allowMissingColumns=True)
    rows = known.unionByName(valid, allowMissingColumns=True).unionByName(rejected, allowMissingColumns=True)
    counts = ["registros", "rechazados", "duplicados", "sin_fecha", "silver"]
    return rows.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"), *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts])
