"""From delivered file lines to all-string Bronze records, and file fingerprints.

A delivered file is given as its physical lines (file_name, line_no, bytes).
Lines 1-4 are a free-text preamble, line 5 names the fields, and every
later non-empty line is one CSV record whose fields bind to the header by
name, so files with different column orders load alike.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakelake import domain
from quakelake.operators import digests
from quakelake.functions.parsing import (
    latin1_text,
    null_if_missing,
    strict_date,
    strip_trailing_cr,
)
from quakelake.operators.joins import broadcast_if_small, broadcast_limit

def _positional(width: int) -> str:
    return ", ".join(f"c{i} string" for i in range(width))


def header_stats(headers: DataFrame) -> tuple[int, int]:
    """(number of files, split width) of the header table, in one small job.

    The split width is how many leading fields a record must be split into:
    the furthest header position of any catalog field over all files.
    """
    furthest = F.max(F.greatest(*[F.col(f"pos_{n}") for n in domain.RECORD_FIELDS]))
    row = headers.agg(F.count(F.lit(1)).alias("n"), furthest.alias("w")).first()
    return int(row["n"]), max(len(domain.RECORD_FIELDS), int(row["w"] or 0))


def decode_lines(lines: DataFrame) -> DataFrame:
    """Latin-1 text of each line, with the CR of CRLF files removed."""
    return lines.select(
        "file_name",
        "line_no",
        strip_trailing_cr(latin1_text(F.col("line"))).alias("text"),
    )


def _normalise_name(name):
    return F.regexp_replace(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""), " ", "_")


def header_names(text: Column) -> Column:
    """The field names of a header line, in order."""
    return F.transform(F.split(text, ","), _normalise_name)


def header_layouts(text_lines: DataFrame) -> DataFrame:
    """Position of each catalog field in each file's header line.

    Header names are trimmed of (Unicode) whitespace and their inner spaces
    become underscores; case is kept.  ``pos_<field>`` is the 1-based
    column of that field, 0 when the header lacks it.  The work is done
    once per file, on the small side of the join with the records.
    """
    return (
        text_lines.where(F.col("line_no") == domain.HEADER_LINE_NO)
        .select("file_name", header_names(F.col("text")).alias("header"))
        .dropDuplicates(["file_name"])
        .select(
            "file_name",
            *[F.array_position("header", name).cast("int").alias(f"pos_{name}") for name in domain.RECORD_FIELDS],
        )
    )


def parse_records(text_lines: DataFrame, headers: DataFrame) -> DataFrame:
    """One row per non-empty record line with the ten catalog fields as strings.

    Fields are split as CSV (comma, double quotes, doubled quote inside) and
    bound to the file's header by name; missing trailing fields are NULL,
    and empty fields or missing-value tokens become NULL.
    """
    n_files, width = header_stats(headers)
    if n_files <= broadcast_limit(headers):
        headers = F.broadcast(headers)
    body = text_lines.where((F.col("line_no") > domain.HEADER_LINE_NO) & (F.col("text") != ""))
    # Split each line before the join, so filters pushed into the join only
    # ever see the already-parsed array.
    parsed = body.select(
        "file_name",
        "line_no",
        F.from_csv("text", _positional(width), {"escape": '"', "mode": "PERMISSIVE"}).alias("p"),
    )
    values = parsed.select(
        "file_name",
        "line_no",
        F.array(*[F.col("p")[f"c{i}"] for i in range(width)]).alias("values"),
    )
    as_array = values.join(headers, "file_name", "inner")
    bound = as_array.select(
        *[
            F.when(F.col(f"pos_{name}") > 0, F.try_element_at("values", F.col(f"pos_{name}"))).alias(name)
            for name in domain.RECORD_FIELDS
        ],
        F.col("file_name").alias("_src_file"),
        F.col("line_no").alias("_src_line"),
    )
    return bound.select(
        *[null_if_missing(F.col(name)).alias(name) for name in domain.RECORD_FIELDS],
        "_src_file",
        "_src_line",
    )


def add_partition_year(records: DataFrame) -> DataFrame:
    """anio_evento: year of Fecha read as year-month-day, or -1."""
    return records.withColumn(
        "anio_evento", F.coalesce(F.year(strict_date(F.col("Fecha"))), F.lit(-1)).cast("int")
    )


def add_lineage(records: DataFrame, ingest_ts: str, layer: str = "bronze") -> DataFrame:
    """Run time stamp (one value per run) and layer name."""
    return records.withColumns({"ingesta_ts": F.lit(ingest_ts), "capa": F.lit(layer)})


def spread_lines(lines: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A large catalog is read in many splits already and is left alone; a
    small one stored as a single Parquet row group would otherwise be
    parsed by a single task.
    """
    try:
        cores = lines.sparkSession.sparkContext.defaultParallelism
        splits = lines.rdd.getNumPartitions()
    except Exception:
        # Sessions without the RDD API (remote clients) leave the scan as it is.
        return lines
    return lines.repartition(cores) if splits < cores else lines


def bronze_records(lines: DataFrame, ingest_ts: str) -> DataFrame:
    """Bronze: every record of every file, all fields strings, with lineage."""
    return records_of_text(decode_lines(spread_lines(lines)), ingest_ts)


def records_of_text(text: DataFrame, ingest_ts: str) -> DataFrame:
    """Bronze from lines that are decoded already."""
    records = parse_records(text, header_layouts(text))
    out = add_lineage(add_partition_year(records), ingest_ts)
    return out.select(
        *domain.RECORD_FIELDS, "anio_evento", "ingesta_ts", "capa", "_src_file", "_src_line"
    )


# ---------------------------------------------------------------------------
# File fingerprints

cloudpickle.register_pickle_by_value(digests)


def file_digests(lines: DataFrame) -> DataFrame:
    """Byte size, line count, MD5 and SHA-256 of each file's bytes.

    A file's bytes are its lines in order, each followed by LF.  A whole
    file digest is inherently sequential, so files are spread across tasks
    by name and each task streams its files' sorted lines through the
    hashes.
    """
    return (
        lines.select("file_name", "line_no", "line")
        .repartition("file_name")
        .sortWithinPartitions("file_name", "line_no")
        .mapInPandas(digests.digest_sorted_lines, digests.DIGEST_SCHEMA)
    )


def file_manifest(lines: DataFrame, files: DataFrame, ingest_ts: str) -> DataFrame:
    """Ingest manifest: one row per delivered file with digests, line counts and source metadata."""
    meta = files.select("file_name", "ruta", "fuente", "doi")
    return (
        file_digests(lines)
        .join(broadcast_if_small(meta), "file_name", "left")
        .select(
            F.col("file_name").alias("archivo"),
            "ruta",
            "tamano_bytes",
            "hash_md5",
            "hash_sha256",
            F.lit(ingest_ts).alias("fecha_ingesta"),
            "total_lineas_archivo",
            F.lit(domain.PREAMBLE_LINES).cast("int").alias("lineas_header_omitidas"),
            (F.col("total_lineas_archivo") - domain.HEADER_LINE_NO).alias("registros_esperados"),
            "fuente",
            "doi",
        )
    )


def redelivered_files(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Files whose bytes repeat a file delivered earlier under another name.

    Files with equal SHA-256 form a group; the original is the earliest
    landed (ties by name); every other member is reported.
    """
    landed = files.select(F.col("file_name").alias("archivo"), "landed_at")
    by_file = manifest.select("archivo", "hash_sha256").join(landed, "archivo", "left")
    originals = by_file.groupBy("hash_sha256").agg(
        F.min(F.struct(F.col("landed_at").isNull().alias("late"), "landed_at", "archivo")).alias("first"),
        F.count(F.lit(1)).alias("copies"),
    ).where(F.col("copies") > 1)
    return (
        by_file.join(originals, "hash_sha256")
        .where(F.col("archivo") != F.col("first.archivo"))
        .select(
            F.col("archivo").alias("file_name"),
            "hash_sha256",
            F.col("first.archivo").alias("original_file"),
            "landed_at",
        )
    )
