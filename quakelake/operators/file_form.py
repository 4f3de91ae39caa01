"""The form of delivered files: whether their header and records can be read as the catalog expects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quakelake import domain
from quakelake.operators.ingest import header_names

NO_HEADER, INCOMPLETE_HEADER, LONG_RECORD = "sin encabezado", "encabezado incompleto", "registro largo"
FORMS = "file_name string, motivo string, registros_largos bigint"

#: A quoted field with the comma before it. It gives nothing back once read, so long fields need no deep stack.
QUOTED_FIELD = r'(^|,)"[^"]*+(?:""[^"]*+)*+"'


def count_fields(text: Column) -> Column:
    """Number of comma-separated fields of a record, empty ones included; commas inside quotes divide nothing."""
    bare = F.regexp_replace(text, QUOTED_FIELD, "$1")
    return F.length(bare) - F.length(F.replace(bare, F.lit(","), F.lit(""))) + 1


def file_forms(text_lines: DataFrame, files: DataFrame) -> DataFrame:
    """One row per file of the lines or the delivery log: why it is broken (null if it is not) and its too long records.

    A file is broken if it has no header line, if its header lacks or repeats one of the
    catalog's fields, or if a record has more fields than the header. Short records, blank
    lines and notes are harmless. Lines are counted by number of fields before they are
    shuffled, so a file of any size sends a few rows per task.
    """
    is_record = (F.col("line_no") > domain.HEADER_LINE_NO) & (F.col("text") != "")
    counts = text_lines.groupBy("file_name", F.when(is_record, count_fields(F.col("text"))).alias("fields")).agg(
        F.count(F.lit(1)).alias("records"), F.max(F.when(F.col("line_no") == domain.HEADER_LINE_NO, F.col("text"))).alias("header")
    )
    # Files that are logged but have no lines get a row without a header.
    counts = counts.unionByName(files.select("file_name"), allowMissingColumns=True)
    names = header_names(F.max("header").over(Window.partitionBy("file_name")))
    by_file = counts.select("file_name", "fields", "records", names.alias("names")).groupBy("file_name").agg(
        F.first("names").alias("names"), F.coalesce(F.sum(F.when(F.col("fields") > F.size("names"), F.col("records"))), F.lit(0)).alias("long")
    )
    expected = F.array(*[F.lit(name) for name in domain.RECORD_FIELDS])
    complete = F.forall(expected, lambda field: F.size(F.filter("names", lambda name: name == field)) == 1)
    reason = F.when(F.col("names").isNull(), NO_HEADER).when(~complete, INCOMPLETE_HEADER).when(F.col("long") > 0, LONG_RECORD)
    return by_file.select("file_name", reason.alias("motivo"), F.when(F.col("names").isNotNull() & complete, F.col("long")).alias("registros_largos"))
