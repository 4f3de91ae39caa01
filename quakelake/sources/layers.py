"""Layer sinks and scans: Parquet datasets, JSON manifest, catalog tables and views."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelake import schemas


def run_together(*tasks) -> list:
    """Run independent Spark jobs from parallel driver threads and wait for all.

    Spark schedules concurrent jobs of one session side by side, so small
    independent writes share the cluster instead of queueing.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


def write_partitioned(df: DataFrame, path: str, by: str) -> None:
    """Replace a Snappy Parquet dataset partitioned by one column.

    The rebalance hint lets adaptive execution split a busy partition value
    across several tasks and merge quiet ones, so one hot year neither
    stalls a single writer nor leaves many tiny files.
    """
    (
        df.hint("rebalance", by)
        .write.mode("overwrite")
        .option("compression", "snappy")
        .partitionBy(by)
        .parquet(path)
    )


def write_table(df: DataFrame, path: str, sort_by: list | None = None) -> None:
    """Replace an unpartitioned Snappy Parquet table, optionally stored sorted."""
    if sort_by:
        df = df.orderBy(*sort_by)
    df.write.mode("overwrite").option("compression", "snappy").parquet(path)


def write_json(df: DataFrame, path: str) -> None:
    """Replace a JSON-lines dataset, one object per row."""
    df.write.mode("overwrite").json(path)


def read_layer(spark: SparkSession, path: str, ddl: str, columns: list | None = None) -> DataFrame:
    """Scan a written layer with its declared schema (partition columns included)."""
    df = spark.read.schema(schemas.struct(ddl)).parquet(path)
    df = schemas.conform(df, ddl)
    return df.select(*columns) if columns else df


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def register_tables(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Register each present Parquet table as an external catalog table.

    ``tables`` maps a table name to its path.  Missing paths are skipped
    without error; an earlier registration under the same name is
    replaced.  Returns one row per registered table with its row count,
    counted through the registered name.
    """
    counts = []
    # Full names, as a temporary view of the same name would otherwise be meant.
    database = f"{spark.catalog.currentCatalog()}.{spark.catalog.currentDatabase()}"
    for name, path in tables.items():
        table = f"{database}.{name}"
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        if not path_exists(spark, path):
            continue
        spark.catalog.createTable(table, path=path, source="parquet")
        counts.append(spark.table(table).agg(F.count(F.lit(1)).alias("filas")).select(F.lit(name).alias("tabla"), "filas"))
    return _union_counts(spark, counts, "tabla")


def register_views(spark: SparkSession, views: dict[str, DataFrame]) -> DataFrame:
    """Expose DataFrames as temporary views and count each view through SQL."""
    counts = []
    for name, df in views.items():
        df.createOrReplaceTempView(name)
        counts.append(spark.sql(f"SELECT '{name}' AS vista, count(*) AS filas FROM `{name}`"))
    return _union_counts(spark, counts, "vista")


def _union_counts(spark: SparkSession, parts: list, label: str) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], f"{label} string, filas bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
