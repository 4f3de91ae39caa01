"""Scans of the delivered inputs with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quakelake import schemas


def source_path(source_dir: str, table: str) -> str:
    """Location of an input table inside a source folder."""
    return os.path.join(source_dir, f"{table}.parquet")


def read_catalog_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Physical lines of every delivered catalog file."""
    return spark.read.schema(schemas.CATALOG_LINES).parquet(source_path(source_dir, "catalog_lines"))


def read_catalog_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery log: one row per delivered file."""
    return spark.read.schema(schemas.CATALOG_FILES).parquet(source_path(source_dir, "catalog_files"))


def read_dashboard_filters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logged dashboard filter requests."""
    return spark.read.schema(schemas.DASHBOARD_FILTERS).parquet(source_path(source_dir, "dashboard_filters"))
