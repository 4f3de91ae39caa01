"""Lazy plan of every catalog layer, derived from the delivered inputs.

Nothing here writes: each property is a DataFrame whose plan Spark
optimises as a whole, so a question that needs only a few Silver columns
never materialises the rest.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from quakelake import schemas
from quakelake.lake import GOLD_TABLES, LakeLayout, run_root, run_timestamp
from quakelake.operators import cleaning, enrich, ingest, marts
from quakelake.sources import inputs, layers


class CatalogBuild:
    """Bronze, Silver, rejects and Gold of one source folder, as lazy DataFrames."""

    def __init__(self, spark: SparkSession, source_dir: str | None, ingest_ts: str | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.ingest_ts = ingest_ts or run_timestamp()

    @classmethod
    def from_frames(
        cls, spark: SparkSession, lines: DataFrame, files: DataFrame, ingest_ts: str | None = None
    ) -> "CatalogBuild":
        """A build over given catalog lines and delivery log instead of a source folder."""
        build = cls(spark, None, ingest_ts)
        build.__dict__["lines"] = lines
        build.__dict__["files"] = files
        return build

    @cached_property
    def lines(self) -> DataFrame:
        return inputs.read_catalog_lines(self.spark, self.source_dir)

    @cached_property
    def files(self) -> DataFrame:
        return inputs.read_catalog_files(self.spark, self.source_dir)

    @cached_property
    def filters(self) -> DataFrame:
        return inputs.read_dashboard_filters(self.spark, self.source_dir)

    @cached_property
    def bronze(self) -> DataFrame:
        return ingest.bronze_records(self.lines, self.ingest_ts)

    @cached_property
    def manifest(self) -> DataFrame:
        return ingest.file_manifest(self.lines, self.files, self.ingest_ts)

    @cached_property
    def cleaned(self) -> "CleanedLayers":
        return CleanedLayers.from_bronze(self.bronze, self.files)

    @property
    def silver(self) -> DataFrame:
        return self.cleaned.silver

    @property
    def rejects(self) -> DataFrame:
        return self.cleaned.rejects

    @property
    def gold_regional(self) -> DataFrame:
        return marts.gold_regional(self.silver)

    @property
    def gold_temporal(self) -> DataFrame:
        return marts.gold_temporal(self.silver)

    @property
    def gold_significant(self) -> DataFrame:
        return marts.gold_significant(self.silver)

    @property
    def gold_annual(self) -> DataFrame:
        return marts.gold_annual(self.silver)

    @property
    def gold_monthly(self) -> DataFrame:
        return marts.gold_monthly(self.silver)


class StagedBuild(CatalogBuild):
    """Layers over a Silver that is written once, for questions that read it more than once."""

    @cached_property
    def silver(self) -> DataFrame:
        path = LakeLayout(run_root(self.spark, self.source_dir)).silver
        layers.write_partitioned(self.cleaned.silver, path, "anio")
        return layers.read_layer(self.spark, path, schemas.SILVER)


class StagedRecords(StagedBuild):
    """Layers over a Bronze that is written once too, for jobs that go through the records more than once."""

    @cached_property
    def bronze(self) -> DataFrame:
        path = LakeLayout(run_root(self.spark, self.source_dir)).bronze
        layers.write_partitioned(ingest.bronze_records(self.lines, self.ingest_ts), path, "anio_evento")
        return layers.read_layer(self.spark, path, schemas.BRONZE)


class CleanedLayers:
    """The cleaning stages between Bronze and Silver."""

    def __init__(self, typed: DataFrame):
        self.typed = typed
        self.valid, self.rejected = cleaning.split_by_bounds(typed)
        self.kept = cleaning.keep_first(self.valid)

    @classmethod
    def from_bronze(cls, bronze: DataFrame, files: DataFrame) -> "CleanedLayers":
        return cls(cleaning.with_source_order(cleaning.type_records(bronze), files))

    @property
    def silver(self) -> DataFrame:
        return enrich.enrich(cleaning.drop_undated(self.kept))

    @property
    def rejects(self) -> DataFrame:
        return schemas.conform(cleaning.rejects_table(self.rejected), schemas.REJECTS)

    @property
    def duplicates(self) -> DataFrame:
        return cleaning.duplicates_with_kept(self.valid, self.kept)


class PublishedBuild(CatalogBuild):
    """Layers read from a published lake instead of derived from the raw lines.

    Bronze, Silver and the Gold tables come from the tables a refresh wrote
    under ``lake``; the delivery log and filter requests still come from the
    source folder.  Questions then read small Gold tables, and filters on
    ``anio`` prune Silver's year partitions.
    """

    def __init__(self, spark: SparkSession, source_dir: str, lake: LakeLayout):
        super().__init__(spark, source_dir)
        self.lake = lake

    @cached_property
    def bronze(self) -> DataFrame:
        return layers.read_layer(self.spark, self.lake.bronze, schemas.BRONZE)

    @cached_property
    def silver(self) -> DataFrame:
        return layers.read_layer(self.spark, self.lake.silver, schemas.SILVER)

    @cached_property
    def rejects(self) -> DataFrame:
        return layers.read_layer(self.spark, self.lake.rejects, schemas.REJECTS)

    def _gold(self, job: str, ddl: str) -> DataFrame:
        return layers.read_layer(self.spark, self.lake.gold(GOLD_TABLES[job]), ddl)

    @cached_property
    def gold_regional(self) -> DataFrame:
        return self._gold("gold_regional", schemas.GOLD_REGIONAL)

    @cached_property
    def gold_temporal(self) -> DataFrame:
        return self._gold("gold_temporal", schemas.GOLD_TEMPORAL)

    @cached_property
    def gold_significant(self) -> DataFrame:
        return self._gold("gold_significant", schemas.GOLD_SIGNIFICANT)

    @cached_property
    def gold_annual(self) -> DataFrame:
        return self._gold("gold_annual", schemas.GOLD_ANNUAL)

    @cached_property
    def gold_monthly(self) -> DataFrame:
        return self._gold("gold_monthly", schemas.GOLD_MONTHLY)
