"""Full rebuild of the catalog from the delivered files, and catalog registration.

One Spark application writes manifest, Bronze, Silver, rejects and the
five Gold tables in turn.  Each layer is read back from storage before the
next one is built, which cuts the lineage at every layer boundary: a lost
executor only recomputes the current layer, and Gold is built from the
written Silver (with its year partitions) rather than re-deriving it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelake import schemas
from quakelake.lake import GOLD_TABLES, LakeLayout, default_root, run_root, run_timestamp
from quakelake.operators import marts, star
from quakelake.plans.build import CatalogBuild, CleanedLayers, StagedBuild, StagedRecords
from quakelake.sources import layers, raw_files
from quakelake.sources.layers import run_together
from quakelake.sources.versions import VersionedTables

# Gold builders, their schemas and (a function giving) their stored order, by job name.
GOLD_BUILDERS = {
    "gold_regional": (marts.gold_regional, schemas.GOLD_REGIONAL, marts.gold_regional_order),
    "gold_temporal": (marts.gold_temporal, schemas.GOLD_TEMPORAL, None),
    "gold_significant": (marts.gold_significant, schemas.GOLD_SIGNIFICANT, marts.strongest_first),
    "gold_annual": (marts.gold_annual, schemas.GOLD_ANNUAL, lambda: ["anio"]),
    "gold_monthly": (marts.gold_monthly, schemas.GOLD_MONTHLY, lambda: ["anio", "mes"]),
}


def publish_gold(silver: DataFrame, lake: LakeLayout) -> dict[str, str]:
    """Write the five Gold tables from Silver (concurrently); returns table name -> path."""
    written = {GOLD_TABLES[job]: lake.gold(GOLD_TABLES[job]) for job in GOLD_BUILDERS}

    def writer(job):
        builder, _ddl, order = GOLD_BUILDERS[job]
        return lambda: layers.write_table(builder(silver), lake.gold(GOLD_TABLES[job]), order() if order else None)

    run_together(*[writer(job) for job in GOLD_BUILDERS])
    return written


def publish_silver(spark: SparkSession, bronze: DataFrame, files: DataFrame, lake: LakeLayout) -> DataFrame:
    """Write Silver and rejects from Bronze (concurrently); returns the written Silver."""
    cleaned = CleanedLayers.from_bronze(bronze, files)
    run_together(
        lambda: layers.write_partitioned(cleaned.silver, lake.silver, "anio"),
        lambda: layers.write_table(cleaned.rejects, lake.rejects),
    )
    return layers.read_layer(spark, lake.silver, schemas.SILVER)


def _count(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("filas")).select(F.lit(name).alias("tabla"), "filas")


def refresh_catalog(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild every layer from the delivered files; one row per written table with its row count."""
    lake = LakeLayout(root or run_root(spark, source_dir))
    return refresh_build(spark, CatalogBuild(spark, source_dir, run_timestamp()), lake)


def refresh_from_files(
    spark: SparkSession, paths: str | list[str], root: str, fuente: str | None = None, doi: str | None = None
) -> DataFrame:
    """Rebuild every layer from delivered CSV files in storage.

    The delivery log is taken from the files themselves: landing time is the
    file's modification time; the publishing network and dataset id are
    given by the caller.
    """
    files = spark.read.format("binaryFile").load(paths).select(
        F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
        F.col("path").alias("ruta"),
        F.col("modificationTime").alias("landed_at"),
        F.lit(fuente).cast("string").alias("fuente"),
        F.lit(doi).cast("string").alias("doi"),
    )
    build = CatalogBuild.from_frames(spark, raw_files.read_catalog_csv(spark, paths), files, run_timestamp())
    return refresh_build(spark, build, LakeLayout(root))


def refresh_build(spark: SparkSession, build: CatalogBuild, lake: LakeLayout) -> DataFrame:
    """Write manifest, Bronze, Silver, rejects and Gold of a build; row counts per table.

    Each count is taken from the table as read back after its write (the
    same scan, whose file listing is reused).
    """

    def layers_chain() -> dict[str, DataFrame]:
        layers.write_partitioned(build.bronze, lake.bronze, "anio_evento")
        bronze = layers.read_layer(spark, lake.bronze, schemas.BRONZE)
        silver = publish_silver(spark, bronze, build.files, lake)
        publish_gold(silver, lake)
        return {
            "sismos_raw": bronze,
            "sismos_clean": silver,
            "sismos_rechazados": layers.read_layer(spark, lake.rejects, schemas.REJECTS),
            **{GOLD_TABLES[job]: df for job, df in read_gold(spark, lake).items()},
        }

    def manifest() -> DataFrame:
        layers.write_json(build.manifest, lake.manifest)
        return spark.read.schema(schemas.struct(schemas.MANIFEST)).json(lake.manifest)

    # The manifest does not feed any layer, so it is written alongside them.
    written_manifest, tables = run_together(manifest, layers_chain)
    counts = [_count(spark, "manifest", written_manifest)] + [_count(spark, name, df) for name, df in tables.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def read_gold(spark: SparkSession, lake: LakeLayout) -> dict[str, DataFrame]:
    """The written Gold tables by job name (gold_regional, gold_temporal, ...)."""
    return {
        job: layers.read_layer(spark, lake.gold(GOLD_TABLES[job]), ddl) for job, (_b, ddl, _o) in GOLD_BUILDERS.items()
    }


def register_gold_tables(spark: SparkSession, lake: LakeLayout) -> DataFrame:
    """Register every present Gold table as an external catalog table; row counts by name."""
    return layers.register_tables(spark, {name: lake.gold(name) for name in GOLD_TABLES.values()})


def gold_table_register(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Publish the Gold tables from the delivered files, then register them by name."""
    lake = LakeLayout(root or run_root(spark, source_dir))
    publish_gold(StagedBuild(spark, source_dir).silver, lake)
    return register_gold_tables(spark, lake)


# Views exposed for ad-hoc SQL: Silver and four Gold tables (not the monthly one).
VIEW_TABLES = [
    "gold_sismicidad_regional",
    "gold_patrones_temporales",
    "gold_sismos_significativos",
    "gold_evolucion_historica_anual",
]


def register_catalog_views(spark: SparkSession, lake: LakeLayout) -> DataFrame:
    """Temp views fact_sismos (Silver) and four Gold tables; row count of each view."""
    ddl_by_name = {GOLD_TABLES[j]: ddl for j, (_b, ddl, _o) in GOLD_BUILDERS.items()}
    views = {"fact_sismos": layers.read_layer(spark, lake.silver, schemas.SILVER)}
    for name in VIEW_TABLES:
        views[name] = layers.read_layer(spark, lake.gold(name), ddl_by_name[name])
    return layers.register_views(spark, views)


def catalog_views(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Publish Silver and Gold from the delivered files, then expose them as views."""
    lake = LakeLayout(root or run_root(spark, source_dir))
    build = StagedRecords(spark, source_dir)
    silver = publish_silver(spark, build.bronze, build.files, lake)
    publish_gold(silver, lake)
    return register_catalog_views(spark, lake)


STAR_TABLES = {
    "dim_ubicacion": schemas.DIM_LOCATION,
    "dim_tiempo": schemas.DIM_TIME,
    "dim_clasificacion_magnitud": schemas.DIM_MAGNITUDE_CLASS,
    "fact_sismos": schemas.FACT_EVENTS,
}


def load_star(silver: DataFrame, tables: VersionedTables) -> DataFrame:
    """Write the four star-schema tables of a Silver, check their keys and make them current; the rows of each.

    The tables are written beside the current ones. If a key rule is broken in what was
    written, the load fails and the old tables stay. The fact table's keys are expressions of
    natural keys, so no join is needed to write it.
    """
    rows = {"dim_ubicacion": star.dim_location(silver), "dim_tiempo": star.dim_time(silver), "dim_clasificacion_magnitud": star.dim_magnitude_class(silver.sparkSession), "fact_sismos": star.fact_events(silver)}
    written = dict(zip(rows, run_together(*[lambda n=n: tables.write(n, rows[n]) for n in rows])))
    read = {name: tables.scan(written[name], ddl) for name, ddl in STAR_TABLES.items()}
    rules = star.star_integrity(read["fact_sismos"], read["dim_ubicacion"], read["dim_tiempo"], read["dim_clasificacion_magnitud"])
    broken = [f"{r['regla']}: {r['violaciones']}" for r in rules.where("violaciones > 0").collect()]
    if broken:
        raise ValueError(f"The star schema was not loaded, as its keys are broken ({', '.join(broken)})")
    tables.publish(written)
    counts = [_count(silver.sparkSession, name, df) for name, df in read.items()]
    return reduce(DataFrame.unionByName, counts)


def star_schema_load(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Load the whole star schema; one row per table with its row count."""
    silver = StagedBuild(spark, source_dir).silver
    return load_star(silver, VersionedTables(spark, root or f"{default_root(spark, source_dir)}/star"))
