"""Ingest that sets broken deliveries aside and builds the catalog from the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelake import schemas
from quakelake.lake import default_root
from quakelake.operators import cleaning, enrich, file_form, ingest
from quakelake.operators.joins import broadcast_if_small
from quakelake.plans.build import CatalogBuild, CleanedLayers
from quakelake.sources.layers import run_together
from quakelake.sources.versions import VersionedTables

BRONZE, SILVER, REJECTS, QUARANTINE, FORMS = "sismos_raw", "sismos_clean", "sismos_rechazados", "lineas_en_cuarentena", "forma_de_archivos"
#: Silver keeps the file of each event, to tell what every delivery gave.
SILVER_WITH_FILE = f"{schemas.SILVER}, _src_file string"


def ingest_sound_files(build: CatalogBuild, tables: VersionedTables) -> DataFrame:
    """Write Bronze, Silver and rejects from the files in good form, and the lines of the others as they came.

    All tables are published together, so readers find the old catalog until the new one is
    whole. Returns one row per file: why it was set aside, if it was, and its events in Silver.
    """
    text = ingest.decode_lines(ingest.spread_lines(build.lines))
    forms = tables.write(FORMS, file_form.file_forms(text, build.files))
    checked = tables.scan(forms, file_form.FORMS)
    broken = broadcast_if_small(checked.where(F.col("motivo").isNotNull()).select("file_name"))

    def layers() -> dict:
        records = ingest.records_of_text(text.join(broken, "file_name", "left_anti"), build.ingest_ts)
        bronze = tables.write(BRONZE, records.hint("rebalance", "anio_evento"), "anio_evento")
        cleaned = CleanedLayers.from_bronze(tables.scan(bronze, schemas.BRONZE), build.files)
        events = schemas.conform(enrich.derive(cleaning.drop_undated(cleaned.kept)), SILVER_WITH_FILE)
        silver, rejects = run_together(
            lambda: tables.write(SILVER, events.hint("rebalance", "anio"), "anio"),
            lambda: tables.write(REJECTS, cleaned.rejects),
        )
        return {BRONZE: bronze, SILVER: silver, REJECTS: rejects}

    written, aside = run_together(layers, lambda: tables.write(QUARANTINE, build.lines.join(broken, "file_name", "left_semi")))
    tables.publish(written | {QUARANTINE: aside, FORMS: forms})
    given = tables.scan(written[SILVER], SILVER_WITH_FILE).groupBy(F.col("_src_file").alias("file_name")).agg(F.count(F.lit(1)).alias("silver"))
    return checked.join(given, "file_name", "left").select("file_name", "motivo", "registros_largos", F.coalesce("silver", F.lit(0)).alias("silver"))


def delivery_quarantine(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Check every delivered file, set the broken ones aside and build the catalog from the others; one row per file."""
    return ingest_sound_files(CatalogBuild(spark, source_dir), VersionedTables(spark, root or f"{default_root(spark, source_dir)}/quarantine"))
