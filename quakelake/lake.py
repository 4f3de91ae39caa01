"""Where the catalog's layers live, and session-level settings they rely on."""

from __future__ import annotations

import hashlib
import os
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from quakelake import __version__


@dataclass(frozen=True)
class LakeLayout:
    """Paths of every written layer under one root folder."""

    root: str

    def _p(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def manifest(self) -> str:
        return self._p("bronze", "manifest")

    @property
    def bronze(self) -> str:
        return self._p("bronze", "sismos_raw")

    @property
    def silver(self) -> str:
        return self._p("silver", "sismos_clean")

    @property
    def rejects(self) -> str:
        return self._p("silver", "sismos_rechazados")

    def gold(self, name: str) -> str:
        return self._p("gold", name)

    def star(self, name: str) -> str:
        return self._p("star", name)

    def state(self, name: str) -> str:
        return self._p("_state", name)


# Gold table names, as published.
GOLD_TABLES = {
    "gold_regional": "gold_sismicidad_regional",
    "gold_temporal": "gold_patrones_temporales",
    "gold_significant": "gold_sismos_significativos",
    "gold_annual": "gold_evolucion_historica_anual",
    "gold_monthly": "gold_evolucion_historica_mensual",
}


def default_root(spark: SparkSession, source_dir: str) -> str:
    """Lake root for a source folder: a subfolder of the session's warehouse.

    The warehouse folder is shared storage on a cluster; the subfolder name
    is derived from the source path so different inputs never overwrite
    each other's layers, and from the library version so a resumable job
    never continues from layers that another version wrote.
    """
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    tag = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:12]
    return f"{warehouse.rstrip('/')}/quakelake/v{__version__}/{tag}"


def run_root(spark: SparkSession, source_dir: str) -> str:
    """A lake root of this run's own, so that jobs at the same time never replace each other's tables."""
    return f"{default_root(spark, source_dir)}/runs/{uuid.uuid4().hex}"


def checkpoint_root(spark: SparkSession, fallback_root: str) -> str:
    """The cluster's checkpoint folder (spark.checkpoint.dir) or, when unset, one under the lake."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    return f"{fallback_root.rstrip('/')}/_checkpoints"


def run_timestamp() -> str:
    """ISO-8601 UTC time stamp identifying one run."""
    return datetime.now(timezone.utc).isoformat()
