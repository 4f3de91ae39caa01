"""File fingerprints against hashlib, re-deliveries, and the star schema round trip."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from quakelake import schemas
from quakelake.operators import ingest, star
from quakelake.plans import jobs, refresh
from quakelake.plans.build import CatalogBuild


def test_digests_match_hashlib(spark, small_dir):
    lines = pq.read_table(os.path.join(small_dir, "catalog_lines.parquet")).to_pylist()
    by_file = {}
    for r in sorted(lines, key=lambda r: (r["file_name"], r["line_no"])):
        by_file.setdefault(r["file_name"], bytearray()).extend(r["line"] + b"\n")
    build = CatalogBuild(spark, small_dir)
    got = {r.archivo: r for r in build.manifest.collect()}
    assert set(got) == set(by_file)
    for name, data in by_file.items():
        row = got[name]
        assert row.hash_md5 == hashlib.md5(data).hexdigest()
        assert row.hash_sha256 == hashlib.sha256(data).hexdigest()
        assert row.tamano_bytes == len(data)
        assert row.registros_esperados == row.total_lineas_archivo - 5
        assert row.lineas_header_omitidas == 4
        assert row.ruta is not None and row.fuente is not None


def test_manifest_json_round_trip(spark, small_dir):
    written = jobs.file_fingerprint(spark, small_dir)
    assert written.count() == CatalogBuild(spark, small_dir).lines.select("file_name").distinct().count()
    assert written.select("fecha_ingesta").distinct().count() == 1


def test_redelivered_copy_is_found(spark):
    # Three made-up files; "copy.csv" repeats "orig.csv" byte for byte and lands later.
    body = [b"a", b"b\r", b"c,\xd1"]
    rows = [(n, i + 1, bytearray(x)) for n in ("orig.csv", "copy.csv") for i, x in enumerate(body)]
    rows.append(("other.csv", 1, bytearray(b"a")))
    lines = spark.createDataFrame(rows, schemas.CATALOG_LINES)
    files = spark.createDataFrame(
        [
            ("orig.csv", "/l/orig.csv", dt.datetime(2026, 1, 1), "Red", "doi"),
            ("copy.csv", "/l/copy.csv", dt.datetime(2026, 2, 1), "Red", "doi"),
            ("other.csv", "/l/other.csv", dt.datetime(2026, 3, 1), "Red", "doi"),
        ],
        schemas.CATALOG_FILES,
    )
    out = ingest.redelivered_files(ingest.file_manifest(lines, files, "ts"), files).collect()
    assert [(r.file_name, r.original_file) for r in out] == [("copy.csv", "orig.csv")]
    assert out[0].hash_sha256 == hashlib.sha256(b"a\nb\r\nc,\xd1\n").hexdigest()


def test_sf_redeliveries(spark, small_dir):
    got = jobs.redelivered_files(spark, small_dir).collect()
    manifest = {r.archivo: r.hash_sha256 for r in CatalogBuild(spark, small_dir).manifest.collect()}
    for r in got:
        assert manifest[r.file_name] == manifest[r.original_file] and r.file_name != r.original_file


def test_star_schema_is_sound_and_rebuilds_silver(spark, small_dir):
    silver = CatalogBuild(spark, small_dir).silver
    fact, locations, times = star.fact_events(silver), star.dim_location(silver), star.dim_time(silver)
    classes = star.dim_magnitude_class(spark)
    assert {r.regla: r.violaciones for r in star.star_integrity(fact, locations, times, classes).collect()} == {
        "pk_dim_ubicacion": 0, "pk_dim_tiempo": 0, "pk_dim_clasificacion": 0, "pk_fact_sismos": 0,
        "fk_ubicacion": 0, "fk_tiempo": 0, "fk_clasificacion": 0,
    }
    back = star.star_silver_roundtrip(fact, locations, times, classes)
    cols = back.columns
    assert back.count() == silver.count()
    assert back.exceptAll(silver.select(*cols)).count() == 0
    assert silver.select(*cols).exceptAll(back).count() == 0
    assert locations.count() == silver.select("referencia").distinct().count()
    assert times.count() == silver.select("fecha_local", "hora_del_dia").distinct().count()
    assert [(f.name, f.dataType) for f in times.schema] == [(f.name, f.dataType) for f in schemas.struct(schemas.DIM_TIME)]


def test_star_keys_are_stable_across_builds(spark, small_dir):
    a = jobs.fact_events(spark, small_dir).select("id_sismo", "id_ubicacion", "id_tiempo")
    b = star.fact_events(CatalogBuild(spark, small_dir).silver).select("id_sismo", "id_ubicacion", "id_tiempo")
    assert a.exceptAll(b).count() == 0
    assert a.where(F.col("id_sismo").isNull()).count() == 0


def test_star_load_writes_four_tables(spark, small_dir, scratch):
    counts = {r.tabla: r.filas for r in refresh.star_schema_load(spark, small_dir, os.path.join(scratch, "star-lake")).collect()}
    silver = CatalogBuild(spark, small_dir).silver
    assert counts == {
        "dim_ubicacion": silver.select("referencia").distinct().count(),
        "dim_tiempo": silver.select("fecha_local", "hora_del_dia").distinct().count(),
        "dim_clasificacion_magnitud": 7,
        "fact_sismos": silver.count(),
    }
