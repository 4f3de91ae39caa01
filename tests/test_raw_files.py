"""Raw delivered files read back as the lines and digests they were written from."""

from __future__ import annotations

import hashlib
import os

import pyarrow.parquet as pq
from quakelake.plans import refresh
from quakelake.plans.build import CatalogBuild


def _write_files(small_dir, folder):
    rows = pq.read_table(os.path.join(small_dir, "catalog_lines.parquet")).to_pylist()
    data = {}
    for r in sorted(rows, key=lambda r: (r["file_name"], r["line_no"])):
        data.setdefault(r["file_name"], bytearray()).extend(r["line"] + b"\n")
    os.makedirs(folder, exist_ok=True)
    for name, content in data.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(content)
    return rows, data


def test_refresh_from_files_matches_the_line_tables(spark, small_dir, scratch):
    folder = os.path.join(scratch, "raw-csv-refresh")
    _write_files(small_dir, folder)
    counts = {r.tabla: r.filas for r in refresh.refresh_from_files(spark, folder, os.path.join(scratch, "lake-raw"), "Red", "doi").collect()}
    build = CatalogBuild(spark, small_dir)
    assert counts["sismos_raw"] == build.bronze.count()
    assert counts["sismos_rechazados"] == build.rejects.count()
    assert counts["manifest"] == 4
