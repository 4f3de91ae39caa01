"""Broken deliveries are set aside whole, and the catalog is built from the others."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from quakelake.operators import file_form

HEADER = "Fecha,Hora,Magnitud,Latitud,Longitud,Profundidad,Referencia de localizacion,Fecha UTC,Hora UTC,Estatus"
# Made-up records; the reference holds commas and quotes.
EVENT = '2020-01-0{},10:00:00,5.1,16.50,-98.20,10.0,"5 km al ""SUR"", de X, OAX",2020-01-0{},16:00:00,revisado'


def _event(day):
    return EVENT.format(day, day)


# Files in the order of their landing: all lines from the fifth on.
FILES = {
    "a-headerless.csv": None,
    "b-repeated.csv": [HEADER + ",Hora", _event(1)],
    "c-lower-case.csv": [HEADER.replace("Fecha,", "fecha,"), _event(1)],
    "d-long.csv": [HEADER, _event(1), _event(2) + ",", _event(3) + ",x,y"],
    "e-sound.csv": [HEADER + ", Extra ", _event(1), "", "2020-01-05,short", _event(2) + ",more", "Nota al final"],
    "f-copy.csv": [" , ".join(HEADER.split(",")), _event(2) + "\r", _event(4)],
    "g-only-header.csv": [HEADER],
}


def _tables(folder):
    rows = []
    for name, body in FILES.items():
        lines = ["title, with ñ", "", "", "notes"] + (body or [])
        rows += [(name, i, line.encode("latin-1")) for i, line in enumerate(lines, 1)]
    start = dt.datetime(2026, 1, 5)
    log = [(n, f"/in/{n}", start + dt.timedelta(days=i), "red", "doi") for i, n in enumerate([*FILES, "h-no-lines.csv"])]
    for table, columns, values in [("catalog_lines", ["file_name", "line_no", "line"], rows), ("catalog_files", ["file_name", "ruta", "landed_at", "fuente", "doi"], log)]:
        pq.write_table(pa.table(dict(zip(columns, map(list, zip(*values))))), folder / f"{table}.parquet")


def test_fields_are_counted_as_they_are_parsed(spark):
    texts = ["", "a", ",", 'a,"b,c",d', '"a""b,",c', 'a"b,c"', '"a"b,c', '"' + "x," * 100_000 + '",y', '"' + '"",' * 50_000 + '"']
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    counted = rows.select(file_form.count_fields(F.col("text"))).collect()
    assert [r[0] for r in counted] == [1, 1, 2, 3, 2, 2, 2, 2, 1]
