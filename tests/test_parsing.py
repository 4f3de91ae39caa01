"""Bronze parsing and Silver cleaning of hand-built catalog files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quakelake import schemas
from quakelake.operators import ingest
from quakelake.plans.build import CleanedLayers

# The files below are made up for the test: invented events, places and notes.
PREAMBLE = ["Catálogo de prueba", "Fecha de consulta: 2026-01-01", "", "Notas, con coma"]
HEADER_A = "Fecha,Hora,Magnitud,Latitud,Longitud,Profundidad,Referencia de localizacion,Fecha UTC,Hora UTC,Estatus"
HEADER_B = " Estatus , Hora, Fecha,Magnitud,Latitud,Longitud,Profundidad,Referencia de localizacion,Fecha UTC,Hora UTC"


def _lines(spark, files):
    rows = []
    for name, lines, crlf in files:
        for no, text in enumerate(lines, start=1):
            raw = text.encode("latin-1") + (b"\r" if crlf else b"")
            rows.append((name, no, bytearray(raw)))
    return spark.createDataFrame(rows, schemas.CATALOG_LINES)


def _files(spark, names):
    return spark.createDataFrame(
        [(n, f"/landing/{n}", dt.datetime(2026, 1, i + 1), "Red", "doi") for i, n in enumerate(names)], schemas.CATALOG_FILES
    )


def test_fields_bind_by_header_name_with_quotes_and_latin1(spark):
    a = PREAMBLE + [
        HEADER_A,
        '2017-09-19,13:14:40,7.1,18.40,-98.72,57.0,"12 km al SUR de SAÑA, ""EL"" PUEBLO, PUE",2017-09-19,18:14:40,revisado',
        "",
        "2017-09-19,13:14:40,NA,18.40,-98.72,N/A,,2017-09-19,18:14:40,",
        "Nota: preliminar",
    ]
    b = PREAMBLE + [
        HEADER_B,
        "verificado,01:02:03,1985-09-19,8.1,18.18,-102.57,15.0,X, MICH,1985-09-19",
    ]
    bronze = ingest.bronze_records(_lines(spark, [("a.csv", a, False), ("b.csv", b, True)]), "2026-01-01T00:00:00")
    rows = {(r._src_file, r._src_line): r.asDict() for r in bronze.collect()}
    assert set(rows) == {("a.csv", 6), ("a.csv", 8), ("a.csv", 9), ("b.csv", 6)}
    first = rows[("a.csv", 6)]
    assert first["Referencia_de_localizacion"] == '12 km al SUR de SAÑA, "EL" PUEBLO, PUE'
    assert first["anio_evento"] == 2017 and first["capa"] == "bronze"
    missing = rows[("a.csv", 8)]
    assert missing["Magnitud"] is None and missing["Profundidad"] is None and missing["Estatus"] is None
    note = rows[("a.csv", 9)]
    assert note["Fecha"] == "Nota: preliminar" and note["Hora"] is None and note["anio_evento"] == -1
    other = rows[("b.csv", 6)]
    assert (other["Fecha"], other["Hora"], other["Estatus"], other["Magnitud"]) == ("1985-09-19", "01:02:03", "verificado", "8.1")
    # Fields beyond the header stay unbound; the trailing reference part is the UTC date column.
    assert other["Referencia_de_localizacion"] == "X"


def test_cleaning_rejects_dedups_first_and_drops_undated(spark):
    rows = PREAMBLE + [
        HEADER_A,
        "2008-10-31,22:21:39,4.6,16.5,-99.5,10.0,X, GRO,,,revisado",        # kept
        "2008-10-31,22:21:39,3.2,16.50,-99.50,12.0,X, GRO,,,revisado",      # same key: duplicate
        "2008-11-01,01:00:00,5.0,16.5,-99.5,800.0,X, GRO,,,revisado",       # too deep: rejected
        "2008-11-01,01:00:00,5.5,16.5,-99.5,10.0,X, GRO,,,revisado",        # kept (reject never shadows)
        "2017-02-30,10:00:00,3.0,14.0,-86.0,0.0,X, OAX,,,revisado",          # edges kept, then undated
        "2017-02-30,10:00:00,3.1,14.0,-86.0,700.0,X, OAX,,,revisado",        # duplicate of the undated key
        "2010-01-01,10:00:00,3.0,13.99,-99.0,10.0,X, OAX,,,revisado",        # rejected latitude
        "2010-01-01,10:00:00,3.0,,-99.0,10.0,X, OAX,,,revisado",             # rejected: missing
    ]
    lines = _lines(spark, [("f.csv", rows, False)])
    cleaned = CleanedLayers.from_bronze(ingest.bronze_records(lines, "ts"), _files(spark, ["f.csv"]))
    silver = sorted((r.fecha_local, r.magnitud) for r in cleaned.silver.collect())
    assert silver == [(dt.date(2008, 10, 31), 4.6), (dt.date(2008, 11, 1), 5.5)]
    assert sorted(r._src_line for r in cleaned.rejects.collect()) == [8, 12, 13]
    dups = sorted((r._src_line, r.kept_line, r.misma_magnitud) for r in cleaned.duplicates.collect())
    assert dups == [(7, 6, False), (11, 10, False)]


def test_first_wins_follows_delivery_order_not_name(spark):
    row = "2001-01-01,00:00:01,{m},20.0,-100.0,5.0,X, MEX,,,revisado"
    early = PREAMBLE + [HEADER_A, row.format(m="4.0")]
    late = PREAMBLE + [HEADER_A, row.format(m="4.4")]
    lines = _lines(spark, [("z_first.csv", early, False), ("a_later.csv", late, False)])
    files = _files(spark, ["z_first.csv", "a_later.csv"])
    cleaned = CleanedLayers.from_bronze(ingest.bronze_records(lines, "ts"), files)
    assert [r.magnitud for r in cleaned.silver.collect()] == [4.0]


def test_enriched_silver_has_declared_schema(spark):
    lines = _lines(spark, [("f.csv", PREAMBLE + [HEADER_A, "1999-12-31,23:00:00,,19.0,-99.0,1.0,,2000-01-01,05:00:00,revisado"], False)])
    silver = CleanedLayers.from_bronze(ingest.bronze_records(lines, "ts"), _files(spark, ["f.csv"])).silver
    declared = schemas.struct(schemas.SILVER)
    assert [(f.name, f.dataType) for f in silver.schema] == [(f.name, f.dataType) for f in declared]
    row = silver.first()
    assert (row.anio, row.decada, row.dia_semana, row.estacion, row.hora_del_dia) == (1999, 1990, "Friday", "Invierno", 23)
    assert (row.magnitud_disponible, row.clasificacion_magnitud, row.estado) == (False, "Sin magnitud", "DESCONOCIDO")
    assert silver.where(F.col("fecha_utc") == F.lit("2000-01-01").cast("date")).count() == 1
