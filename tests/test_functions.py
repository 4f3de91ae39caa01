"""Column expressions on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quakelake.functions import (
    decade_of,
    distance_km,
    hour_of_day,
    magnitude_class,
    magnitude_class_id,
    season_of,
    state_from_reference,
    strict_date,
    to_number,
    weekday_name,
)
from quakelake.functions.geo import region_of, unmapped_suffix, zone_of
from quakelake.operators.explore import magnitude_bin_of


def _one_column(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_numbers_are_plain_decimals_only(spark):
    values = ["4.5", "-0.4", "+16.50", ".5", "1e2", "inf", "-Infinity", "4.5d", "NaN", "nan", "no calculable", "", None, "1,5"]
    got = _one_column(spark, values, "string", to_number)
    assert got[:7] == [4.5, -0.4, 16.5, 0.5, 100.0, float("inf"), float("-inf")]
    assert got[7:] == [None] * 7


def test_dates_are_year_month_day_and_real(spark):
    values = ["2017-09-19", "2017-9-7", "2017-02-30", "19/09/2017", "sin fecha", "2017", " 2017-09-19", None]
    got = _one_column(spark, values, "string", strict_date)
    assert got == [dt.date(2017, 9, 19), dt.date(2017, 9, 7), None, None, None, None, None, None]


def test_hour_of_day(spark):
    values = ["13:05:09", "7:5:3", "00:00:00", "23:59:59", "25:61:00", "24:00:00", "13:05:09.5", "12:60:00", "1:2", None]
    got = _one_column(spark, values, "string", hour_of_day)
    assert got == [13, 7, 0, 23, -1, -1, -1, -1, -1, -1]


def test_state_region_and_zone_from_reference(spark):
    nbsp = " "
    values = [
        "12 km al SUR de LOCALIDAD, GRO",
        "12 km al SUR de LOCALIDAD,GRO  ",
        f"12 km al SUR de LOCALIDAD,{nbsp}OAX",
        "CERCA DE X, JAL, COL",
        "X, DF",
        "X, CDMX",
        "X, gro",
        "X, GRO.",
        "X, CHIAP",
        "X, XX",
        "SIN COMA GRO",
        None,
    ]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    s = state_from_reference(F.col("v"))
    rows = df.select(s.alias("s"), region_of(s).alias("r"), zone_of(region_of(s)).alias("z")).collect()
    states = [r.s for r in rows]
    assert states[:6] == ["GUERRERO", "GUERRERO", "OAXACA", "COLIMA", "CIUDAD DE MEXICO", "CIUDAD DE MEXICO"]
    assert states[6:] == ["DESCONOCIDO"] * 6
    assert (rows[0].r, rows[0].z) == ("Costa", "Pacifico Sur")
    assert (rows[8].r, rows[8].z) == ("Desconocida", "Desconocida")


def test_unmapped_suffix(spark):
    values = ["X, oax", "X, GRO. ", "A, B, XX ", "no comma", None]
    assert _one_column(spark, values, "string", unmapped_suffix) == ["oax", "GRO.", "XX", None, None]


def test_distance_to_the_capital(spark):
    points = [(19.4326, -99.1332), (20.4326, -99.1332), (16.8531, -99.8237), (32.5149, -117.0382)]
    df = spark.createDataFrame(points, "lat double, lon double")
    got = [r[0] for r in df.select(distance_km(F.col("lat"), F.col("lon"))).collect()]
    assert got == [0.0, 111.19, 295.96, 2300.15]


def test_magnitude_classes(spark):
    values = [0.0, 2.0, 4.0, 5.0, 6.0, 7.0, 8.0, 9.99, -0.5, 10.0, None]
    names = _one_column(spark, values, "double", magnitude_class)
    ids = _one_column(spark, values, "double", magnitude_class_id)
    assert names == ["Micro", "Menor", "Ligero", "Moderado", "Fuerte", "Mayor", "Gran sismo", "Gran sismo"] + ["Sin magnitud"] * 3
    assert ids == [1, 2, 3, 4, 5, 6, 7, 7, None, None, None]


def test_right_closed_magnitude_bins(spark):
    values = [5.0, 5.5, 5.6, 8.5, 8.6, 4.9]
    assert _one_column(spark, values, "double", magnitude_bin_of) == [1, 1, 2, 7, None, None]


@pytest.mark.parametrize(
    "day,weekday,season,decade",
    [("1999-12-31", "Friday", "Invierno", 1990), ("2017-09-19", "Tuesday", "Otono", 2010), ("2000-03-01", "Wednesday", "Primavera", 2000)],
)
def test_calendar(spark, day, weekday, season, decade):
    df = spark.createDataFrame([(day,)], "d string").select(F.col("d").cast("date").alias("d"))
    row = df.select(
        weekday_name(F.col("d")), season_of(F.month("d")), decade_of(F.year("d"))
    ).first()
    assert tuple(row) == (weekday, season, decade)
