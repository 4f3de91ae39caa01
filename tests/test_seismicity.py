"""Aftershocks against a search over all pairs, and magnitude statistics worked out by hand, on made-up events."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from quakelake.operators import aftershocks, heat, joins, seismicity, windows
from quakelake.operators.enrich import enrich


def _silver(spark, rows):
    """Enriched events from (date, time, latitude, longitude, magnitude)."""
    typed = spark.createDataFrame(rows, "fecha_local date, hora_local string, latitud double, longitud double, magnitud double")
    rest = {c: F.lit(None).cast("string") for c in ("fecha_utc", "hora_utc", "referencia", "estatus")} | {"profundidad_km": F.lit(5.0)}
    return enrich(typed.withColumns(rest))


def _km(a, b):
    p, q = math.radians(a[2]), math.radians(b[2])
    h = math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(a[3] - b[3]) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(h))


def _plain(rows):
    time = {r: dt.datetime.combine(r[0], dt.time(*map(int, r[1].split(":")))) for r in rows if r[4] is not None and 0 <= r[4] < 10 and r[1] and r[1] != "sin hora"}
    found = {}
    for b in rows:
        main = []
        for a in time if b in time else []:
            days = 10 ** (0.032 * a[4] + 2.7389) if a[4] >= 6.5 else 10 ** (0.5409 * a[4] - 0.547)
            if a[4] > b[4] and 0 <= (time[b] - time[a]).total_seconds() <= days * 86400 and _km(a, b) <= 10 ** (0.1238 * a[4] + 0.983):
                main.append((-a[4], time[a], a[2], a[3], a[1], a))
        kind = "replica" if main else "principal" if b in time else "sin clasificar"
        found[b[:4]] = (kind, *((min(main)[5][i] for i in range(5)) if main else [None] * 5))
    return found


def _mixed_events():
    """A dense swarm beside scattered events, with equal magnitudes, equal instants and odd values."""
    draw = random.Random(6)
    rows = set()
    for _ in range(700):
        swarm = draw.random() < 0.6
        day = dt.date(2001, 5, 1) + dt.timedelta(days=draw.randrange(3 if swarm else 1500))
        time = draw.choice(["10:00:00", "9:59:59", "09:59:59", f"{draw.randrange(24)}:{draw.randrange(60)}:0"])
        place = (round(16 + draw.random() * 0.3, 2), round(-98 + draw.random() * 0.3, 2)) if swarm else (draw.choice([14.0, 33.0, 24.5]) + 0.0, round(-119 + draw.random() * 33, 2))
        rows.add((day, time, *place, draw.choice([0.0, 2.1, 2.2, 3.0, 3.5, 4.9, 6.4, 6.5, 7.9, 9.9, -0.4, 10.3, None])))
    rows |= {(dt.date(2001, 5, 2), "sin hora", 16.1, -98.1, 3.0), (dt.date(2001, 5, 2), None, 16.1, -98.1, 3.0)}
    return list({r[:4]: r for r in rows}.values())


def test_main_events_equal_a_search_over_all_pairs(spark):
    rows = _mixed_events()
    found = {tuple(r)[:4]: tuple(r)[5:] for r in aftershocks.decluster(_silver(spark, rows)).collect()}
    expected = _plain(rows)
    assert found == expected and {v[0] for v in expected.values()} == {"replica", "principal", "sin clasificar"}


def test_crowded_cells_are_cut_and_searched_in_steps(spark, monkeypatch):
    monkeypatch.setattr(aftershocks, "EVENTS_TOGETHER", 20)
    monkeypatch.setattr(windows, "PAIRS", 50)
    steady = [(dt.date(2005, 1, 1) + dt.timedelta(days=i // 4), f"{i % 4}:0:0", 20.5, -100.5, 1.0 + i % 3) for i in range(400)]
    rows = _mixed_events() + steady
    silver = _silver(spark, rows)
    cells = aftershocks.in_cells(aftershocks.known_events(silver).where("known and latitud = 20.5").drop("known")).where("own").groupBy("cell").count()
    assert cells.agg(F.sum("count"), F.max("count") < 60).first() == (400, True)
    assert {tuple(r)[:4]: tuple(r)[5:] for r in aftershocks.decluster(silver).collect()} == _plain(rows)


def test_weak_events_are_sent_to_few_cells(spark):
    draw = random.Random(3)
    day = lambda: dt.date(1990, 1, 1) + dt.timedelta(days=draw.randrange(9000))
    rows = [(day(), "6:0:0", draw.uniform(14, 33), draw.uniform(-119, -86), 7.5 if i < 3 else draw.uniform(1, 3)) for i in range(600)]
    sent = aftershocks.in_cells(aftershocks.known_events(_silver(spark, rows)).drop("known"))
    assert sent.count() < 3 * len(rows) and sent.where("own").count() == len(rows)


def test_crowded_keys_are_dealt_over_shares(spark):
    many = spark.range(5000).select(F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("k"), "id")
    few = spark.range(5000).select(F.col("id").alias("k"), (-F.col("id")).alias("other"))
    dealt, copied = joins.deal_crowded(many, few, ["k"], parts=10)
    joined = dealt.join(copied, ["k", "share"])
    assert joined.count() == 5000 == joined.select("id").distinct().count()
    assert dealt.groupBy("k", "share").count().agg(F.max("count")).first()[0] < 700


def test_magnitude_fit_by_hand(spark):
    day = dt.date(1995, 1, 1)
    event = lambda i, m: (day, f"1:{i // 60}:{i % 60}", 20.0, -100.0, m)
    mixed = [3.0, 3.0, 3.5, 3.5, 4.0, 2.0, None, 12.0]
    rows = [event(i, m) for i, m in enumerate(mixed)] + [(dt.date(1985, 1, 1), "1:0:0", 20.0, -100.0, 4.2)]
    old, new = seismicity.frequency_magnitude_fit(_silver(spark, rows)).orderBy("decada").collect()
    assert tuple(old)[1:6] == (1980, 1, 4.2, 1, 4.2) and old["valor_b"] == pytest.approx(math.log10(math.e) / 0.05)
    # 3.0 and 3.5 are equally frequent, so the greater one counts.
    assert tuple(new)[1:5] == (1990, 6, 3.5, 3) and new["magnitud_media"] == pytest.approx(11 / 3)
    b = math.log10(math.e) / (11 / 3 - 3.45)
    assert (new["valor_b"], new["valor_a"]) == pytest.approx((b, math.log10(3) + b * 3.5))


def test_heat_adds_up_to_the_magnitudes(spark):
    points = spark.createDataFrame([(16.0, -98.0, 5.0), (16.0, -98.0, 5.5), (32.9, -118.9, 7.0)], "latitud double, longitud double, magnitud double")
    surface = heat.heat_surface(points).collect()
    assert sum(r["intensidad"] for r in surface) == pytest.approx(17.5)
    assert heat.heat_surface(points.limit(0)).count() == 0


def test_sequences_follow_chains_to_their_main_event(spark, tmp_path):
    """Chains of up to nine steps, beside a main event with direct aftershocks only and an event without any."""
    day = dt.date(2001, 5, 1)
    event = lambda i, magnitude: (day + dt.timedelta(days=i), "06:00:00", 16.0 + i / 100, -98.0, magnitude)
    chain = [event(i, 8.0 - i / 2) for i in range(10)]
    star = [event(100 + i, 5.0 if i == 0 else 3.0) for i in range(4)]
    rows = [(*chain[0], "principal", *[None] * 5), (*star[0], "principal", *[None] * 5), (*event(300, 4.0), "principal", *[None] * 5)]
    rows += [(*b, "replica", *a) for a, b in zip(chain, chain[1:])] + [(*b, "replica", *star[0]) for b in star[1:]]
    fields = "fecha{} date, hora{} string, latitud double, longitud double, magnitud double"
    ddl = fields.format("_local", "_local") + ", tipo string, " + fields.format("", "").replace("fecha", "principal_fecha").replace("hora", "principal_hora").replace(" latitud", " principal_latitud").replace(" longitud", " principal_longitud").replace(" magnitud", " principal_magnitud")
    passes = []

    def keep(table):
        passes.append(f"{tmp_path}/{len(passes)}")
        table.write.parquet(passes[-1])
        return spark.read.parquet(passes[-1])

    found = {tuple(r)[:5]: tuple(r)[5:] for r in aftershocks.sequences(spark.createDataFrame(rows, ddl), keep).collect()}
    assert found == {
        chain[0]: (9, 1, 7.5, 9.0, pytest.approx(_km(chain[0], chain[9]))),
        star[0]: (3, 3, 3.0, 3.0, pytest.approx(_km(star[0], star[3]))),
    }
    assert len(passes) < 8
