"""The filter audit against a plain count that applies every order of the filters to every document."""

from __future__ import annotations

import random
import re
from itertools import permutations

import pytest

from quakelake.llm import filter_audit

SCHEMA = "doc_id long, text string, lang string, hash string, bits int"


def _texts() -> list:
    draw = random.Random(2)
    long = lambda n, words: " ".join(f"w{draw.randrange(words)}" for _ in range(n))
    made = [long(250, 4000), long(250, 40), long(30, 400), long(220, 4000) + " #", "ALL CAPS " * 9, "ÉÉÉ é", "", None, " \n\t", "a\x0bb\x1cc d " * 60, long(230, 4000).upper(), long(199, 4000), long(200, 4000)]
    return made + [draw.choice(made) for _ in range(60)] + [made[0]] * 60


def _plain(rows: list, good: set, toxic: set) -> dict:
    seen, fails = {}, []
    for i, text, lang, *_ in sorted(rows, key=lambda r: r[0]):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        f = "A" * (len(words) < 200) + "B" * (100 * len(set(words)) < 50 * len(words)) + "C" * (100 * len(re.findall("[A-Z]", text)) > 3 * len(text))
        f += "D" * bool(re.search(r"[#$%&*|]", text)) + "E" * (seen.setdefault(text, i) < i)
        fails.append((i, lang or "", set(f)))
    out, shapley = {}, {}
    for part in {p for _, p, _ in fails}:
        for order in permutations("ABCDE"):
            left = [(i, f) for i, p, f in fails if p == part]
            for step, letter in enumerate(order, 1):
                gone = [i for i, f in left if letter in f]
                failing = [f for _, p, f in fails if p == part and letter in f]
                left = [(i, f) for i, f in left if letter not in f]
                shapley[part, letter] = shapley.get((part, letter), 0) + len(gone)
                out[part, "".join(order), step] = [len(left), len(gone), len(failing) - len(gone), sum(f == {letter} for f in failing), len(good & set(gone)), len(toxic & set(gone))]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


@pytest.mark.parametrize("common", [filter_audit.COMMON, 5])
def test_equals_applying_every_order(spark, monkeypatch, common):
    monkeypatch.setattr(filter_audit, "COMMON", common)
    rows = [(i, t, ["en", "de", None][i % 3], "clash", 7) for i, t in enumerate(_texts())]
    labels = [(i, int(i % 4 == 0), int(i % 7 == 0)) for i in range(0, len(rows), 2)] + [(3, None, 1), (3, 1, None), (None, 1, 1), (9999, 1, 1)]
    good, toxic = ({r[0] for r in labels if r[k] == 1} for k in (1, 2))
    found = filter_audit.audit(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == _plain(rows, good, toxic) and len(found) == 3 * 600


def test_repeated_ids_and_empty_tables(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = [(1, "same", "en", None, None), (1, "same", "en", None, None), (None, "same", "en", None, None), (2, "same", "en", None, None)]
    found = filter_audit.audit(spark.createDataFrame(rows, SCHEMA), labels).where("filter_order = 'EABCD' and step = 1").collect()
    assert [(r["kept"], r["removed"]) for r in found] == [(3, 1)]
    assert filter_audit.audit(spark.createDataFrame([], SCHEMA), labels).count() == 0
