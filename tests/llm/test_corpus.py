"""Corpus operators against plain-Python versions, on small invented texts."""

from __future__ import annotations

import os
import random
import re
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from quakelake.llm import decontaminate, host_reputation, language_id, ngram_join, passages, personal_data, quality_rules, source_mix, token_counts, token_files

SCHEMA = "doc_id long, text string, lang string, source string, first string, window long"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _prose(seed: int, n: int, words: int = 4000) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(words)}é" for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict:
    passage = _prose(100, 70)
    found = {i: _prose(i, 120) for i in range(12)}
    found |= {20: found[3], 21: found[3] + " tail", 22: found[4].replace(" ", "  ", 5), 23: f"{_prose(23, 30)} {passage} {_prose(24, 30)}"}
    found |= {24: f"{_prose(25, 9)}\n{passage}", 25: None, 26: "", 27: " \t\n", 28: "one", 29: "a " * 300, 30: "a " * 200, 31: _prose(31, 50), 32: _prose(31, 50)}
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", f"s{i % 3}" if i % 5 else None, "extra", 1) for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[0], (None, "no id here", None, None, None, None)], SCHEMA)


def _by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def test_repeated_passages(docs, texts):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    starts = {}
    for i in sorted(words):
        for a in range(len(words[i]) - 49):
            starts.setdefault(tuple(words[i][a : a + 50]), i)
    rows = _by_id(passages.remove_repeats(docs))
    assert len(rows) == len(texts) + 1
    for i, found in words.items():
        gone = {k for a in range(len(found) - 49) if starts[tuple(found[a : a + 50])] < i for k in range(a, a + 50)}
        assert (rows[i]["n_words"], rows[i]["n_removed"]) == (len(found), len(gone))
        assert rows[i]["kept_text"] == " ".join(w for k, w in enumerate(found) if k not in gone)


@pytest.mark.parametrize("block", [decontaminate.BLOCK_CHARS, 300])
def test_benchmark_words(spark, docs, texts, block, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", block)
    items = {1: " ".join(texts[2].split()[5:30]).upper().replace("É", "é"), 2: "one", 3: None, 4: _prose(500, 40), 10: " ".join(texts[2].split()[28:45])}
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = lambda t: re.findall(pattern, (t or "").translate(lower))
    rows = _by_id(decontaminate.mark_benchmark(docs, spark.createDataFrame(list(items.items()), "item_id long, text string")))
    for i, text in texts.items():
        words, hit, found = split(text), set(), set()
        for item, passage in items.items():
            w = split(passage)
            n = min(10, len(w))
            windows = {tuple(w[a : a + n]) for a in range(len(w) - n + 1)} if n else set()
            for a in range(len(words) - n + 1):
                if tuple(words[a : a + n]) in windows:
                    hit |= set(range(a, a + n))
                    found.add(str(item))
        marks = rows[i]["benchmark_marks"]
        assert marks["n_words"] == len(words) and marks["items"] == sorted(found)
        assert {k for s, e in zip(marks["starts"], marks["ends"]) for k in range(s, e)} == hit


def test_near_duplicates(docs, texts):
    rows = _by_id(ngram_join.near_duplicates(docs))
    expected = {i: i for i in [*texts, None]} | {20: 3, 21: 3, 22: 4, 30: 29, 32: 31}
    assert {i: r["class_id"] for i, r in rows.items()} == expected
    assert rows[3]["n_links"] == 2 and rows[5]["n_links"] == 0
    left = [r["doc_id"] for r in ngram_join.keep_one_of_each(docs).collect()]
    assert sorted(i for i in left if i is not None) == sorted([0, *(i for i in texts if expected[i] == i)])


def test_links_reach_over_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 20)] + [(50, 60)], "a long, b long")
    assert {r["node"]: r["root"] for r in ngram_join.connect(links).collect()} == {i: 1 for i in range(1, 21)} | {50: 50, 60: 50}


def test_source_mix(spark, docs, texts):
    rows = source_mix.mix_report(docs).collect()
    sizes, taken, targets = {}, {}, {}
    for r in rows:
        assert r["taken"] <= 2 * r["size"]
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("five words are in here").alias("text"), F.when(F.col("id") % 3 > 0, F.concat(F.lit("s"), F.col("id") % 3)).alias("source"))
    for r in source_mix.mix_report(many).join(many.select("doc_id", "source"), "doc_id").collect():
        key = r["source"]
        sizes[key], taken[key], targets[key] = r["source_size"], taken.get(key, 0) + r["taken"], r["target"]
    # Weights 3, 1 and 2 for s1, s2 and the missing source share 22,500 words; s1 stops at 10,000.
    assert targets == pytest.approx({"s1": 10000, "s2": 12500 / 3, None: 25000 / 3})
    assert all(abs(taken[k] - targets[k]) <= 5 for k in targets)
    mixed = source_mix.mix_sources(many)
    assert mixed.columns == many.columns and mixed.count() * 5 == sum(taken.values())


def test_mix_meets_targets_with_uneven_documents(spark):
    """Sizes from one word to 3,000: the last documents are chosen so that they fill what is left."""
    rows = [(i, "w " * (1 + (i * i * 7919) % 97 * (30 if i % 40 == 0 else 1)), f"s{i % 5}") for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    source, taken, targets = {i: s for i, _, s in rows}, {}, {}
    for r in source_mix.mix_report(docs).collect():
        assert r["size"] == len(rows[r["doc_id"]][1].split()) and r["taken"] in (0, r["size"], 2 * r["size"])
        s = source[r["doc_id"]]
        taken[s], targets[s] = taken.get(s, 0) + r["taken"], r["target"]
    assert sum(targets.values()) == pytest.approx(1.5 * sum(len(t.split()) for _, t, _ in rows))
    assert all(abs(taken[s] - targets[s]) <= 0.002 * targets[s] for s in targets), (taken, targets)


def test_shard_quotas():
    quotas = source_mix.shard_quotas([500, 20, 0, 77], 7, 1)
    assert quotas.sum(axis=0).tolist() == [500, 20, 0, 77] and max(quotas.sum(axis=1)) - min(quotas.sum(axis=1)) <= 1


def test_token_files(spark, docs, texts, scratch):
    path = os.path.join(scratch, "token-files")
    token_files.write_token_files(docs, path, TOKENIZER)
    tokenizer, start = Tokenizer.from_file(TOKENIZER), 0
    rows = sorted(token_files.token_digest(spark, path).collect(), key=lambda r: r["start"])
    for row, (_, text) in zip(rows, sorted([(-1, "no id here"), (0, texts[0]), *texts.items()], key=lambda x: x[0]), strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert row["ids_crc32"] == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))
        start += len(ids)


def test_words_encoded_once_give_the_ids_of_whole_texts(monkeypatch):
    monkeypatch.setattr(token_files, "KNOWN_WORDS", 300)
    tokenizer, draw = Tokenizer.from_file(TOKENIZER), random.Random(8)
    pieces = ["<|startoftext|>", "<|endoftext|>", "it's", "'S", "\u0301", "e\u0301", "\u00a0", "\x85", "\x1c", "\u2003", " ", "\n", "\t", "\0", "ΟΔΟΣ", "İ", "7", "!?", "Word", "x" * 300, "<|STARTOFTEXT|>", "<|", "|>", "'", ",", "ll", "a", "B", "²", "\u200d", "-", "ß"]
    texts = ["".join(draw.choice(pieces) for _ in range(draw.randrange(60))) for _ in range(3000)] + [None, "", " "]
    encoder = token_files.WordEncoder(tokenizer.to_str(), 1)
    for i in range(0, len(texts), 100):
        ids, counts = encoder.encode(pa.array(texts[i : i + 100]))
        assert ids.tolist() == [x for t in texts[i : i + 100] for x in [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]]
        assert counts.sum() == len(ids)


def test_counts_follow_edits():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    count = lambda parts: [len(tokenizer.encode(p, add_special_tokens=False).ids) for p in parts]
    draw = random.Random(5)
    for text in ["", "word", " \n ", _prose(1, 900), "x" * 900 + "  \n\n  it's " * 90]:
        counted = token_counts.CountedText(text, count)
        for _ in range(40):
            a = draw.randrange(len(text) + 1)
            b = a + draw.choice([0, 0, 1, 5, 700])
            new = draw.choice(["", " ", "'s", "\n\n", " new words ", "é" * 5, _prose(3, 100)])
            text = text[:a] + new + text[b:]
            counted.replace(a, b, new)
            assert "".join(counted.pieces) == text and counted.n_tokens == count([text])[0]


def test_token_counts_encode_a_word_once():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        counter = token_counts.WordCounter(f.read())
    texts = [_prose(5, 300), "don't  stop\r\n\t now!\x1c ?  é\x85e ", " \n", "", "x" * 500, _prose(5, 300)]
    plain, encoded = counter.tokenizer, []

    class Recorded:
        def encode_batch_fast(self, words, **options):
            encoded.extend(words)
            return plain.encode_batch_fast(words, **options)

    counter.tokenizer = Recorded()
    assert [counter([text])[0] for text in texts] == [len(plain.encode(text, add_special_tokens=False).ids) for text in texts]
    assert len(encoded) == len(set(encoded)) < 320


def test_url_verdicts(spark):
    urls = ["http://A.Example.NET/en/1?x", "https://example.net/de/", "http://example.com/de/1", "http://x.org/fr/#a", "http://bad.test/a", "http://good.test/a", "http://net", "no url", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([("http://bad.test/", True)] * 60 + [("http://good.test/", False)] * 60, "url string, bad boolean")
    rows = {r["page_id"]: r for r in host_reputation.judge_urls(pages, outcomes).collect()}
    assert [rows[i]["rule"] for i in range(9)] == ["example.net/en/", "net/", "example.com/de/", "org/fr/", None, None, None, None, None]
    assert [rows[i]["verdict"] for i in range(6)] == ["allow", "block", "block", "allow", "block", "allow"]
    assert (rows[0]["host"], rows[0]["path"], rows[8]["host"], rows[7]["path"]) == ("a.example.net", "/en/1", "", "")


def test_text_statistics_and_trees():
    text = "a b c\nx # y\na b c\n \n \nlast é"
    assert quality_rules.text_statistics(text) == (11, 14, 1, 1, 6)
    assert quality_rules.text_statistics(None) == quality_rules.text_statistics(" \n") == (0, 0, 0, 0, 0)
    draw = quality_rules.np.random.default_rng(1)
    x = draw.random((3000, 5))
    y = ((x[:, 2] < 0.4) ^ (draw.random(3000) < 0.1)).astype(float)
    model = quality_rules.train(x[:2000], y[:2000])
    assert ((model.score(x[2000:]) > 0) == (x[2000:, 2] < 0.4)).mean() > 0.95
    more = x.copy()
    more[:, 2] += 0.3
    assert (model.score(more) <= model.score(x) + 1e-9).all()


def test_personal_data(spark):
    # Invented addresses, numbers and credentials.
    text = "é jo.e@mail.example.com, 10.0.0.255 10.0.0.256, card 4111 1111 1111 1111 +1 (555) 555-0100 password=9f8e7d6c5b4a3f2e end"
    docs = spark.createDataFrame([(i, text) for i in range(20)] + [(20, None), (21, ""), (22, _prose(2, 300))], "doc_id long, text string")
    rows = _by_id(personal_data.find_personal_data(docs))
    spans = [(k, text[int(a) : int(b)]) for k, a, b in (s.split(":") for s in rows[0]["spans"].split(","))]
    assert spans == [("email", "jo.e@mail.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 555-0100"), ("secret", "9f8e7d6c5b4a3f2e")]
    assert rows[20]["spans"] == rows[21]["spans"] == rows[22]["spans"] == ""


def test_quoted_credentials_alone(spark):
    # Invented credentials.
    draw = random.Random(11)
    values = [f"{draw.getrandbits(160):040x}" for _ in range(30)]
    forms = ['token = "{}"', "SECRET='{}'", '{{"api_key": "{}"}}']
    texts = [f"{_prose(i, 20)} {forms[i % 3].format(v)} {_prose(i, 9)}" for i, v in enumerate(values)]
    for some in (texts, texts[::3]):
        rows = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(some)), "doc_id long, text string")).collect()
        found = {r["doc_id"]: [some[r["doc_id"]][int(a) : int(b)] for k, a, b in (s.split(":") for s in r["spans"].split(",") if s) if k == "secret"] for r in rows}
        assert found == {i: [v] for i, v in enumerate(values if some is texts else values[::3])}


def test_classifier_reaches_its_optimum():
    draw = personal_data.np.random.default_rng(3)
    x, truth, weight = draw.random((8, 7)) * [1, 4, 1, 1, 1, 1, 1], draw.random(8), draw.integers(1, 1000, 8)
    w = personal_data.train(x, truth, weight)
    slope = (weight * (truth - 1 / (1 + personal_data.np.exp(-x @ w)))) @ x / weight.sum() - 1e-4 * w
    assert abs(slope).max() < 1e-4


def test_addresses_in_any_text():
    # Invented runs of the characters that addresses and numbers are made of.
    mail = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    number = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    draw = random.Random(8)
    for _ in range(5000):
        text = "".join(draw.choice("aB1.@_- é@.") for _ in range(draw.randrange(30)))
        assert personal_data.emails(text) == [m.span() for m in mail.finditer(text)]
        text = "".join(draw.choice("12.. ") for _ in range(30))
        assert [m.span() for m in personal_data.IP.finditer(text)] == [m.span() for m in number.finditer(text)]
    assert personal_data.base_spans("a." * 500_000 + "@" + "1" * 500_000) == []


def test_links_past_a_text_between(spark):
    """Texts of one family, each with other words replaced: every pair that is alike enough is in one class."""
    base, draw = _prose(900, 260).split(), random.Random(9)
    texts = []
    for _ in range(60):
        words = list(base)
        for at in draw.sample(range(len(words)), draw.choice([2, 4, 6, 9])):
            words[at] = f"other{draw.randrange(10**6)}"
        texts.append(" ".join(words))
    rows = _by_id(ngram_join.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    alike = [(a, b) for a in range(60) for b in range(a) if ngram_join.jaccard(texts[a], texts[b]) >= 0.8]
    assert len(alike) > 100 and all(rows[a]["class_id"] == rows[b]["class_id"] for a, b in alike)


def test_every_link_is_counted(spark, monkeypatch):
    """A family of near copies, some of them there twice, over several blocks."""
    monkeypatch.setattr(ngram_join, "BLOCK", 40)
    base, draw = _prose(901, 200).split(), random.Random(10)
    texts = []
    for i in range(120):
        words = list(base)
        for at in draw.sample(range(len(words)), draw.choice([1, 2, 5])):
            words[at] = f"other{i}"
        texts += [" ".join(words)] * (1 + (i % 10 == 0))
    rows = _by_id(ngram_join.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    sets = [ngram_join.shingles(t) for t in texts]
    links = ngram_join.alike(sets, sets, 0.8).sum(axis=1) - 1
    assert links.max() > 80 and [rows[i]["n_links"] for i in range(len(texts))] == links.tolist()


def test_pairs_among_many_that_are_nearly_alike(spark):
    """Texts on one template, just too different to be linked, except that each has one partner."""
    template = _prose(700, 219)
    texts = [f"{template} {_prose(10_000 + i // 2, 11)} {_prose(20_000 + i, 20)}" for i in range(3000)]
    assert ngram_join.jaccard(texts[0], texts[1]) > 0.8 > 0.79 > ngram_join.jaccard(texts[0], texts[2])
    rows = _by_id(ngram_join.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [i for i, r in rows.items() if r["class_id"] != i // 2 * 2] == []


def test_likeness_of_blocks(monkeypatch):
    monkeypatch.setattr(ngram_join, "AT_ONCE", 50)
    texts = [" ".join(_prose(i % 5, 40).split()[: 30 + i]) for i in range(10)] + ["one", "two words"]
    sets = [ngram_join.shingles(t) for t in texts]
    for left, right in ((sets, sets), (sets[:5], sets[5:]), (sets[:1], sets[-1:])):
        expected = [[len(set(x) & set(y)) / len(set(x) | set(y)) >= 0.8 for y in right] for x in left]
        assert ngram_join.alike(left, right, 0.8).tolist() == expected


def test_languages_on_held_out_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = language_id.language_report(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out and lang is not null").collect()
    assert rows and sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.95 * len(rows)


def test_texts_without_letters_have_no_language(spark, small_dir):
    model = language_id.fit(spark.read.parquet(f"{small_dir}/documents.parquet"))
    assert {model.predict(t) for t in ["² ½ 5", "Ⅷ", "", None, "_ 1"]} == {("und", 0.0)}


def test_training_texts_are_different_and_few(spark):
    texts = spark.range(4000).select(F.when(F.col("id") % 3 > 0, F.concat(F.lit("text "), "id")).otherwise("copied").alias("text"), F.lit("en").alias("lang"))
    found, labels = language_id.training_sample(texts, 2667, 100)
    assert len(set(found)) == len(found) == 100 == len(labels)
    assert len(language_id.training_sample(texts, 2667, 5000)[0]) == 2667
    seen = language_id.document_frequencies(texts)
    assert seen.max() == 4000 and (seen == 1334).any()


def test_odd_and_empty_tables(spark, docs, scratch):
    labels = spark.createDataFrame([(0, 1), (29, 0), (None, 1), (3, None)], "doc_id long, quality int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for table in (docs, docs.limit(0)):
        n = table.count()
        for result in (
            language_id.language_report(table),
            source_mix.mix_report(table),
            ngram_join.near_duplicates(table),
            decontaminate.contamination_report(table, benchmark),
            quality_rules.judge_quality(table, labels),
            personal_data.find_personal_data(table),
            passages.removal_report(table),
            token_counts.recount(table.withColumn("edits", F.expr("cast(null as array<struct<start:int,end:int,new:string>>)")), TOKENIZER),
        ):
            assert result.count() == n
        for kept in (source_mix.mix_sources(table), ngram_join.keep_one_of_each(table), language_id.keep_identified(table), decontaminate.drop_contaminated(table, benchmark)):
            assert kept.columns == table.columns and kept.count() <= 2 * n


def test_stages_keep_every_column(spark, small_dir):
    """Columns named like those that the stages add for themselves come out unchanged."""
    names = ["id_of_copy", "language_found", "benchmark_marks"]
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").withColumns({n: F.lit(n) for n in names})
    benchmark = spark.read.parquet(f"{small_dir}/benchmark.parquet")
    for kept in (ngram_join.keep_one_of_each(docs), language_id.keep_identified(docs), decontaminate.drop_contaminated(docs, benchmark)):
        assert kept.columns == docs.columns and [tuple(r) for r in kept.select(names).distinct().collect()] == [tuple(names)]


def test_pipeline(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    files = corpus_pipeline.run(spark, small_dir)
    rows = files.collect()
    assert {r["doc_id"] for r in rows} <= {r["doc_id"] for r in docs.select("doc_id").collect()}
    assert len({r["doc_id"] for r in rows}) > 0.5 * docs.count() and all(r["n_tokens"] > 1 for r in rows)
