"""Finding and removing benchmark passages in training documents.

The word windows of the benchmark are broadcast as a hash set; each document's
windows are looked up in it, and hits are verified against the words themselves.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakelake.llm import wordhash
from quakelake.llm.storage import free_name, shared_folder

MARKS = "n_words long, starts array<int>, ends array<int>, items array<string>"
#: Benchmark text, in characters, that one broadcast holds; a larger benchmark is scanned block by block.
BLOCK_CHARS = 4_000_000


def _words(text: str | None):
    data = wordhash.LOWER[wordhash.text_bytes(text)]
    starts, ends = wordhash.word_spans(data, wordhash.PUNCTUATION)
    return data, starts, ends


def _window(data, starts, ends) -> bytes:
    return b" ".join(data[s:e].tobytes() for s, e in zip(starts, ends))


def benchmark_windows(items, size: int) -> tuple[dict[int, np.ndarray], dict[bytes, set[str]]]:
    """Sorted window hashes by window length, and the items that hold each window."""
    hashes, holders = defaultdict(list), defaultdict(set)
    for item_id, text in items:
        data, starts, ends = _words(text)
        n = min(size, len(starts))
        if n:
            hashes[n].append(wordhash.window_hashes(wordhash.word_hashes(data, starts, ends), n))
            for i in range(len(starts) - n + 1):
                holders[_window(data, starts[i : i + n], ends[i : i + n])].update([] if item_id is None else [str(item_id)])
    return {n: np.unique(np.concatenate(h)) for n, h in hashes.items()}, dict(holders)


def find_hits(text: str | None, hashes: dict, holders: dict) -> tuple[int, np.ndarray, set[str]]:
    """Number of words, a hit flag for each, and the items with a window in the text."""
    data, starts, ends = _words(text)
    words, items = wordhash.word_hashes(data, starts, ends), set()
    edges = np.zeros(len(starts) + 1, np.int64)
    for n, known in hashes.items():
        found = wordhash.window_hashes(words, n)
        at = np.minimum(np.searchsorted(known, found), len(known) - 1)
        for i in np.flatnonzero(known[at] == found):
            held = holders.get(_window(data, starts[i : i + n], ends[i : i + n]))
            if held is not None:
                items |= held
                edges[i] += 1
                edges[i + n] -= 1
    return len(starts), np.cumsum(edges[:-1]) > 0, items


def _scan(shared) -> Column:
    @F.pandas_udf(MARKS)
    def scan(texts: pd.Series, earlier: pd.DataFrame) -> pd.DataFrame:
        hashes, holders = shared.value
        rows = []
        for text, starts, ends, items in zip(texts, earlier["starts"], earlier["ends"], earlier["items"]):
            n, hit, found = find_hits(text, hashes, holders)
            for s, e in zip(starts, ends):
                hit[s:e] = True
            edges = np.flatnonzero(np.diff(hit, prepend=False, append=False))
            rows.append((n, edges[::2].tolist(), edges[1::2].tolist(), sorted(found | set(items))))
        return pd.DataFrame(rows, columns=["n_words", "starts", "ends", "items"])

    return scan.asNondeterministic()


def mark_benchmark(docs: DataFrame, benchmark: DataFrame, size: int = 10, marks: str = "benchmark_marks") -> DataFrame:
    """Documents with one more column: their word count, the runs of hit words, and the items found.

    benchmark has item_id and text. An item shorter than a window is one window itself. A missing
    text has no words; an item without id still marks words but is not named. Every row is kept.
    """
    spark = docs.sparkSession
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    none = F.array().cast("array<int>")
    marked = docs.withColumn(
        marks, F.struct(F.lit(0).cast("long").alias("n_words"), none.alias("starts"), none.alias("ends"), F.array().cast("array<string>").alias("items"))
    )
    for block in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).select("item_id", "text").distinct()
        shared = spark.sparkContext.broadcast(benchmark_windows(part.toLocalIterator(), size))
        marked = marked.withColumn(marks, _scan(shared)("text", marks))
        if block + 1 < blocks:
            shared_folder(spark)
            marked = marked.checkpoint()
    return marked


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """The documents that hold no benchmark window, with their columns as they were."""
    marks = free_name(docs, "benchmark_marks")
    return mark_benchmark(docs, benchmark, size, marks).where(F.size(f"{marks}.starts") == 0).drop(marks)


def contamination_report(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Per document: words, hit words, number and digest of the items found, and whether any word is hit."""
    m = "benchmark_marks"
    hit = F.aggregate(F.zip_with(f"{m}.starts", f"{m}.ends", lambda s, e: (e - s).cast("long")), F.lit(0).cast("long"), lambda a, x: a + x)
    return mark_benchmark(docs.select("doc_id", "text"), benchmark, size, m).select(
        "doc_id",
        F.col(f"{m}.n_words").alias("n_words"),
        hit.alias("n_hit"),
        F.size(f"{m}.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", f"{m}.items"), 256).alias("items_sha256"),
        (F.size(f"{m}.starts") > 0).alias("contaminated"),
    )
