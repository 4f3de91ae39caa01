"""Removing passages that documents repeat from earlier ones.

Every long window of words has an anchor, the least hash of the short windows within it, so equal
passages have equal anchors. Anchors that several documents share index the reference
text; only windows at these anchors are compared. Adjoining matches form the factors, at least
a window long, that a document copies from earlier ones; these are removed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakelake.llm import wordhash
from quakelake.llm.storage import new_folder

WINDOW, ANCHOR = 50, 10


def _words(text: str | None):
    data = wordhash.text_bytes(text)
    starts, ends = wordhash.word_spans(data, wordhash.SPACES)
    return data, starts, ends


def window_anchors(words: np.ndarray, window: int, anchor: int) -> np.ndarray:
    """The anchor of each window of word hashes."""
    return wordhash.sliding_min(wordhash.window_hashes(words, anchor), window - anchor + 1).view(np.int64)


def remove_words(text: str | None, at: np.ndarray, window: int) -> tuple[int, int, str]:
    """Number of words, number removed by the windows that start at these words, and the rest joined by spaces."""
    data, starts, ends = _words(text)
    edges = np.zeros(len(starts) + window + 1, np.int64)
    at = np.unique(np.asarray(at, np.int64))
    edges[at] += 1
    edges[at + window] -= 1
    kept = np.cumsum(edges)[: len(starts)] == 0
    raw = data.tobytes()
    rest = b" ".join(raw[s:e] for s, e in zip(starts[kept].tolist(), ends[kept].tolist()))
    return len(starts), int((~kept).sum()), rest.decode("utf-8", "surrogatepass")


def remove_repeats(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """doc_id, n_words, n_removed and kept_text: each text without windows that also start in a document with a smaller doc_id.

    Windows are judged on the texts as given. A missing text has no words. Rows that share a doc_id
    never remove each other's words; a row without doc_id neither loses nor removes any.
    """
    spark, path = docs.sparkSession, new_folder(docs.sparkSession, "passages")
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))

    @F.pandas_udf("array<long>")
    def anchors_of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: np.unique(window_anchors(wordhash.word_hashes(*_words(t)), window, anchor)), na_action=None)

    @F.pandas_udf("array<struct<window:long,at:int>>")
    def windows_at(texts: pd.Series, wanted: pd.Series) -> pd.Series:
        found = []
        for text, known in zip(texts, wanted):
            words = wordhash.word_hashes(*_words(text))
            at = np.flatnonzero(np.isin(window_anchors(words, window, anchor), known))
            hashes = wordhash.window_hashes(words, window).view(np.int64)[at]
            found.append([{"window": w, "at": i} for w, i in zip(hashes.tolist(), at.tolist())])
        return pd.Series(found)

    identified = docs.where("doc_id is not null and text is not null")
    identified.select("doc_id", "row", F.explode(anchors_of("text")).alias("anchor")).write.parquet(f"{path}/anchors")
    anchors = spark.read.parquet(f"{path}/anchors")
    shared = anchors.groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select("anchor")
    wanted = anchors.join(shared, "anchor").groupBy("row").agg(F.collect_set("anchor").alias("wanted"))
    windows = identified.join(wanted, "row").select("doc_id", "row", F.explode(windows_at("text", "wanted")).alias("found"))
    windows.select("doc_id", "row", "found.*").write.parquet(f"{path}/windows")
    windows = spark.read.parquet(f"{path}/windows")
    firsts = windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select("window", "first")
    hits = windows.join(firsts, "window").where("first < doc_id").groupBy("row").agg(F.collect_set("at").alias("at"))

    @F.pandas_udf("n_words long, n_removed long, kept_text string")
    def remove(texts: pd.Series, at: pd.Series) -> pd.DataFrame:
        rows = [remove_words(t, [] if a is None else a, window) for t, a in zip(texts, at)]
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_text"])

    return docs.join(hits, "row", "left").select("doc_id", remove.asNondeterministic()("text", "at").alias("rest")).select("doc_id", "rest.*")


def removal_report(docs: DataFrame) -> DataFrame:
    """Per document: its words, how many are removed as repeats, and a digest of the rest."""
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
