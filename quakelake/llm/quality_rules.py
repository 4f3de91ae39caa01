"""Quality rules: fixed limits on document statistics, then gradient-boosted trees over them.

The trees are flattened into arrays and scored for many documents at once. Some statistics are
constrained: more symbols or repeats never raise a document's score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakelake.llm import wordhash

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Direction in which the score may move with each feature: word count, mean word length, symbols, repeated lines and repeated words per word.
DIRECTIONS = (0, 0, -1, -1, -1)
#: Labelled documents that training takes at most, chosen by a hash of their id.
SAMPLE = 20_000
DEPTH, TREES, BINS = 3, 40, 32


def text_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, code points in them, symbols, repeated lines, and words in three-word windows found more than once."""
    data = wordhash.text_bytes(text)
    starts, ends = wordhash.word_spans(data, wordhash.SPACES)
    chars = int((~wordhash.SPACES[data] & ((data & 0xC0) != 0x80)).sum())
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\v\f\r")]
    windows = wordhash.window_hashes(wordhash.word_hashes(data, starts, ends), 3)
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    at = np.flatnonzero(times[which] > 1) if len(windows) else np.empty(0, np.int64)
    repeated = len(np.unique(np.concatenate([at, at + 1, at + 2])))
    return len(starts), chars, int(SYMBOLS[data].sum()), len(lines) - len(set(lines)), repeated


def features(counts: np.ndarray) -> np.ndarray:
    words = np.maximum(counts[:, :1], 1)
    return np.hstack([np.log1p(counts[:, :1]), counts[:, 1:] / words])


@dataclass
class BoostedTrees:
    """Complete binary trees, a row each: feature and limit of every inner node, and the leaves' values."""

    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log-odds for each row."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, limit, value in zip(self.feature, self.limit, self.value):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            total += value[node - len(feature)]
        return total


def train(x: np.ndarray, y: np.ndarray, directions=DIRECTIONS, rate: float = 0.2, ridge: float = 1.0) -> BoostedTrees:
    """Fit log-odds of y; without both outcomes, every score is the same."""
    inner = 2**DEPTH - 1
    share = (y.sum() + 1) / (len(y) + 2)
    model = BoostedTrees(np.zeros((TREES, inner), np.int64), np.full((TREES, inner), np.inf), np.zeros((TREES, inner + 1)), float(np.log(share / (1 - share))))
    if len(np.unique(y)) < 2:
        return model
    limits = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[:-1])) for column in x.T]
    score = np.full(len(y), model.start)
    for tree in range(TREES):
        p = 1 / (1 + np.exp(-score))
        gradient, weight = y - p, p * (1 - p)
        # Rows of each node with the least and greatest value that keep the tree monotonic.
        nodes = {0: (np.arange(len(y)), -np.inf, np.inf)}
        for node in range(inner):
            rows, low, high = nodes.pop(node)
            best = (0.0, 0, np.inf, low, high, low, high)
            g, w = gradient[rows], weight[rows]
            for f, cuts in enumerate(limits):
                place = np.searchsorted(cuts, x[rows, f])
                gl = np.cumsum(np.bincount(place, g, len(cuts) + 1))[:-1]
                wl = np.cumsum(np.bincount(place, w, len(cuts) + 1))[:-1]
                gr, wr = g.sum() - gl, w.sum() - wl
                left, right = np.clip(gl / (wl + ridge), low, high), np.clip(gr / (wr + ridge), low, high)
                gain = gl * left - (wl + ridge) * left**2 / 2 + gr * right - (wr + ridge) * right**2 / 2
                gain[(directions[f] * (right - left) < 0) | (wl < 1) | (wr < 1)] = -np.inf
                i = int(gain.argmax())
                if gain[i] > best[0]:
                    middle, d = (left[i] + right[i]) / 2, directions[f]
                    best = (gain[i], f, cuts[i], middle if d < 0 else low, middle if d > 0 else high, middle if d > 0 else low, middle if d < 0 else high)
            _, f, cut, *bounds = best
            model.feature[tree, node], model.limit[tree, node] = f, cut
            right = x[rows, f] > cut
            nodes[2 * node + 1], nodes[2 * node + 2] = (rows[~right], *bounds[:2]), (rows[right], *bounds[2:])
        for node, (rows, low, high) in nodes.items():
            value = rate * np.clip(gradient[rows].sum() / (weight[rows].sum() + ridge), low, high)
            model.value[tree, node - inner] = value
            score[rows] += value
    return model


def judge_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, least: float = 0.5) -> DataFrame:
    """Per document: its statistics, base_failed, kept, and the trees' probability of good quality (score).

    labels has doc_id and quality (1 is good). A document fails the fixed limits with under 50 words or with more
    than half of them repeated. A missing text has no words and fails. Every row is kept.
    """

    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS))
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_statistics(t) for t in texts], columns=COUNTS)

    measure = measure.asNondeterministic()
    chosen = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample)
    known = docs.select("doc_id", "text").join(chosen, "doc_id").select("quality", measure("text").alias("s")).select("quality", "s.*").toPandas()
    model = train(features(known[COUNTS].to_numpy(float)), known["quality"].to_numpy(float))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(*counts: pd.Series) -> pd.Series:
        return pd.Series(1 / (1 + np.exp(-shared.value.score(features(np.column_stack(counts).astype(float))))))

    measured = docs.select("doc_id", measure("text").alias("s")).select("doc_id", "s.*").withColumn("score", score(*COUNTS))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.select("doc_id", *COUNTS, failed.alias("base_failed"), (~failed & (F.col("score") >= least)).alias("kept"), "score")
