"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

The model is trained with follow-the-regularised-leader under elastic-net penalties, on a
bounded sample of labelled texts, and its probabilities are calibrated by a temperature.
Document frequencies are counted over all texts that the sample is drawn from.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakelake.llm.storage import free_name
from quakelake.llm.wordhash import mix

BITS = 15
UNKNOWN = "und"
#: Labelled documents that training takes at most, chosen by a hash of their text.
SAMPLE = 3000


def ngram_counts(text: str) -> np.ndarray:
    """Counts of hashed character n-grams of one to three letters; everything else is a gap between words."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    codes = np.where((codes < 128) & ((codes < 97) | (codes > 122)), np.uint64(32), codes)
    grams, found = codes, [codes]
    for _ in range(2):
        grams = (grams[:-1] << np.uint64(21)) | codes[len(codes) - len(grams) + 1 :]
        found.append(grams)
    keys = np.concatenate([mix(g + np.uint64(n << 63 >> n)) for n, g in enumerate(found)]) >> np.uint64(64 - BITS)
    return np.bincount(keys.astype(np.int64), minlength=1 << BITS)


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        counts = ngram_counts(text)
        at = np.flatnonzero(counts)
        values = np.log1p(counts[at]) * self.idf[at]
        return at, values / (np.linalg.norm(values) or 1.0)

    def probabilities(self, at: np.ndarray, values: np.ndarray) -> np.ndarray:
        scores = values @ self.weights[at] / self.temperature
        scores = np.exp(scores - scores.max())
        return scores / scores.sum()

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; und and 0 for a text without any letter."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        p = self.probabilities(*self.features(text))
        return self.languages[int(p.argmax())], float(p.max())


def inverse_frequencies(seen: np.ndarray, texts: int) -> np.ndarray:
    """Weights of the hashed n-grams, from the number of texts that hold each."""
    return np.log((1 + texts) / (1 + seen)) + 1


def train(texts: list[str], labels: list[str], idf: np.ndarray, epochs: int = 3, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.01) -> LanguageModel:
    """Fit on four fifths of the texts and calibrate on the rest. Without texts, the model knows no language."""
    languages = sorted(set(labels))
    model = LanguageModel(languages, idf, np.zeros((1 << BITS, len(languages))))
    rows = [(*model.features(t), languages.index(y)) for t, y in zip(texts, labels)]
    kept = [r for i, r in enumerate(rows) if i % 5] or rows
    z, n = np.zeros_like(model.weights), np.zeros_like(model.weights)
    for _ in range(epochs):
        for at, values, y in kept:
            old = model.weights[at]
            error = model.probabilities(at, values)
            error[y] -= 1
            step = np.outer(values, error)
            grown = n[at] + step**2
            z[at] += step - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * old
            n[at] = grown
            pull = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
            model.weights[at] = -pull / ((beta + np.sqrt(grown)) / alpha + l2)
    held = rows[::5]

    def loss(temperature: float) -> float:
        model.temperature = temperature
        return -sum(np.log(model.probabilities(a, v)[y] + 1e-12) for a, v, y in held)

    model.temperature = min(np.geomspace(0.05, 5, 25), key=loss) if held else 1.0
    return model


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """How many texts hold each hashed n-gram; every task adds up its own before they are shuffled."""

    def count(batches):
        seen = np.zeros(1 << BITS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                seen += ngram_counts(text) > 0
        at = np.flatnonzero(seen)
        yield pd.DataFrame({"gram": at, "texts": seen[at]})

    rows = texts.select("text").mapInPandas(count, "gram long, texts long").groupBy("gram").agg(F.sum("texts").alias("texts"))
    seen = np.zeros(1 << BITS)
    for row in rows.collect():
        seen[row["gram"]] = row["texts"]
    return seen


def training_sample(labelled: DataFrame, different: int, sample: int = SAMPLE) -> tuple[list[str], list[str]]:
    """At most so many of the different texts with their languages, those with the least hashes.

    Tasks keep only texts whose hash is low enough for about one and a half times the
    sample, so what reaches the driver does not grow with the table or its tasks. A text
    with several languages counts for the first of them.
    """
    key = F.xxhash64("text")
    share = min(1.0, 1.5 * sample / max(different, 1))
    low = labelled if share == 1 else labelled.where(key < int((share - 0.5) * 2**64))
    rows = low.groupBy("text").agg(F.min("lang").alias("lang")).orderBy(key, "text").limit(sample).collect()
    return [r["text"] for r in rows], [r["lang"] for r in rows]


def fit(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Train on text and lang of at most so many documents that have both."""
    labelled = docs.where("text is not null and lang is not null").select("text", "lang")
    texts, different = labelled.agg(F.count(F.lit(1)), F.approx_count_distinct(F.xxhash64("text"))).first()
    return train(*training_sample(labelled, different, sample), inverse_frequencies(document_frequencies(labelled), texts))


def identify(docs: DataFrame, model: LanguageModel) -> Column:
    """A column of the text's language (lang) and the probability of it (score)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score"])

    return predict.asNondeterministic()("text")


def held_out() -> Column:
    """Whether a document is kept from training, by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def keep_identified(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Documents whose language is recognised with at least this probability, with their columns as they were."""
    found = free_name(docs, "language_found")
    model = fit(docs.where(~held_out()))
    return docs.withColumn(found, identify(docs, model)).where((F.col(f"{found}.lang") != UNKNOWN) & (F.col(f"{found}.score") >= least)).drop(found)


def language_report(docs: DataFrame) -> DataFrame:
    """Per document: whether training left it out, its predicted language and the probability."""
    docs = docs.select("doc_id", "text", "lang")
    found = docs.select("doc_id", held_out().alias("held_out"), identify(docs, fit(docs.where(~held_out()))).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
