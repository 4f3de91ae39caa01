"""Finding personal data: exact patterns, and credentials found by weak supervision.

Labelers by pattern, gazetteer and context vote on every candidate for a credential. Expectation-maximisation
over the counts of all votes estimates how reliable each labeler is, and the resulting
probabilities train the classifier that decides on each span.
"""

from __future__ import annotations

import re
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: An e-mail address is a run of the first characters, an @ and this host.
MAILBOX = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
MAIL_HOST = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
KINDS = ("email", "ip", "card", "phone")
#: A run that may be a credential, with the name and sign before it; either may be in quotes.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9_])(?:([A-Za-z_]{2,20})([\"']?\s?[=:]\s?[\"']?))?([A-Za-z0-9_+/-]{12,})")
NAMES = {"password", "passwd", "pwd", "secret", "token", "key", "api_key", "apikey", "access_key", "auth"}
PATTERNS = list(product((0, 1), repeat=3))


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Start and end of each address, looked for from its @, so that long runs of address characters are read once."""
    spans, free, at = [], 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start, host = free + len(before.rstrip(MAILBOX)), MAIL_HOST.match(text, at + 1)
        free = at + 1
        if start < at and host:
            spans.append((start, host.end()))
            free = host.end()
        at = text.find("@", free)
    return spans


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """kind, start and end (exclusive) of every exact match, by kind and then start."""
    spans = [("email", *span) for span in emails(text)]
    spans += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return spans


def candidates(text: str) -> list[tuple[int, int, int, list[float]]]:
    """start, end, the number of the vote pattern, and the classifier's features."""
    found = []
    for m in CANDIDATE.finditer(text):
        word = m[3]
        digits = sum(c.isdigit() for c in word)
        if not digits or digits == len(word):
            continue
        mixed = digits >= 3 and len(word) - digits >= 3
        named = (m[1] or "").lower() in NAMES
        votes = (int(mixed), int(named), int(bool(m[2])))
        found.append((*m.span(3), PATTERNS.index(votes), [1.0, min(len(word), 64) / 16, digits / len(word), len(set(word)) / len(word), *votes]))
    return found


def vote_probabilities(counts: np.ndarray, steps: int = 100) -> np.ndarray:
    """Probability of a credential for each vote pattern, from how often each pattern occurs."""
    votes = np.array(PATTERNS)
    truth = (votes.mean(axis=1) * 0.98) + 0.01
    for _ in range(steps):
        yes, no = counts * truth, counts * (1 - truth)
        hit = (yes @ votes + 1.8) / (yes.sum() + 2)
        slip = (no @ votes + 0.2) / (no.sum() + 2)
        prior = (yes.sum() + 1) / (counts.sum() + 2)
        a = prior * np.prod(np.where(votes, hit, 1 - hit), axis=1)
        b = (1 - prior) * np.prod(np.where(votes, slip, 1 - slip), axis=1)
        truth = a / (a + b)
    return truth


def train(x: np.ndarray, truth: np.ndarray, weight: np.ndarray, steps: int = 500) -> np.ndarray:
    """Weights of a logistic classifier for soft labels."""
    w, weight = np.zeros(x.shape[1]), weight / max(weight.sum(), 1)
    # The loss curves nowhere more than this, so no step overshoots.
    step = np.linalg.inv((x.T * weight) @ x / 4 + 1e-4 * np.eye(len(w)))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ w))
        w += step @ ((weight * (truth - p)) @ x - 1e-4 * w)
    return w


def fit(docs: DataFrame) -> np.ndarray:
    """The span classifier, from all candidates: for each vote pattern their number and mean features."""

    def tally(batches):
        number, sums = np.zeros(len(PATTERNS), np.int64), np.zeros((len(PATTERNS), 7))
        for batch in batches:
            for text in batch["text"]:
                for _, _, pattern, x in candidates(text):
                    number[pattern] += 1
                    sums[pattern] += x
        yield pd.DataFrame({"pattern": range(len(PATTERNS)), "n": number, **{f"x{i}": sums[:, i] for i in range(7)}})

    schema = "pattern int, n long, " + ", ".join(f"x{i} double" for i in range(7))
    rows = docs.where("text is not null").select("text").mapInPandas(tally, schema).groupBy("pattern").agg(F.sum("n"), *[F.sum(f"x{i}") for i in range(7)])
    table = np.zeros((len(PATTERNS), 8))
    for row in rows.collect():
        table[row[0]] = row[1:]
    counts = table[:, 0]
    return train(table[:, 1:] / np.maximum(counts, 1)[:, None], vote_probabilities(counts), counts)


def find_personal_data(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Per document: counts by kind, a digest of the exact matches, and all spans as kind:start:end.

    Credentials come last, as secret. A missing text has no spans. Every row is kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit(docs))
    columns = [f"n_{k}" for k in KINDS] + ["n_secret", "base", "spans"]

    @F.pandas_udf(", ".join(f"{c} {'long' if c.startswith('n_') else 'string'}" for c in columns))
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            base = base_spans(text or "")
            taken = [(s, e) for _, s, e in base]
            more = [
                ("secret", s, e)
                for s, e, _, x in candidates(text or "")
                if 1 / (1 + np.exp(-np.dot(x, shared.value))) >= least and not any(s < b and a < e for a, b in taken)
            ]
            written = [",".join(f"{k}:{s}:{e}" for k, s, e in spans) for spans in (base, base + more)]
            rows.append([*(sum(k == kind for k, _, _ in base) for kind in KINDS), len(more), *written])
        return pd.DataFrame(rows, columns=columns)

    found = docs.select("doc_id", find.asNondeterministic()("text").alias("f")).select("doc_id", "f.*")
    return found.select("doc_id", *columns[:4], F.sha2("base", 256).alias("base_sha256"), "spans", "n_secret")
