"""Secrets in texts: rules that are regular expressions, and a trigram index that tells which texts can match them.

Each rule's expression gives a Boolean query of trigrams: every text that matches holds all
trigrams of at least one of its alternatives. The postings of these trigrams are intersected,
and only the documents left are searched with the expression. A rule that demands no trigram,
such as a run of hexadecimal digits, searches every text.
"""

from __future__ import annotations

from itertools import product
from re import _parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A regular expression, read alike by Python and Java, and the least length of one of its groups."""

    pattern: str
    group: int = 0
    least: int = 0


#: Rules by the kind that names their finds.
RULES = {
    "assign": Rule(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    "access": Rule(r"AKIA[A-Z0-9]{14,}"),
    "hex": Rule(r"[0-9a-f]{16,}"),
    "private_key": Rule(r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    "github": Rule(r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    "slack": Rule(r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    "google": Rule(r"AIza[A-Za-z0-9_-]{35}"),
    "web_token": Rule(r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
}
#: Kinds that count as the basic set in a report.
BASIC = ["assign", "access", "hex"]
#: Alternatives of an expression beyond which a part of it counts as unknown text.
ALTERNATIVES = 500
GAP = "\0"


def spellings(parsed) -> set[str]:
    """Lower-cased texts that an expression can match, with a gap for every part that is not certain."""
    found = {""}
    for kind, value in parsed:
        options = {GAP}
        if kind.name == "LITERAL":
            options = {chr(value).lower()}
        elif kind.name == "IN" and all(k.name == "LITERAL" for k, _ in value):
            options = {chr(v).lower() for _, v in value}
        elif kind.name == "BRANCH":
            options = set().union(*map(spellings, value[1]))
        elif kind.name == "SUBPATTERN":
            options = spellings(value[-1])
        elif kind.name == "MAX_REPEAT":
            least, most, inner = value
            once = spellings(inner) if least or most == 1 else set()
            options = (once if most == 1 else {s + GAP for s in once}) | ({"" if most == 1 else GAP} if not least else set())
        if len(found) * len(options) > ALTERNATIVES:
            options = {GAP}
        found = {a + b for a, b in product(found, options)}
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of trigrams, one of which every match holds in full; none where the expression demands no trigram."""
    sets = {frozenset(run[i : i + 3] for run in s.split(GAP) for i in range(len(run) - 2)) for s in spellings(_parser.parse(pattern))}
    return [] if frozenset() in sets else sorted((s for s in sets if not any(other < s for other in sets)), key=sorted)


def index_trigrams(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings (trigram, doc_id): which documents hold each of these trigrams, in either case."""
    lower = docs.select("doc_id", F.lower("text").alias("lower"))
    held = F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains("lower", t))
    return lower.select("doc_id", F.explode(held).alias("trigram"))


def candidates(postings: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """Per document the kinds whose query it meets, from intersected postings."""
    terms = [(t, kind, i, len(needed)) for kind, sets in queries.items() for i, needed in enumerate(sets) for t in sorted(needed)]
    # One row per trigram of a rule.
    asked = F.broadcast(postings.sparkSession.createDataFrame(terms, "trigram string, kind string, alternative int, needed int"))
    met = postings.join(asked, "trigram").groupBy("doc_id", "kind", "alternative", "needed").agg(F.size(F.collect_set("trigram")).alias("held"))
    return met.where("held = needed").groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


def matches(text: Column, rule: Rule) -> Column:
    """(start, end) in characters of the leftmost matches of a rule that do not overlap, those with a short group left out.

    The text between matches tells where they stand.
    """
    pattern = F.lit(rule.pattern)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    parts = F.arrays_zip(
        F.transform(F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(whole)), F.length).alias("before"),
        F.transform(whole, F.length).alias("length"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("group"),
    )
    none = F.array().cast("array<struct<start:int,end:int>>")

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + part["before"]
        end = start + part["length"]
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(part["group"] >= rule.least, F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    spans = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])
    return F.when(text.rlike(rule.pattern), spans).otherwise(none)


def find_secrets(docs: DataFrame, rules: dict[str, Rule] = RULES) -> DataFrame:
    """Per document, doc_id and an array column of (start, end) spans for every kind of secret.

    A missing text counts as an empty one. Rows that share a doc_id are searched each, as are
    rows without one. Positions count characters from 0, ends exclusive.
    """
    queries = {kind: query for kind, rule in rules.items() if (query := trigram_query(rule.pattern))}
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    postings = index_trigrams(texts, sorted(set().union(*(s for sets in queries.values() for s in sets))))
    possible = candidates(postings, queries).withColumnRenamed("doc_id", "candidate")
    joined = texts.join(possible, F.col("doc_id").eqNullSafe(F.col("candidate")), "left")
    none = F.array().cast("array<struct<start:int,end:int>>")
    spans = {k: F.when(F.array_contains("kinds", k), matches(F.col("text"), r)).otherwise(none) if k in queries else matches(F.col("text"), r) for k, r in rules.items()}
    return joined.select("doc_id", *[F.coalesce(s, none).alias(k) for k, s in spans.items()])


def span_list(kinds: list[str]) -> Column:
    """kind:start:end of all spans, by start and then by kind as listed, joined by commas."""

    def ordered(order: int, kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), s["end"].alias("end")))

    rows = [ordered(i, k) for i, k in enumerate(kinds)]
    return F.array_join(F.transform(F.array_sort(F.concat(*rows)), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: finds of each basic kind, a digest of their spans, and the spans of every kind."""
    found = find_secrets(docs)
    counts = [F.size(k).cast("long").alias(f"n_{k}") for k in BASIC]
    return found.select("doc_id", *counts, F.sha2(span_list(BASIC), 256).alias("base_sha256"), span_list(list(RULES)).alias("spans"))
