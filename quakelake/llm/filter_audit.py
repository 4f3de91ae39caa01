"""What each quality filter removes, alone and after the others: an audit of how filters overlap.

Every document is reduced to the set of filters that it fails. Counts per set then answer
for every order of the filters, so the texts are read once however many orders there are.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Filters on the text alone, by letter. E, repeated texts, is found by a join.
TEXT_FILTERS = {
    "A": "size(words) < 200",
    "B": "100 * size(array_distinct(words)) < 50 * size(words)",
    "C": "100 * (length(text) - length(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', ''))) > 3 * length(text)",
    "D": "text rlike '[#$%&*|]'",
}
REPEATED = "E"
LETTERS = [*TEXT_FILTERS, REPEATED]
BIT = {letter: 1 << i for i, letter in enumerate(LETTERS)}
#: Texts whose hash has more than one in so many rows are common, so at most so many are.
COMMON = 100_000
#: Copies of a common text are spread over tasks that take about one in so many rows each.
SPREAD = 1000


def text_failures() -> Column:
    """Bits of the filters on text and words that a document fails."""
    bits = [F.when(F.expr(condition), BIT[letter]).otherwise(0) for letter, condition in TEXT_FILTERS.items()]
    return sum(bits[1:], bits[0])


def repeated_rows(texts: DataFrame) -> DataFrame:
    """Rows (doc_id, part, hash, text) whose text also stands in a row with a smaller doc_id.

    A left-semi join of the table with itself. A common text comes from the other side once,
    with its least doc_id, and is sent to each of the tasks over which its copies are dealt;
    the list of common hashes has a fixed bound and is broadcast.
    """
    rows = max(texts.count(), 1)
    copies = F.count(F.lit(1))
    common = texts.groupBy("hash").agg(F.ceil(copies * SPREAD / F.lit(rows)).cast("int").alias("shares"), copies.alias("copies"))
    common = F.broadcast(common.where((F.col("copies") > 1) & (F.col("copies") * COMMON > rows)).select("hash", "shares"))
    dealt = texts.join(common, "hash", "left").withColumn("share", F.coalesce(F.pmod(F.xxhash64("doc_id"), "shares"), F.lit(0)).cast("int"))
    rare = texts.join(common, "hash", "left_anti").select("hash", "text", F.lit(0).alias("share"), F.col("doc_id").alias("other_id"))
    firsts = texts.join(common, "hash").groupBy("hash", "text", "shares").agg(F.min("doc_id").alias("other_id"))
    others = rare.unionByName(firsts.select("hash", "text", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"), "other_id"))
    same = [F.col(f"mine.{c}") == F.col(f"other.{c}") for c in ("hash", "share", "text")]
    return dealt.alias("mine").join(others.alias("other"), [*same, F.col("other_id") < F.col("doc_id")], "left_semi").select("doc_id", "part", "hash")


def failure_sets(docs: DataFrame, labels: DataFrame, part: str) -> DataFrame:
    """Documents by part and the bits of the filters they fail: their number, and how many are labelled good and toxic."""
    texts = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text")).withColumn("hash", F.xxhash64("text"))
    words = F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")
    own = texts.withColumn("words", words).select("doc_id", "part", "hash", text_failures().alias("bits"), F.lit(1).alias("rows"))
    repeated = repeated_rows(texts).withColumns({"bits": F.lit(BIT[REPEATED]), "rows": F.lit(0)})
    rows = own.unionByName(repeated).groupBy("doc_id", "part", "hash").agg(F.bit_or("bits").alias("bits"), F.sum("rows").alias("rows"))
    marks = labels.groupBy("doc_id").agg(F.max(F.when(F.col("quality") == 1, 1)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1)).alias("toxic"))
    count = lambda of: F.coalesce(F.sum(of), F.lit(0)).alias
    return rows.join(marks, "doc_id", "left").groupBy("part", "bits").agg(
        F.sum("rows").alias("docs"), count(F.col("rows") * F.col("good"))("good"), count(F.col("rows") * F.col("toxic"))("toxic")
    )


def audit(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Per part and order of the filters: what each step keeps, removes, and removes that only it would.

    ``docs`` has doc_id, text and the part's column, ``labels`` doc_id, quality and toxic.
    A missing text counts as an empty one, a missing part as the empty string. Rows that
    share a doc_id count each; none of them repeats the other. A row without doc_id repeats
    nothing. Of several labels of a document, a 1 prevails. An empty table gives no rows.

    ``good_lost`` and ``toxic_lost`` are removed documents with that label. ``shapley`` is
    what the step's filter removes, added up over all orders.
    """
    steps = []
    for order in permutations(LETTERS):
        before = 0
        for step, letter in enumerate(order, 1):
            steps.append(("".join(order), step, BIT[letter], before))
            before |= BIT[letter]
    # Every order and step, as one constant table of a few hundred rows.
    table = F.from_json(F.lit(str([list(s) for s in steps]).replace("'", '"')), "array<array<string>>")
    sets = failure_sets(docs, labels, part).withColumn("s", F.explode(table))
    sets = sets.select("*", F.col("s")[0].alias("filter_order"), *[F.col("s")[i + 1].cast("int").alias(n) for i, n in enumerate(["step", "own", "before"])])
    fails = F.col("bits").bitwiseAND(F.col("own")) != 0
    reached = F.col("bits").bitwiseAND(F.col("before")) == 0
    # In one of so many orders, the filter comes before all others that the document fails.
    orders = F.lit(len(steps) // len(LETTERS)) / F.bit_count("bits")
    total = lambda condition, of: F.sum(F.when(condition, F.col(of) if isinstance(of, str) else of).otherwise(0)).cast("long")
    return sets.groupBy("part", "filter_order", "step").agg(
        total(reached & ~fails, "docs").alias("kept"),
        total(reached & fails, "docs").alias("removed"),
        total(~reached & fails, "docs").alias("redundant"),
        total(F.col("bits") == F.col("own"), "docs").alias("unique_fails"),
        total(reached & fails, "good").alias("good_lost"),
        total(reached & fails, "toxic").alias("toxic_lost"),
        total(fails, F.col("docs") * orders).alias("shapley"),
    )
