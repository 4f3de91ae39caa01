"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

A MinHash LSH forest: every tree orders the documents by a label of MinHash values. Documents that
share a label prefix are neighbours; the prefix is shortened until pairs at the threshold
are found with the target recall. Neighbours are then verified on their whole texts. Next
neighbours come first, which joins most copies; then all other documents under a shared prefix
are compared, where they are not in one class yet: pair by pair where few share it, else in
blocks, so that no task and no table grows with the square of their number.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quakelake.llm import wordhash
from quakelake.llm.storage import free_name, new_folder, shared_folder

SHINGLE, SIMILARITY = 5, 0.8
TREES, DEPTH = 20, 8
#: Up to so many documents under a shared prefix are compared pair by pair, more of them in blocks.
FEW = 32
#: About how many documents, and characters of them, a block holds.
BLOCK, BLOCK_CHARS = 512, 1 << 23
#: Shingles whose MinHash values are worked out at once, to bound memory.
AT_ONCE = 4096
FACTORS = wordhash.mix(np.arange(1, TREES * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)


def prefix_length(similarity: float = SIMILARITY, recall: float = 0.999, trees: int = TREES, depth: int = DEPTH) -> int:
    """The longest shared prefix with which some tree finds a pair of this similarity so often."""
    return next((d for d in range(depth, 1, -1) if 1 - (1 - similarity**d) ** trees >= recall), 1)


def shingles(text: str | None) -> np.ndarray:
    """Distinct hashes of five-word windows of the lower-cased text; a shorter text is one shingle, one without words has none."""
    data = wordhash.text_bytes((text or "").lower())
    words = wordhash.word_hashes(data, *wordhash.word_spans(data, wordhash.SPACES))
    return np.unique(wordhash.window_hashes(words, min(SHINGLE, len(words)))) if len(words) else words


def signature(found: np.ndarray) -> np.ndarray:
    """MinHash values, a row per tree."""
    least = np.full(len(FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(found), AT_ONCE):
        np.minimum(least, (found[i : i + AT_ONCE, None] * FACTORS).min(axis=0), out=least)
    return wordhash.mix(least).reshape(TREES, DEPTH)


def jaccard(a: str, b: str) -> float:
    x, y = shingles(a), shingles(b)
    common = len(np.intersect1d(x, y, assume_unique=True))
    return common / max(1, len(x) + len(y) - common)


def alike(left: list[np.ndarray], right: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which sets of shingles on the left are similar enough to which on the right, as a matrix."""
    one = left is right
    values, counts = np.unique(np.concatenate(left), return_counts=True)
    # Within one block, a shingle of a single text adds nothing but to that text's likeness to itself.
    shared = values[counts > 1] if one else np.intersect1d(values, np.concatenate(right))

    def places(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        rows, found = np.repeat(np.arange(len(sets)), [len(x) for x in sets]), np.concatenate(sets)
        at = np.searchsorted(shared, found)
        inside = np.append(shared, np.uint64(0))[at] == found
        inside &= at < len(shared)
        order = np.argsort(at[inside], kind="stable")
        return rows[inside][order], at[inside][order]

    def dense(sets: list[np.ndarray], rows: np.ndarray, at: np.ndarray, start: int) -> np.ndarray:
        some = slice(*np.searchsorted(at, [start, start + AT_ONCE]))
        held = np.zeros((len(sets), min(AT_ONCE, len(shared) - start)), np.float32)
        held[rows[some], at[some] - start] = 1
        return held

    common, x = np.zeros((len(left), len(right))), places(left)
    y = x if one else places(right)
    for start in range(0, len(shared), AT_ONCE):
        a = dense(left, *x, start)
        common += a @ (a if one else dense(right, *y, start)).T
    sizes = [np.array([len(x) for x in sets]) for sets in (left, right)]
    found = common / np.maximum(1, sizes[0][:, None] + sizes[1] - common) >= similarity
    if one:
        np.fill_diagonal(found, True)
    return found


def _describe(length: int):
    @F.pandas_udf("key binary, prefixes array<long>, places array<long>")
    def describe(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = shingles(text)
            if not len(found):
                rows.append((None, [], []))
                continue
            values = signature(found)
            prefixes = wordhash.window_hashes(values.ravel(), length)[::DEPTH]
            rest = values[:, length:] >> np.uint64(44)
            places = np.zeros(TREES, np.uint64)
            for column in rest.T[:3]:
                places = (places << np.uint64(20)) | column
            rows.append((hashlib.blake2b(found.tobytes(), digest_size=16).digest(), prefixes.view(np.int64), places.view(np.int64)))
        return pd.DataFrame(rows, columns=["key", "prefixes", "places"])

    return describe.asNondeterministic()


def connect(links: DataFrame) -> DataFrame:
    """node and root, the least node that it is linked to over any number of links (a, b)."""
    shared_folder(links.sparkSession)
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    roots = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")).checkpoint()
    while True:
        seen = both.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near"))
        nearer = roots.join(seen, F.col("node") == F.col("a")).select("node", F.col("root").alias("old"), F.least("root", "near").alias("via"))
        further = roots.select(F.col("node").alias("via"), F.col("root").alias("beyond"))
        after = nearer.join(further, "via", "left").select("node", "old", F.least("via", "beyond").alias("root")).checkpoint()
        if after.where("root < old").isEmpty():
            return after.select("node", "root")
        roots = after.select("node", "root")


def pair_blocks(members: DataFrame, group: list[str]) -> DataFrame:
    """Deal the members of each group (key, chars, crowd) to blocks, and repeat them for each pair of blocks, low and high.

    Any two members meet in one pair of blocks, but for two of the crowd, which need no comparison.
    """
    crowd = F.col("crowd")
    blocks = lambda which: F.ceil(F.greatest(F.count_if(which) / BLOCK, F.sum(F.when(which, F.col("chars"))) / BLOCK_CHARS)).cast("int")
    dealt = members.join(members.groupBy(group).agg(blocks(crowd).alias("crowd_blocks"), blocks(~crowd).alias("blocks")), group)
    own = lambda number: F.pmod(F.xxhash64("key"), F.col(number)).cast("int")
    dealt = dealt.withColumn("block", F.when(crowd, -1 - own("crowd_blocks")).otherwise(own("blocks")))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.when(crowd, 0).otherwise(-F.col("crowd_blocks")), F.col("blocks") - 1)))
    return dealt.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("other", "crowd_blocks", "blocks")


def _compared(rows: pd.DataFrame, similarity: float) -> tuple[pd.DataFrame, pd.DataFrame, np.ndarray]:
    """The rows of the low and of the high block of a pair, and which are alike."""
    low, high = (rows[rows["block"] == rows[side].iloc[0]] for side in ("low", "high"))
    if not len(low) or not len(high):
        return low, high, np.zeros((len(low), len(high)), bool)
    left = [shingles(text) for text in low["text"]]
    one = rows["low"].iloc[0] == rows["high"].iloc[0]
    return low, high, alike(left, left if one else [shingles(text) for text in high["text"]], similarity)


def _joined(similarity: float):
    def joined(rows: pd.DataFrame) -> pd.DataFrame:
        """Links from one text to all that it is joined to within a pair of blocks, directly or over others."""
        low, high, found = _compared(rows, similarity)
        x, y, links = low["key"].to_numpy(), high["key"].to_numpy(), []
        free = found.any(axis=1)
        while free.any():
            first = int(free.argmax())
            mine, theirs, new = np.zeros(len(x), bool), np.zeros(len(y), bool), np.arange(len(x)) == first
            while new.any():
                mine |= new
                reached = found[new].any(axis=0) & ~theirs
                theirs |= reached
                new = found[:, reached].any(axis=1) & ~mine
            free &= ~mine
            links += [(x[first], key) for key in [*x[mine], *y[theirs]] if key != x[first]]
        return pd.DataFrame(links, columns=["a", "b"])

    return joined


def _counted(similarity: float):
    def counted(rows: pd.DataFrame) -> pd.DataFrame:
        """For each text of a pair of blocks, the documents of the other block that are alike."""
        low, high, found = _compared(rows, similarity)
        if rows["low"].iloc[0] == rows["high"].iloc[0]:
            np.fill_diagonal(found, False)
            return pd.DataFrame({"key": low["key"], "linked": found @ high["copies"].to_numpy()})
        sides = (low["key"], found @ high["copies"].to_numpy()), (high["key"], found.T @ low["copies"].to_numpy())
        return pd.concat([pd.DataFrame({"key": key, "linked": linked}) for key, linked in sides])

    return counted


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Per document: class_id, the least doc_id of its class, and n_links, how many others of the class are similar enough.

    Texts with equal sets of shingles are collapsed first; each of them counts as a link of its own. Classes
    join whatever is linked, directly or over others. A text without words is alone in its class.
    Rows that share a doc_id are all returned; a row without doc_id never names a class.
    """
    spark = docs.sparkSession
    path = new_folder(spark, "near-duplicates")
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    found = _describe(prefix_length(similarity))("text").alias("found")
    docs.select("doc_id", "text_hash", F.length("text").alias("chars"), found).select("doc_id", "text_hash", "chars", "found.*").write.parquet(f"{path}/signatures")
    described = spark.read.parquet(f"{path}/signatures")
    sets = described.where("key is not null").groupBy("key").agg(F.min(F.struct("doc_id", "text_hash", "chars", "prefixes", "places")).alias("one"), F.count("*").alias("copies"))
    labels = sets.select("key", "one.chars", F.posexplode(F.arrays_zip("one.prefixes", "one.places")).alias("tree", "label"))
    bucket = Window.partitionBy("tree", "prefix")
    order = bucket.orderBy("place", "key")
    labels = labels.select("key", "chars", "tree", F.col("label.prefixes").alias("prefix"), F.col("label.places").alias("place"))
    labels = labels.withColumn("next", F.lead("key").over(order)).withColumn("previous", F.lag("key").over(order))
    # Most documents share no prefix; only the others go on.
    labels.where("next is not null or previous is not null").drop("previous").write.parquet(f"{path}/neighbours")
    neighbours = spark.read.parquet(f"{path}/neighbours")
    wanted = sets.join(neighbours.select("key").distinct(), "key").select("key", F.col("one.doc_id").alias("id"), F.col("one.text_hash").alias("hash"))
    same = (F.col("text_hash") == F.col("hash")) & F.col("doc_id").eqNullSafe(F.col("id"))
    docs.join(wanted, same).select("key", "text").write.parquet(f"{path}/texts")
    texts = spark.read.parquet(f"{path}/texts")
    measured = F.pandas_udf(lambda x, y: pd.Series([jaccard(a, b) for a, b in zip(x, y)], dtype=float), "double")

    def verified(pairs: DataFrame) -> DataFrame:
        pairs = pairs.select(F.least("key", "next").alias("a"), F.greatest("key", "next").alias("b")).distinct()
        found = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
        return found.where(measured("text_a", "text_b") >= similarity).select("a", "b").distinct().checkpoint()

    shared_folder(spark)
    near = verified(neighbours.where("next is not null"))
    rooted = neighbours.drop("next").join(connect(near).withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    mixed = rooted.withColumn("least", F.min("root").over(bucket)).withColumn("greatest", F.max("root").over(bucket)).withColumn("n", F.count("*").over(bucket))
    mixed = mixed.where("least < greatest").select("key", "chars", "tree", "prefix", "place", "root", "n").checkpoint()
    ahead = mixed.where(F.col("n") <= FEW).select("key", "root", F.collect_list(F.struct("key", "root")).over(order.rowsBetween(2, FEW)).alias("ahead"))
    further = ahead.select("key", F.explode(F.filter("ahead", lambda x: x["root"] != F.col("root"))).alias("other"))
    many, group = mixed.where(F.col("n") > FEW), ["tree", "prefix"]
    largest = many.groupBy(group).agg(F.mode("root", True).alias("largest"))
    many = many.join(largest, group).select("key", "chars", *group, (F.col("root") == F.col("largest")).alias("crowd"))
    joined = pair_blocks(many, group).join(texts, "key").groupBy(*group, "low", "high").applyInPandas(_joined(similarity), "a binary, b binary")
    links = near.union(verified(further.select("key", F.col("other.key").alias("next")))).union(joined)
    nodes = sets.select("key", F.col("one.doc_id").alias("first"), "one.chars", "copies").join(connect(links).withColumnRenamed("node", "key"), "key", "left")
    nodes = nodes.withColumn("root", F.coalesce("root", "key"))
    classes = nodes.groupBy("root").agg(F.min("first").alias("class_id"), F.count("*").alias("n_texts"), F.sum("copies").alias("n_docs"))
    nodes = nodes.join(classes, "root").checkpoint()
    # One or two different texts are all linked; in larger classes some are joined only over others.
    larger = nodes.where("n_texts > 2").select("key", "chars", "copies", "root", F.lit(False).alias("crowd"))
    counts = pair_blocks(larger, ["root"]).join(texts, "key").groupBy("root", "low", "high").applyInPandas(_counted(similarity), "key binary, linked long")
    counts = counts.groupBy("key").agg(F.sum("linked").alias("linked"))
    n_links = F.when(F.col("n_texts") > 2, F.col("copies") - 1 + F.col("linked")).otherwise(F.col("n_docs") - 1)
    members = nodes.join(counts, "key", "left").select("key", "class_id", n_links.alias("n_links"))
    return described.select("doc_id", "key").join(members, "key", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def keep_one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The document with the least doc_id of every class, with its columns as they were.

    Documents without doc_id stay; so do all rows with the id that stays.
    """
    classes = near_duplicates(docs, similarity)
    gone = classes.where("doc_id <> class_id").select("doc_id").distinct()
    copy = free_name(docs, "id_of_copy")
    return docs.join(gone.withColumnRenamed("doc_id", copy), F.col("doc_id") == F.col(copy), "left_anti")
