"""Mixing documents of several sources to target weights, spread evenly over output shards.

Documents fall into many small blocks per source. A source's blocks stand in a random order
and the mix takes them from the front until the source's target is met. A splitting tree
halves the shards again and again, drawing each half's number of blocks per source from the
multivariate hypergeometric distribution, so that shards hold disjoint blocks with exact quotas.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quakelake.llm.storage import new_folder, written

WEIGHTS = (3, 1, 2)
WORD = r"[^\x20\x09-\x0D]+"
#: Average number of words in the blocks of all sources with the same number.
BLOCK_WORDS = 1_000_000
#: Blocks whose shards are broadcast at most, about 50 MB.
SMALL = 500_000


def target_words(sources: DataFrame, weights=WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """source, source_size and target: share of all words by weight, none above most times its source's size.

    Weights repeat over the sources by code point, a missing source last. One row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(order) - 1) % len(weights) + 1)
    # Sources reach their limit in the order of limit by weight; the rest share what these leave.
    full = Window.orderBy("level", F.col("source").asc_nulls_last())
    before, after = full.rowsBetween(Window.unboundedPreceding, -1), full.rowsBetween(0, Window.unboundedFollowing)
    everything, whole = Window.partitionBy(), full.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        sources.withColumn("weight", weight)
        .withColumn("limit", most * F.col("source_size"))
        .withColumn("level", F.col("limit") / F.col("weight"))
        .withColumn("left", share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("rate", F.col("left") / F.sum("weight").over(after))
        .withColumn("rate", F.first(F.when(F.col("rate") <= F.col("level"), F.col("rate")), ignorenulls=True).over(whole))
        .select("source", "source_size", F.least("limit", F.coalesce(F.col("rate") * F.col("weight"), F.col("limit"))).alias("target"))
    )


def shard_quotas(blocks: list[int], shards: int, seed: int) -> np.ndarray:
    """Blocks of each source for each shard; columns add up to blocks, and shards differ by one block at most."""
    draw, quotas = np.random.Generator(np.random.PCG64(seed)), np.zeros((shards, len(blocks)), np.int64)
    open_nodes = [(0, shards, np.array(blocks, np.int64))]
    while open_nodes:
        first, end, counts = open_nodes.pop()
        if end - first == 1:
            quotas[first] = counts
            continue
        middle = (first + end) // 2
        left = draw.multivariate_hypergeometric(counts, int(counts.sum()) * (middle - first) // (end - first), method="marginals")
        open_nodes += [(first, middle, left), (middle, end, counts - left)]
    return quotas


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def document_sizes(docs: DataFrame, seed: int) -> DataFrame:
    """doc_id, source, place and size of every document, written once: everything but the texts is decided from it."""
    return written(docs.select("doc_id", "source", F.xxhash64(F.lit(seed), "doc_id").alias("place"), word_count("text").alias("size")), "document-sizes")


def source_shares(sizes: DataFrame, seed: int) -> DataFrame:
    """A row per source: its size and target, and where in its line of blocks the mix stops taking documents.

    The mix takes every document ``whole`` times, and once more those of the blocks before ``edge``. Of the
    block at the edge it takes the documents up to ``last``, long ones after all others, and the one named
    ``extra``, which best fills what is then left. Rows of one source with equal doc_id and size are taken alike.
    """
    words = sizes.agg(F.sum("size")).first()[0] or 0
    n_blocks = F.lit(1 + words // BLOCK_WORDS)
    sizes = sizes.withColumn("block", F.pmod("place", n_blocks))
    blocks = sizes.groupBy("source", "block").agg(F.sum("size").alias("block_size"))
    targets = target_words(blocks.groupBy("source").agg(F.sum("block_size").alias("source_size")))
    turn = F.xxhash64(F.lit(seed + 1), "block")
    line = Window.partitionBy("source").orderBy(turn, "block")
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    edges = (
        blocks.withColumn("before", F.sum("block_size").over(line) - F.col("block_size"))
        .join(targets.select(F.col("source").alias("of"), "source_size", "target", whole.alias("whole")), F.col("source").eqNullSafe(F.col("of")))
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
        .groupBy("of", "source_size", "target", "whole", "rest")
        .agg(F.max(F.when(F.col("before") < F.col("rest"), F.struct(turn.alias("turn"), "block", "before"))).alias("edge"))
    )
    edges = written(edges.withColumn("n_blocks", n_blocks), "source-edges")
    # Only the documents of one block per source need an order.
    here = F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("edge.block"))
    at_edge = sizes.where("size > 0").join(F.broadcast(edges), here).groupBy("of", "edge", "rest", "place", "size").agg((F.count(F.lit(1)) * F.col("size")).alias("words"))
    by_source, turn_of = Window.partitionBy("of"), turn_at_edge(F.col("size"))
    reached = at_edge.withColumn("turn", turn_of).withColumn("reached", F.col("edge.before") + F.sum("words").over(by_source.orderBy("turn")))
    fits = F.col("reached") <= F.col("rest")
    reached = reached.withColumn("left", F.col("rest") - F.coalesce(F.max(F.when(fits, F.col("reached"))).over(by_source), F.col("edge.before")))
    miss = F.abs(F.col("words") - F.col("left"))
    better = F.when(~fits & (miss < F.col("left")), F.struct(miss.alias("miss"), "turn"))
    stops = reached.groupBy(F.col("of").alias("at")).agg(F.max(F.when(fits, F.col("turn"))).alias("last"), F.min(better)["turn"].alias("extra"))
    return written(edges.join(stops, F.col("of").eqNullSafe(F.col("at")), "left").drop("at"), "source-shares")


def turn_at_edge(size: Column) -> Column:
    """Order of documents in the block at the edge: at random, but last those that hold over a quarter of what is wanted of it."""
    return F.struct((4 * size > F.col("rest") - F.col("edge.before")).alias("long"), F.col("place"), size.alias("size"))


def with_copies(rows: DataFrame, size: Column, shares: DataFrame, seed: int) -> DataFrame:
    """Rows with a source, a place and whether they are filled, with their block and the copies (0 to 2) that the mix takes.

    ``size`` is worked out only in the block at the edge.
    """
    block = F.pmod("place", "n_blocks")
    own, edge = F.struct(F.xxhash64(F.lit(seed + 1), block), block), F.struct("edge.turn", "edge.block")
    turn = turn_at_edge(size)
    more = F.when(F.col("edge").isNull() | (own > edge), False).when(own < edge, True).otherwise((turn <= F.col("last")) | (turn == F.col("extra")))
    copies = F.when(F.col("filled"), F.col("whole") + F.coalesce(more, F.lit(False)).cast("int")).otherwise(0).cast("int")
    placed = rows.join(F.broadcast(shares), F.col("source").eqNullSafe(F.col("of")))  # a row per source
    return placed.select(*rows.columns, block.alias("block"), copies.alias("copies"))


def deal_blocks(sizes: DataFrame, shares: DataFrame, shards: int, seed: int) -> DataFrame:
    """The shard of each block and copy that the mix takes, by exact quotas of every source."""
    copy = F.explode(F.sequence(F.lit(1), "copies")).alias("copy")
    taken = with_copies(sizes.withColumn("filled", F.col("size") > 0), F.col("size"), shares, seed).where("copies > 0").select("source", "block", "copies").distinct().select("source", "block", copy).distinct()
    taken = written(taken, "mixed-blocks")
    counts = taken.groupBy("source").count().orderBy(F.col("source").asc_nulls_last()).collect()  # a row per source
    quotas = shard_quotas([r["count"] for r in counts], shards, seed)
    ends = sizes.sparkSession.createDataFrame(
        [(r["source"], [int(x) for x in np.cumsum(quotas[:, i])]) for i, r in enumerate(counts)], "of string, ends array<long>"
    )
    line = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed + 2), "block", "copy"), "block", "copy")
    dealt = (
        taken.withColumn("rank", F.row_number().over(line))
        .join(F.broadcast(ends), F.col("source").eqNullSafe(F.col("of")))
        .select("of", F.col("block").alias("b"), F.col("copy").alias("c"), F.size(F.filter("ends", lambda e: e < F.col("rank"))).alias("shard"))
    )
    return F.broadcast(dealt) if sum(r["count"] for r in counts) <= SMALL else dealt


def _mixed(docs: DataFrame, sizes: DataFrame, shares: DataFrame, shards: int, seed: int) -> DataFrame:
    """doc and shard: a row per copy that the mix takes, in the order of shards and shuffled within each."""
    rows = docs.select(F.struct("*").alias("doc"), "source", F.xxhash64(F.lit(seed), "doc_id").alias("place"), F.coalesce(F.col("text").rlike(WORD), F.lit(False)).alias("filled"))
    copies = with_copies(rows, word_count("doc.text"), shares, seed).where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    same = F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("b")) & (F.col("copy") == F.col("c"))
    # A shard is a range of the order, so that a large one spreads over several tasks.
    order = [F.col("shard"), F.xxhash64(F.lit(seed + 3), "place", "copy")]
    return copies.join(deal_blocks(sizes, shares, shards, seed), same).repartitionByRange(*order).sortWithinPartitions(*order).select("doc", "shard")


def mix_sources(docs: DataFrame, shards: int = 8, seed: int = 7) -> DataFrame:
    """The mixed documents with their own columns, a row per copy, dealt over shards and shuffled within each.

    Size counts runs of anything but white space; a missing or empty text has none and is never taken.
    A missing source is a source of its own.
    """
    sizes = document_sizes(docs, seed)
    return _mixed(docs, sizes, source_shares(sizes, seed), shards, seed).select("doc.*")


def mix_report(docs: DataFrame, shards: int = 8, seed: int = 7) -> DataFrame:
    """Write the mix, a folder per shard, and count in it how many words it holds of each document.

    Every row of ``docs`` has a row: doc_id, its size, its source's size and target, and the words taken of it.
    """
    docs, sizes = docs.select("doc_id", "text", "source"), document_sizes(docs, seed)
    shares, path = source_shares(sizes, seed), new_folder(docs.sparkSession, "mixed-shards")
    _mixed(docs, sizes, shares, shards, seed).select("doc.*", "shard").write.partitionBy("shard").option("compression", "zstd").parquet(path)
    mixed = docs.sparkSession.read.schema("doc_id " + docs.schema["doc_id"].dataType.simpleString() + ", text string, source string").parquet(path)
    held = mixed.select("doc_id", "source", word_count("text").alias("size"), F.lit(0).alias("rows"), F.lit(1).alias("copies"))
    both = held.unionByName(sizes.select("doc_id", "source", "size", F.lit(1).alias("rows"), F.lit(0).alias("copies")))
    counted = both.groupBy("doc_id", "source", "size").agg(F.sum("rows").alias("rows"), F.sum("copies").alias("copies"))
    # Repeated rows are taken alike.
    taken = (F.col("size") * F.col("copies") / F.col("rows")).cast("long").alias("taken")
    each = counted.join(F.broadcast(shares), F.col("source").eqNullSafe(F.col("of"))).withColumn("row", F.explode(F.sequence(F.lit(1), "rows")))
    return each.select("doc_id", "size", "source_size", "target", taken)
