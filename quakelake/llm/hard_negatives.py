"""Hard negatives for contrastive training: vectors of another label that score almost like a positive.

Exact search by inner product, with pruning by length and by single coordinates. Vectors
lie in buckets of similar length. An anchor's few largest coordinates each leave a range
in which the same coordinate of a good partner must lie; the bucket's sorted coordinate
lists give the vectors in these ranges, and only those in all of them are multiplied out.
Anchors are broadcast in blocks of bounded size, so the vectors themselves are shuffled once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quakelake.llm.storage import new_folder

#: Components that a block of broadcast anchors holds at most (32 MB).
BLOCK_CELLS = 1 << 22
#: Vectors in a bucket, and anchors that are compared with it at once.
BUCKET, AT_ONCE = 2048, 256
#: Coordinates of an anchor that prune, and the share of a bucket beyond which pruning does not pay.
FOCUS, WORTHWHILE = 3, 0.25

FOUND = "anchor long, slot int, vec_id long, score long"
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def scaled(vectors: list, scale: int, width: int) -> np.ndarray:
    """Whole-number components floor(scale * x) as rows of one width; missing ones are 0."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        part = np.asarray(vector, np.float64)[:width]
        row[: len(part)] = np.floor(scale * part)
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, as Python integers where doubles would round."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[-1] < 2**50:
        return a @ b.T
    whole = np.frompyfunc(int, 1, 1)
    return whole(a) @ whole(b).T


def units(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors scaled to length 1, and their lengths; a zero vector stays as it is."""
    lengths = np.linalg.norm(vectors, axis=1)
    return vectors / np.where(lengths > 0, lengths, 1)[:, None], lengths


class Bucket:
    """Vectors of similar length with a sorted list of each coordinate, made when first asked for."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.unit, lengths = units(vectors)
        self.longest = lengths.max(initial=0)
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def sorted_list(self, coordinate: int) -> tuple[np.ndarray, np.ndarray]:
        if coordinate not in self.lists:
            order = np.argsort(self.unit[:, coordinate])
            self.lists[coordinate] = order, self.unit[order, coordinate]
        return self.lists[coordinate]

    def candidates(self, focus: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray | None:
        """Members whose focus coordinates all lie in their ranges, or None where too many do in each."""
        spans = []
        for f, least, most in zip(focus, low, high):
            order, values = self.sorted_list(f)
            spans.append((np.searchsorted(values, least), np.searchsorted(values, most, "right"), order))
        start, end, order = min(spans, key=lambda s: s[1] - s[0])
        if end - start > WORTHWHILE * len(self.ids):
            return None
        at = order[start:end]
        inside = (self.unit[np.ix_(at, focus)] >= low) & (self.unit[np.ix_(at, focus)] <= high)
        return at[inside.all(axis=1)]


@dataclass
class Anchors:
    """A block of anchors. Each has one or more slots: ranges of scores in which it looks for its best partners."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool

    def __post_init__(self):
        self.unit, self.lengths = units(self.vectors)
        self.focus = np.argsort(-np.abs(self.unit), axis=1)[:, :FOCUS]


def scores_above(anchors: Anchors, rows: np.ndarray, least: np.ndarray, bucket: Bucket) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(anchor, member, score) of pairs in the bucket that may score at least so much; no such pair is left out."""
    reach = anchors.lengths[rows] * bucket.longest
    rows, least, reach = (x[least <= reach * (1 + 1e-9)] for x in (rows, least, reach))
    prunes = (least > 0) & (reach > 0)
    whole = list(rows[~prunes])
    cosine = np.clip(least[prunes].astype(float) / reach[prunes], 0, 1)
    angle = np.arccos(cosine)[:, None]
    focus = anchors.focus[rows[prunes]]
    own = np.arccos(np.clip(np.take_along_axis(anchors.unit[rows[prunes]], focus, 1), -1, 1))
    # A margin covers the rounding of angles; near 0 they are least exact.
    low, high = np.cos(np.minimum(np.pi, own + angle)) - 1e-7, np.cos(np.maximum(0, own - angle)) + 1e-7
    for i, row in enumerate(rows[prunes]):
        at = bucket.candidates(focus[i], low[i], high[i])
        if at is None:
            whole.append(row)
        elif len(at):
            yield np.full(len(at), row), at, products(anchors.vectors[row : row + 1], bucket.vectors[at])[0]
    if whole:
        whole = np.array(whole)
        scores = products(anchors.vectors[whole], bucket.vectors)
        a, at = np.nonzero(scores >= anchors.low[whole].min(axis=1)[:, None])
        yield whole[a], at, scores[a, at]


class Best:
    """The best partners of each slot so far: higher scores first, then smaller ids."""

    def __init__(self, anchors: Anchors, most: int):
        self.anchors, self.most = anchors, most
        self.low = anchors.low
        self.slots, self.ids, self.scores = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, anchors.low.dtype)

    def visit(self, bucket: Bucket) -> None:
        """Take in a bucket. Once a slot is full, only scores that reach its last one are looked for."""
        anchors, n_slots = self.anchors, self.low.shape[1]
        for i in range(0, len(anchors.ids), AT_ONCE):
            rows = np.arange(i, min(i + AT_ONCE, len(anchors.ids)))
            found = [(self.slots, self.ids, self.scores)]
            for a, at, scores in scores_above(anchors, rows, self.low[rows].min(axis=1), bucket):
                fits = ((bucket.labels[at] == anchors.labels[a]) == anchors.same_label) & (bucket.ids[at] != anchors.ids[a])
                a, at, scores = a[fits], at[fits], scores[fits]
                for slot in range(n_slots):
                    inside = (scores >= self.low[a, slot]) & (scores <= anchors.high[a, slot])
                    found.append((a[inside] * n_slots + slot, bucket.ids[at[inside]], scores[inside]))
            if sum(len(f[0]) for f in found[1:]):
                self.keep_best(*(np.concatenate(x) for x in zip(*found)))

    def keep_best(self, slots: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        order = np.lexsort((ids, -scores, slots))
        slots, ids, scores = slots[order], ids[order], scores[order]
        rank = np.arange(len(slots)) - np.searchsorted(slots, slots)
        last = rank == self.most - 1
        self.low.ravel()[slots[last]] = scores[last]
        kept = rank < self.most
        self.slots, self.ids, self.scores = slots[kept], ids[kept], scores[kept]


def search(index: DataFrame, anchors: Anchors, scale: int, most: int) -> DataFrame:
    """The best partners of every slot of a block of anchors among all vectors, as (anchor, slot, vec_id, score, rank)."""
    shared = index.sparkSession.sparkContext.broadcast(anchors)

    def visit(batches):
        own = shared.value
        best = Best(Anchors(own.ids, own.labels, own.vectors, own.low.copy(), own.high, own.same_label), most)
        for batch in batches:
            for i in range(0, len(batch), BUCKET):
                rows = batch.iloc[i : i + BUCKET]
                best.visit(Bucket(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), scaled(rows["embedding"], scale, own.vectors.shape[1])))
        n_slots = own.low.shape[1]
        # Scores beyond the range of a long are cut to it.
        scores = [int(min(max(s, -(2**63)), 2**63 - 1)) for s in best.scores]
        yield pd.DataFrame({"anchor": own.ids[best.slots // n_slots], "slot": best.slots % n_slots, "vec_id": best.ids, "score": np.array(scores, np.int64)})

    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id")
    found = index.select("vec_id", "label", "embedding").mapInPandas(visit, FOUND)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def write_index(vectors: DataFrame) -> DataFrame:
    """One row per vec_id, each file's longest vectors first; see mine for the rows that take no part."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    rows = usable.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.label", "row.embedding")
    length = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    path = new_folder(vectors.sparkSession, "vector-index")
    rows.sortWithinPartitions(length.desc()).write.parquet(path)
    return vectors.sparkSession.read.parquet(path)


def blocks(anchors: DataFrame) -> Iterator[list]:
    """Rows in lists of bounded size, fetched one partition at a time."""
    block, cells = [], 0
    for row in anchors.toLocalIterator():
        block.append(row)
        cells += len(row["embedding"])
        if cells >= BLOCK_CELLS:
            yield block
            block, cells = [], 0
    if block:
        yield block


def mine(vectors: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """For each anchor and each of its best positives, the best-scoring vectors of other labels that stay below the positive.

    ``vectors`` has vec_id, embedding and label. A score is the inner product of the
    components floor(scale * x); higher ones come first, ties by smaller vec_id. Positives
    are the first other vectors of the anchor's label. A negative scores no more than the
    positive and at least ``least_percent`` of it, so a positive below 0 has none.

    Rows without label, vec_id or vector, or with a component that is missing or not finite,
    take no part. Of rows that share a vec_id, the one with the least label and vector counts.
    A shorter vector ends in zeros. A positive's score beyond the range of a long is cut to it.
    An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    index, path, written = write_index(vectors), new_folder(spark, "hard-negatives"), False
    for block in blocks(index.where(is_anchor)):
        ids, labels = np.array([r["vec_id"] for r in block]), np.array([r["label"] for r in block])
        matrix = scaled([r["embedding"] for r in block], scale, max(len(r["embedding"]) for r in block))
        everything = np.full((len(ids), 1), np.inf)
        near = search(index, Anchors(ids, labels, matrix, -everything, everything, True), scale, positives).collect()
        # Slots without a positive hold an empty range.
        at, low, high = {v: i for i, v in enumerate(ids.tolist())}, np.full((len(ids), positives), np.inf), np.full((len(ids), positives), -np.inf)
        if any(abs(r["score"]) >= 2**50 for r in near):
            low, high = low.astype(object), high.astype(object)
        for r in near:
            cell = at[r["anchor"]], r["rank"] - 1
            low[cell], high[cell] = -(-least_percent * r["score"] // 100), r["score"]
        chosen = spark.createDataFrame([(r["anchor"], r["rank"] - 1, r["vec_id"], r["score"]) for r in near], "anchor long, slot int, positive_id long, positive_score long")
        found = search(index, Anchors(ids, labels, matrix, low, high, False), scale, negatives).join(chosen, ["anchor", "slot"])
        result = found.select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
        result.write.mode("append").parquet(path)
        written = True
    return spark.read.schema(RESULT).parquet(path) if written else spark.createDataFrame([], RESULT)
