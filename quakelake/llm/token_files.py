"""Tokenized documents as Parquet: one list of token ids per document, in document order.

Ids and counts are delta or dictionary encoded, row groups are small enough to skip, and
page indexes let a reader fetch single documents or only the columns beside the ids.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Characters of text that are encoded at once, to bound memory.
AT_ONCE = 4 << 20
#: Words whose ids a task remembers, to bound memory; beyond that it starts anew, which changes no result.
KNOWN_WORDS = 300_000
#: Words that the tokenizer encodes at once; what it returns takes far more memory than their ids.
WORDS_AT_ONCE = 5000
WRITER = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "compression": "zstd",
}


@lru_cache(maxsize=1)
def load_tokenizer(definition: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(definition)


class WordEncoder:
    """Ids of whole texts from the ids of their words, each of which is encoded once.

    This holds for tokenizers that read capitals as small letters, drop white space, never join
    what stands on both sides of it, and always part a letter or digit from punctuation behind
    it. Only ASCII characters are treated so here; the tokenizer sees all others as they are.
    Special tokens are case-sensitive and hold punctuation, so texts with "<|" are only split at spaces.
    """

    def __init__(self, definition: str, end_id: int):
        self.tokenizer = load_tokenizer(definition)
        self.end = np.array([end_id], np.int32).tobytes()
        self.known: dict[str, bytes] = {}

    def word_ids(self, words: list[str]) -> list[bytes]:
        """The ids of different words, as bytes."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        for i in range(0, len(new), WORDS_AT_ONCE):
            some = new[i : i + WORDS_AT_ONCE]
            found = self.tokenizer.encode_batch_fast(some, add_special_tokens=False)
            self.known.update(zip(some, (np.array(e.ids, np.int32).tobytes() for e in found)))
        return [self.known[w] for w in words]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, each text with the end id behind it, and how many each has."""
        texts = pc.fill_null(texts, "")
        parted = pc.replace_substring_regex(pc.ascii_lower(texts), r"([a-z0-9])([!-/:-@\[-`{-~])", r"\1 \2")
        split = pc.ascii_split_whitespace(pc.if_else(pc.match_substring(texts, "<|"), texts, parted))
        words = split.flatten().dictionary_encode()
        ids = [*self.word_ids(words.dictionary.to_pylist()), self.end]
        sizes = np.array([len(i) // 4 for i in ids], np.int64)
        # The end id stands behind the last word of each text.
        ends = split.offsets.to_numpy()[1:]
        order = np.insert(words.indices.to_numpy(), ends, len(ids) - 1)
        counts = sizes[order]
        before = np.cumsum(counts) - counts
        at = np.repeat((np.cumsum(sizes) - sizes)[order] - before, counts) + np.arange(counts.sum())
        per_text = np.diff(np.append(0, (before + counts)[ends + np.arange(len(ends))]))
        return np.frombuffer(b"".join(ids), np.int32)[at], per_text


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch in pieces of bounded text, of one row at least."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(sizes):
        end = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + AT_ONCE, "right")))
        yield batch.slice(start, end - start)
        start = end


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1) -> None:
    """Encode text and write doc_id, part, start_in_part, n_tokens and ids, sorted by doc_id over all files.

    A missing text is written as an empty one, with the end id alone. The text of a special token
    gives that token's id. Rows that share a doc_id are all written, next to each other; rows
    without one come first.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches):
        encoder, part, start = WordEncoder(shared.value, end_id), TaskContext.get().partitionId(), 0
        for rows in (piece for batch in batches for piece in slices(batch)):
            ids, counts = encoder.encode(rows.column("text"))
            ends = np.cumsum(counts)
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids))
            columns = [rows.column("doc_id"), pa.array(np.full(len(counts), part, np.int32)), pa.array(start + ends - counts), pa.array(counts), lists]
            start += int(ends[-1])
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "part", "start_in_part", "n_tokens", "ids"])

    order = [F.col("doc_id"), F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    kind = docs.schema["doc_id"].dataType.simpleString()
    encoded = ordered.mapInArrow(encode, f"doc_id {kind}, part int, start_in_part long, n_tokens long, ids array<int>")
    encoded.write.options(**WRITER).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The files' rows with start: the number of ids in all documents before, over all files."""
    rows = spark.read.parquet(path)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    # One small row per written file.
    before = parts.select("part", F.expr("sum(part_tokens) over (order by part) - part_tokens").alias("before_part"))
    return rows.join(F.broadcast(before), "part").withColumn("start", F.col("before_part") + F.col("start_in_part")).drop("before_part")


def ids_crc32(ids: pd.Series) -> pd.Series:
    """Unsigned CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return ids.map(lambda x: zlib.crc32(np.asarray(x).astype("<u4").tobytes()))


def token_digest(spark: SparkSession, path: str) -> DataFrame:
    """Per document in the files: where its ids start, how many they are and their checksum."""
    checksum = F.pandas_udf(ids_crc32, "long")
    return read_token_files(spark, path).select("doc_id", "start", F.size("ids").cast("long").alias("n_tokens"), checksum("ids").alias("ids_crc32"))
