"""Corpus jobs over a folder of tables: documents, benchmark, pages and labels."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelake.llm import decontaminate, filter_audit, host_reputation, language_id, ngram_join, passages, personal_data, quality_rules, secret_scan, source_mix, token_files
from quakelake.llm.storage import new_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones."""
    return language_id.language_report(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share at least four fifths of their five-word shingles."""
    return ngram_join.near_duplicates(_table(spark, folder, "documents"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Write a mix of all sources in shards; how many words of each document it holds."""
    return source_mix.mix_report(_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that also stand in a benchmark item."""
    return decontaminate.contamination_report(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each page by its URL; a page labelled as poor or toxic counts against its host."""
    pages, labels = _table(spark, folder, "pages"), _table(spark, folder, "labels")
    outcomes = pages.join(labels, F.col("page_id") == F.col("doc_id")).select("url", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    return host_reputation.judge_urls(pages, outcomes)


def token_file_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to Parquet files and describe what they hold."""
    path = new_folder(spark, "token-ids")
    token_files.write_token_files(_table(spark, folder, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return token_files.token_digest(spark, path)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are good enough to keep, by fixed limits and by what labelled documents show."""
    return quality_rules.judge_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data or credentials."""
    return personal_data.find_personal_data(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats passages of earlier ones."""
    return passages.removal_report(_table(spark, folder, "documents"))


def filter_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove of each language, in every order of them."""
    return filter_audit.audit(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials."""
    return secret_scan.secret_report(_table(spark, folder, "documents"))
