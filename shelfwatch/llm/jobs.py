"""Runnable jobs over web text: each reads whole tables from a data folder.

The folder holds one Parquet table per input: ``documents``, ``labels``,
``benchmark``, ``pages`` and ``embeddings``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm import (decontamination, hard_negatives, host_rules, lm_score, mixing, quality, ranked_search, secret_scan, simhash,
                            substring_dedup, suffix_dedup, url_filter, warc)
from shelfwatch.session import fresh_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strings of 100 bytes that the corpus has earlier, removed from every document."""
    return suffix_dedup.remove_repeats(table(spark, data_dir, "documents"), length=100)


def host_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality rules on every document and its host."""
    return host_rules.judge(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 20 words that the corpus has earlier, removed from every document."""
    return substring_dedup.remove_repeats(table(spark, data_dir, "documents"), length=20)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items in documents, up to a fifth of their words edited."""
    return decontamination.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    return quality.classify(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """The places of secrets in every document."""
    return secret_scan.report(table(spark, data_dir, "documents"))


def mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes of every document."""
    return mixing.mix_sizes(table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to allow or block every page, by its URL."""
    return url_filter.judge(table(spark, data_dir, "pages"))


def text_likelihoods(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """The log probability of every document under a word and a subword model.

    ``vocabulary`` is a sentencepiece model; by default the one in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return lm_score.score(table(spark, data_dir, "documents"), vocabulary)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"), words=4, distance=4)


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector. A seventh of the labels is shifted by one first, as noise to mine through."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = hard_negatives.integer_rows(table(spark, data_dir, "embeddings").withColumn("label", label))
    return hard_negatives.mine(rows, rows.where(F.col("vec_id") % 100 == 0))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), k=50)


def archived_pages(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write all pages as WARC files to a new folder and return what the files hold."""
    path = output or fresh_path(spark, "warc")
    warc.write_archives(table(spark, data_dir, "pages"), path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
