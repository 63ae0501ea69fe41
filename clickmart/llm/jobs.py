"""Runnable document jobs: each takes (spark, tables_dir) and returns its result.

``tables_dir`` holds the tables ``documents``, ``labels``, ``pages``, ``benchmark`` and
``embeddings`` as Parquet. Every job reads its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.llm import (
    decontamination, host_rules, line_dedup, mixing, near_duplicates, packing, quality_classifier, secret_scan,
    substring_dedup, toxicity, vector_codes, warc)
from clickmart.llm.labels import fold, training_labels
from clickmart.sources.tables import table_path

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score per document; one fifth of the labels is held out from training."""
    documents = _table(spark, tables_dir, "documents")
    held_out = fold("doc_id", 5) == 0
    labels = training_labels(_table(spark, tables_dir, "labels"), "quality", held_out)
    model = quality_classifier.fit_quality(documents, labels)
    return quality_classifier.score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and toxic passages per document; one third of the labels is held out."""
    documents = _table(spark, tables_dir, "documents")
    held_out = fold("doc_id", 3) == 1
    labels = training_labels(_table(spark, tables_dir, "labels"), "toxic", held_out)
    return toxicity.score_toxicity(documents, labels).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"), "passages")


def judge_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts per document and whether it is kept, given its host's record."""
    judged = host_rules.judge_documents(_table(spark, tables_dir, "documents"), host="source")
    return judged.select("doc_id", *host_rules.COUNTS, "base_failed", "kept", "host_rate")


def drop_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without passages of three or more lines that stand in an earlier document."""
    return line_dedup.drop_repeated_lines(_table(spark, tables_dir, "documents"))


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it they hold."""
    return decontamination.find_leaks(_table(spark, tables_dir, "documents"),
                                      _table(spark, tables_dir, "benchmark"))


def drop_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document once strings of 400 repeated bytes are gone."""
    trimmed = substring_dedup.drop_repeated_strings(_table(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["begin"])
    return trimmed.select("doc_id", (F.length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                          F.size("removed").cast("long").alias("n_spans"),
                          F.sha2("kept", 256).alias("kept_sha256"))


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets per document: counts by kind, where they stand, and a digest of the base kinds."""
    found = secret_scan.find_secrets(_table(spark, tables_dir, "documents"))
    base = len(secret_scan.BASE_RULES)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *(count(rule.kind).alias(f"n_{rule.kind}") for rule in secret_scan.BASE_RULES),
        F.sha2(secret_scan.spans_text(F.filter("spans", lambda s: s["order"] < base)), 256).alias("base_sha256"),
        secret_scan.spans_text(F.col("spans")).alias("spans"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to WARC archives and list the records found on reading them back."""
    return warc.archive_pages(_table(spark, tables_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's pieces and their places in training sequences of 1024 tokens.

    The tokenizer's files lie in the folder that ``TOKENIZER_DIR`` names.
    """
    return packing.pack_documents(_table(spark, tables_dir, "documents"), os.environ["TOKENIZER_DIR"])


def join_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of each document and how many documents it is linked to."""
    return near_duplicates.join_near_duplicates(_table(spark, tables_dir, "documents"))


def compress_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding as the numbers of its parts' nearest codebook entries, with the error made."""
    return vector_codes.compress_vectors(_table(spark, tables_dir, "embeddings"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which sources have set weights."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents"))
