"""From raw documents to packed training sequences.

Each stage takes the documents its predecessor kept and returns those it keeps, written as
Parquet in between; the last returns where every piece of text goes. Run it all with
``run(spark, tables_dir)``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.llm import decontamination, line_dedup, near_duplicates, packing, toxicity
from clickmart.llm.jobs import TOXICITY_THRESHOLD
from clickmart.llm.labels import fold, training_labels
from clickmart.sources.tables import stage, table_path


def _without(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents that are not among the rejected (doc_id, text_key).

    The key is a hash of the text: ids can be NULL or repeated, and other texts under the
    same id stay.
    """
    rejected = rejected.select(F.col("doc_id").alias("rejected_id"), F.col("text_key").alias("rejected_text"))
    same = (documents["doc_id"].eqNullSafe(F.col("rejected_id"))
            & (F.xxhash64(documents["text"]) == F.col("rejected_text")))
    return documents.join(rejected, same, "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a significant toxic passage, as learned from the labels."""
    labels = training_labels(spark.read.parquet(table_path(sf_dir, "labels")), "toxic", fold("doc_id", 3) == 1)
    scored = toxicity.score_toxicity(docs.withColumn("text_key", F.xxhash64("text")), labels, carried=("text_key",))
    return _without(docs, scored.where(F.col("score") >= TOXICITY_THRESHOLD))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages of three or more lines that an earlier document holds.

    Documents of which no word is left are dropped; ones that had none before stay.
    """
    trimmed = line_dedup.drop_repeated_lines(docs.withColumn("n_chars", F.struct("n_chars", F.length("text").alias("before"))))
    length = F.length("text")
    emptied = (length < F.col("n_chars.before")) & ~F.col("text").rlike(r"\S")
    changed = F.when(length < F.col("n_chars.before"), length.cast("long")).otherwise(F.col("n_chars.n_chars"))
    return trimmed.where(~F.coalesce(emptied, F.lit(False))).withColumn("n_chars", changed)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the smallest id, NULL only if there is no other.

    Rows are numbered for this, so that ones with a NULL or repeated id are told apart.
    """
    rows = stage(docs.withColumn("row", F.monotonically_increasing_id()), "numbered-documents")
    classes = near_duplicates.join_near_duplicates(rows.select(F.col("row").alias("doc_id"), "text"))
    linked = stage(classes.where("n_links > 0").select(F.col("doc_id").alias("row"), "class_id")
                          .join(rows.select("row", "doc_id"), "row"), "linked-documents")
    kept = linked.groupBy("class_id").agg(
        F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row")).alias("first")).select("first.row")
    return rows.join(linked.join(kept, "row", "left_anti").select("row"), "row", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    keyed = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_key")).alias("doc_id"), "text")
    leaks = decontamination.find_leaks(keyed, spark.read.parquet(table_path(sf_dir, "benchmark")))
    return _without(docs, leaks.select("doc_id.*"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and place their pieces in training sequences."""
    return packing.pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
