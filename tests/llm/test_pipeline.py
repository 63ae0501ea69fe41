"""The corpus pipeline end to end, and each stage on tables it must not stumble over."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clickmart.llm import jobs


def test_stages_keep_the_columns_of_documents(spark, medium_dir):
    docs = spark.read.parquet(os.path.join(medium_dir, "documents.parquet"))
    kept = docs
    for name, apply in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stage(apply(spark, kept, medium_dir), "stage")
        assert kept.dtypes == docs.dtypes, name
    assert 0.5 * docs.count() < kept.count() < docs.count()
    packed = corpus_pipeline.pack(spark, kept, medium_dir)
    assert packed.select("doc_id").distinct().count() == kept.count()


@pytest.mark.parametrize("name, apply", corpus_pipeline.STAGES)
def test_odd_and_empty_tables(spark, small_dir, name, apply):
    rows = [(None, None, None, None, None), (None, "a b c d e f", "en", None, 11), (1, "", "en", "s", 0),
            (1, "", "en", "s", 0), (2, "a\nb\nc\nd", "en", "s", 7), (3, "a\nb\nc\nd", None, "s", 7), (4, "w " * 60_000, "en", "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert apply(spark, docs, small_dir).count() > 0
    assert apply(spark, docs.limit(0), small_dir).count() == 0


def test_line_dedup_drops_only_what_became_empty(spark, small_dir):
    rows = [(2, "a\nb\nc\nd", 7), (3, "a\nb\nc\nd", 7), (4, "", 0), (5, None, None), (6, "x\na\nb\nc", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    got = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.drop_repeated_lines(spark, docs, small_dir).collect()}
    assert got == {2: ("a\nb\nc\nd", 7), 4: ("", 0), 5: (None, None), 6: ("x", 1)}


CLEAN = "a walk along the river takes about two hours and ends at the old mill"


def with_shared_ids(docs, bad: str):
    """``docs`` and rows with ids NULL, -1 and -1 again, of which only those with the text ``bad`` are to go."""
    rows = [(None, bad), (None, CLEAN), (None, None), (-1, bad), (-1, CLEAN)]
    return docs.select("doc_id", "text").unionByName(docs.sparkSession.createDataFrame(rows, "doc_id long, text string"))


def kept_of_shared_ids(kept) -> list:
    return sorted(((r.doc_id, r.text) for r in kept.where("doc_id is null or doc_id = -1").collect()), key=str)


def test_toxic_text_leaves_others_under_its_id(spark, medium_dir):
    docs = spark.read.parquet(os.path.join(medium_dir, "documents.parquet"))
    worst = jobs.score_toxicity(spark, medium_dir).orderBy(F.desc("score"), "doc_id").first().doc_id
    docs = with_shared_ids(docs, docs.where(F.col("doc_id") == worst).first().text)
    kept = corpus_pipeline.drop_toxic(spark, docs, medium_dir)
    assert kept_of_shared_ids(kept) == [(-1, CLEAN), (None, CLEAN), (None, None)]


def test_benchmark_leak_leaves_others_under_its_id(spark, small_dir):
    items = spark.read.parquet(os.path.join(small_dir, "benchmark.parquet"))
    item = items.orderBy(F.desc(F.length("text")), "item_id").first().text
    docs = with_shared_ids(spark.createDataFrame([(1, CLEAN)], "doc_id long, text string"), item)
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, small_dir)
    assert kept_of_shared_ids(kept) == [(-1, CLEAN), (None, CLEAN), (None, None)]


def test_one_row_stays_of_each_group_of_near_duplicates(spark, small_dir):
    texts = [" ".join(f"{name}{k}" for k in range(60)) for name in ("oak", "elm", "ash", "fir")]
    near = [text + " more" for text in texts]
    rows = [(None, texts[0])] * 3 + [(None, near[0])]                # no ids at all
    rows += [(5, texts[1]), (5, texts[1]), (5, near[1])]             # one id
    rows += [(None, texts[2]), (9, near[2]), (7, texts[2]), (7, near[2])]
    rows += [(5, texts[3]), (None, "quite another text")]            # alone, under ids of others
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [(r.doc_id, r.text.split()[0]) for r in corpus_pipeline.drop_near_duplicates(spark, docs, small_dir).collect()]
    assert sorted(kept, key=str) == [(5, "elm0"), (5, "fir0"), (7, "ash0"), (None, "oak0"), (None, "quite")]
