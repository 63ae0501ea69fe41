"""Quality and toxicity scores: held-out accuracy, and the parts against direct versions.

The texts and the insults in them are made up.
"""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickmart.llm import jobs
from clickmart.llm.labels import fit_curve, training_labels
from clickmart.llm.quality_classifier import descend, fit_quality, score_quality
from clickmart.llm.textarrays import text_blocks
from clickmart.llm.toxicity import (CONFIDENCE, LEAST_SCORE, PRIOR_DOCUMENTS, _tokens, maximal_segments, score_toxicity,
                                    token_scores)


def accuracy(spark, tables_dir: str, job, label: str) -> float:
    labels = spark.read.parquet(os.path.join(tables_dir, "labels.parquet"))
    held_out = job(spark, tables_dir).where("held_out").join(labels, "doc_id")
    return held_out.agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0]


def test_held_out_accuracy(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.1")
    assert accuracy(spark, tables_dir, jobs.score_quality, "quality") > 0.98
    labels = spark.read.parquet(os.path.join(tables_dir, "labels.parquet"))
    toxic = jobs.score_toxicity(spark, tables_dir).where("held_out").join(labels, "doc_id")
    flagged = {r.toxic: r.share for r in toxic.groupBy("toxic").agg(F.avg("predicted").alias("share")).collect()}
    assert flagged[1] > 0.75 and flagged[0] < 0.01


def test_token_scores_equal_a_direct_count(spark):
    """Scores of whole words, on made-up documents of distinct three-letter words."""
    rng = random.Random(5)
    words = ["bad", "vil", "sun", "sea", "sky", "oak"]
    labels = [int(k % 3 == 0) for k in range(300)]
    sets = [{w for w in words if rng.random() < ((0.8 if y else 0.05) if w in words[:2] else 0.4)} for y in labels]
    docs = spark.createDataFrame([(k, " ".join(s)) for k, s in enumerate(sets)], "doc_id long, text string")
    scores = token_scores(docs.repartition(3), spark.createDataFrame(list(enumerate(labels)), "doc_id long, label int"))
    for word in words:
        held = [y for s, y in zip(sets, labels) if word in s]
        prior = PRIOR_DOCUMENTS * (len(held) + 1) / (len(sets) + 1)
        yes, no = held.count(1) + prior, held.count(0) + prior
        seen, z = yes + no, CONFIDENCE
        share = (yes / seen + z * z / 2 / seen - z * math.sqrt(yes * no / seen ** 3 + z * z / 4 / seen ** 2)) / (1 + z * z / seen)
        usual = (labels.count(1) + PRIOR_DOCUMENTS) / (labels.count(0) + PRIOR_DOCUMENTS)
        score = math.log(share / (1 - share) / usual)
        block = next(text_blocks(pa.array([word])))[2]
        assert scores[_tokens(block)[1][0, 0]] == pytest.approx(score if score > LEAST_SCORE else 0, abs=1e-5)
    assert np.count_nonzero(scores) == 2


def test_segments_are_maximal():
    """Against the definition: repeatedly take the best stretch and search on both sides."""
    def best(values: list[float], begin: int) -> list[tuple[int, int]]:
        sums = [(round(sum(values[a:b]), 9), a - b, a, b) for a in range(len(values)) for b in range(a + 1, len(values) + 1)]
        if not sums or max(sums)[0] <= 0:
            return []
        total, _, a, b = max(sums, key=lambda s: (s[0], s[1]))
        return best(values[:a], begin) + [(begin + a, begin + b - 1)] + best(values[b:], begin + b)

    rng = random.Random(8)
    for _ in range(200):
        values = [rng.choice([-0.5, -0.5, rng.uniform(0.1, 2)]) for _ in range(12)]
        hits = [k for k, v in enumerate(values) if v > 0]
        got = maximal_segments(np.array(hits, dtype=int), np.array([values[k] for k in hits]), 0.5)
        assert [(a, b) for a, b, _ in got] == best(values, 0)
        assert all(abs(s - sum(values[a:b + 1])) < 1e-9 for a, b, s in got)


def test_descent_separates_and_curve_is_monotone():
    vectors = [(np.array([k % 2, 2]), np.array([0.8, 0.6])) for k in range(40)]
    signs = np.array([1.0 if k % 2 else -1.0 for k in range(40)])
    weights = descend(vectors, signs, 3)
    assert all(s * (weights[at] @ v) > 0.5 for (at, v), s in zip(vectors, signs))
    slope, offset = fit_curve(np.array([-1.0, 1.0] * 20), np.array([False, True] * 20))
    assert slope > 0 and abs(offset) < 0.5


@pytest.mark.parametrize("values", [[], [1, 1], [0, 1, None, 0]])
def test_odd_labels_and_texts(spark, values):
    texts = [(1, "good words here"), (2, None), (3, ""), (None, "x"), (4, "bad " * 50_000), (4, "bad")]
    docs = spark.createDataFrame([(*t, "z") for t in texts], "doc_id long, text string, label string")
    labels = training_labels(spark.createDataFrame([(k + 1, v) for k, v in enumerate(values)], "doc_id long, y int"), "y", F.lit(False))
    for scored in (score_quality(docs, fit_quality(docs, labels)), score_toxicity(docs, labels)):
        scores = [r.score for r in scored.collect()]
        assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores)
    assert score_toxicity(docs.limit(0), labels).count() == 0
