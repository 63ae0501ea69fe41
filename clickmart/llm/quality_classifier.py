"""Quality classifier: a support vector machine over Naive Bayes features.

A document is described by which n-grams it holds: byte trigrams, which show symbols,
capitals and markup in any language, and how large a share of its words and word trigrams
are repeats. Each n-gram indicator is scaled by its log-count ratio between good and bad
labelled documents, the document's vector is brought to length one, and a linear
hinge-loss model is fitted by dual coordinate descent. A logistic curve fitted on part of
the sample turns margins into scores.

The log-count ratios come from every training row (see ``labels.TRAINING_ROWS``). The hinge-loss fit uses a
sample of about ``SAMPLE_ROWS`` of them, chosen by a hash of the id. The model is two
arrays of ``2**FEATURE_BITS`` numbers, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.labels import fit_curve, sampled
from clickmart.llm.textarrays import TextBlock, mix, ngrams, repeated_in_rows, text_blocks
from clickmart.sources.tables import stage

FEATURE_BITS = 18
SAMPLE_ROWS = 8000
PENALTY = 1.0
EPOCHS = 20


def features(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, feature) pairs of a block, ordered by row."""
    shift = np.uint64(64 - FEATURE_BITS)
    data = block.data.astype(np.uint32)
    row = np.repeat(np.arange(block.rows, dtype=np.int64), np.diff(block.starts))
    trigram = data[:-2] | (data[1:-1] << np.uint32(8)) | (data[2:] << np.uint32(16))
    inside = row[:-2] == row[2:]
    spread = (trigram[inside] * np.uint32(2654435761)) >> np.uint32(32 - FEATURE_BITS)
    found = [(row[:-2][inside] << FEATURE_BITS) | spread]
    words = block.words()
    hashes = block.hashes(words.begin, words.end)
    for n in (1, 3):
        grams, at = ngrams(hashes, words.row, n)
        of = words.row[at]
        _, again = repeated_in_rows(grams, of)
        total = np.bincount(of, minlength=block.rows)
        tenths = np.bincount(of[again], minlength=block.rows) * 10 // np.maximum(total, 1)
        tenths[total == 0] = 11
        spread = mix((tenths + 1000 * n).astype(np.uint64)) >> shift
        found.append((np.arange(block.rows) << FEATURE_BITS) | spread.astype(np.int64))
    keys = np.sort(np.concatenate(found))
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    return keys >> FEATURE_BITS, keys & ((1 << FEATURE_BITS) - 1)


@dataclass(frozen=True)
class QualityModel:
    """Log-count ratios, fitted weights (ratios included), and the score curve."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    offset: float

    def score(self, block: TextBlock) -> np.ndarray:
        """A score from 0 (bad) to 1 (good) per text."""
        row, feature = features(block)
        total = np.bincount(row, self.weights[feature], minlength=block.rows)
        length = np.sqrt(np.bincount(row, self.ratios[feature] ** 2, minlength=block.rows))
        margin = total / np.maximum(length, 1e-9)
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30)))


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Feature counts of a task by class, and the feature lists of sampled documents."""
    counts = np.zeros((2, 1 << FEATURE_BITS), dtype=np.int64)
    documents = np.zeros(2, dtype=np.int64)
    schema = pa.schema([("feature", pa.int32()), ("bad", pa.int64()), ("good", pa.int64()),
                        ("doc_id", pa.string()), ("label", pa.int32()), ("held", pa.binary())])
    for batch in batches:
        label = np.minimum(batch.column("label").to_numpy(zero_copy_only=False), 1)
        chosen = batch.column("chosen").to_numpy(zero_copy_only=False)
        ids = batch.column("doc_id")
        for first, last, block in text_blocks(batch.column("text")):
            row, feature = features(block)
            own = label[first:last]
            for k in (0, 1):
                counts[k] += np.bincount(feature[own[row] == k], minlength=1 << FEATURE_BITS)
                documents[k] += int((own == k).sum())
            cuts = np.searchsorted(row, np.arange(block.rows + 1))
            keep = np.flatnonzero(chosen[first:last])
            if len(keep):
                none = pa.nulls(len(keep))
                held = [feature[cuts[i]:cuts[i + 1]].astype(np.int32).tobytes() for i in keep]
                yield pa.record_batch(
                    [none.cast(pa.int32()), none.cast(pa.int64()), none.cast(pa.int64()),
                     ids.take(pa.array(keep + first)), pa.array(own[keep], pa.int32()),
                     pa.array(held, pa.binary())], schema=schema)
    seen = np.flatnonzero(counts.sum(axis=0))
    n = len(seen)
    yield pa.record_batch(
        [pa.array(seen, pa.int32()), pa.array(counts[0][seen]), pa.array(counts[1][seen]),
         pa.nulls(n, pa.string()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], schema=schema)


def descend(vectors: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, size: int,
            penalty: float = PENALTY, epochs: int = EPOCHS) -> np.ndarray:
    """Weights of a linear hinge-loss model by dual coordinate descent.

    ``vectors`` holds (features, values) of length one, ``signs`` -1 or 1. Each step solves
    one document's dual variable exactly within 0 and ``penalty``.
    """
    weights, duals = np.zeros(size), np.zeros(len(vectors))
    order = np.random.default_rng(0)
    for _ in range(epochs):
        largest = 0.0
        for k in order.permutation(len(vectors)):
            at, values = vectors[k]
            gradient = signs[k] * (weights[at] @ values) - 1
            new = min(max(duals[k] - gradient, 0.0), penalty)
            step = new - duals[k]
            if step:
                weights[at] += step * signs[k] * values
                duals[k] = new
                largest = max(largest, abs(step))
        if largest < 1e-3:
            break
    return weights


def fit_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit the model on ``documents`` (doc_id, text) with ``labels`` (doc_id, label 0 or 1).

    ``labels`` comes from ``training_labels``, which bounds its size.

    With labels of one class only, or none, every text scores that class's smoothed share.
    """
    share = sample_rows / max(labels.count(), 1)
    labelled = (documents.select(F.col("doc_id"), F.col("text")).join(F.broadcast(labels), "doc_id")
                         .select(F.col("doc_id").cast("string").alias("doc_id"), "text", "label",
                                 sampled("doc_id", share, seed=2).alias("chosen")))
    gathered = stage(labelled.mapInArrow(
        _gather, "feature int, bad long, good long, doc_id string, label int, held binary"),
        "quality-features")
    # At most one row per feature number, so the size is fixed by FEATURE_BITS.
    counts = (gathered.where("feature is not null").groupBy("feature")
                      .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).toPandas())
    sample = (gathered.where("held is not null").select("doc_id", "label", "held").toPandas()
                      .sort_values(["doc_id", "label", "held"]))
    size = 1 << FEATURE_BITS
    bad, good = np.ones(size), np.ones(size)
    bad[counts.feature], good[counts.feature] = counts.bad + 1, counts.good + 1
    ratios = np.log(good / good.sum()) - np.log(bad / bad.sum())
    is_good = sample.label.to_numpy(dtype=int) == 1
    if is_good.all() or not is_good.any():
        chance = (is_good.sum() + 1) / (len(is_good) + 2)
        return QualityModel(np.zeros(size), np.zeros(size), 1.0, float(np.log(chance / (1 - chance))))
    vectors = []
    for held in sample.held:
        at = np.frombuffer(held, dtype=np.int32)
        values = ratios[at]
        vectors.append((at, values / max(np.sqrt(values @ values), 1e-9)))
    # Every fifth document is kept from the weights and sets the score curve.
    for_curve = np.arange(len(vectors)) % 5 == 4
    if is_good[for_curve].all() or not is_good[for_curve].any() or len(set(is_good[~for_curve])) < 2:
        for_curve = np.zeros(len(vectors), dtype=bool)
    fitted = np.flatnonzero(~for_curve)
    weights = descend([vectors[k] for k in fitted], np.where(is_good[fitted], 1.0, -1.0), size)
    curve = np.flatnonzero(for_curve) if for_curve.any() else fitted
    margins = np.array([weights[vectors[k][0]] @ vectors[k][1] for k in curve])
    slope, offset = fit_curve(margins, is_good[curve])
    return QualityModel(ratios, weights * ratios, slope, offset)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) for every document; NULL and empty texts get a score too."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(block) for _, _, block in text_blocks(batch.column("text"))]
            yield pa.record_batch([batch.column("doc_id"), pa.array(np.concatenate([*scores, []]))],
                                  names=["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")
