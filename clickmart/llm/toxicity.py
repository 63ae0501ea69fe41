"""Toxic passages: maximum-scoring segments over token log-odds.

Tokens are whole words and word stems of a few letters, so inflected forms count together.
For each token, the log-odds between toxic and clean labelled documents is taken with a
Dirichlet prior in proportion to how many documents of the whole corpus hold it; its lower
confidence bound is the token's score, and every word without such a score costs
``GAP_COST``. A linear scan then finds all maximal segments of a text: stretches whose sum
cannot be raised by growing, shrinking or joining them.

Long texts hold higher sums by chance. Under an extreme-value law a clean text of n words
has about ``K * n * exp(-L * S)`` segments of sum S or more; K and L are fitted to the clean
labelled documents. How surprising a document's best segment would be in a clean text of its
length decides the score, through a logistic curve fitted to the labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.llm.labels import fit_curve
from clickmart.llm.textarrays import ASCII_SEPARATORS, Spans, TextBlock, mix, text_blocks
from clickmart.sources.tables import stage

TOKEN_BITS = 20
STEM_LETTERS = (4, 5)
PRIOR_DOCUMENTS = 2.0
CONFIDENCE = 2.0
LEAST_SCORE = 1.0
GAP_COST = 0.05
MOST_SURPRISE = 12.0


def _tokens(block: TextBlock) -> tuple[Spans, np.ndarray]:
    """The words of a block, and one row of token numbers per kind: whole word, then stems."""
    words = block.words(ASCII_SEPARATORS)
    letters = np.flatnonzero((block.data & 0xC0) != 0x80)
    letters = np.concatenate([letters, np.full(max(STEM_LETTERS), len(block.data))])
    first = np.searchsorted(letters, words.begin)
    hashes = [block.hashes(words.begin, words.end)]
    for n in STEM_LETTERS:
        end = np.minimum(letters[np.minimum(first + n, len(letters) - 1)], words.end)
        stem = block.hashes(words.begin, end)
        hashes.append(np.where(end < words.end, mix(stem + np.uint64(n)), hashes[0]))
    return words, (np.stack(hashes) >> np.uint64(64 - TOKEN_BITS)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of a task each token occurs: toxic, clean and all of them."""
    size = 1 << TOKEN_BITS
    counts = np.zeros((3, size), dtype=np.int32)
    for batch in batches:
        label = batch.column("label").fill_null(-1).to_numpy(zero_copy_only=False)
        for first, last, block in text_blocks(batch.column("text"), lower=True):
            words, tokens = _tokens(block)
            keys = np.sort(((words.row << TOKEN_BITS) | tokens).ravel())
            if not len(keys):
                continue
            keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
            token, own = keys & (size - 1), label[first:last][keys >> TOKEN_BITS]
            counts[0] += np.bincount(token[own == 1], minlength=size).astype(np.int32)
            counts[1] += np.bincount(token[own == 0], minlength=size).astype(np.int32)
            counts[2] += np.bincount(token, minlength=size).astype(np.int32)
    seen = np.flatnonzero(counts[2])
    yield pa.record_batch([pa.array(x, pa.int32()) for x in (seen, *counts[:, seen])],
                          names=["token", "toxic", "clean", "every"])


def _least_odds(yes: Column, no: Column, deviations: float) -> Column:
    """Odds of yes against no at the lower end of Wilson's interval, so many deviations wide."""
    seen, square = yes + no, deviations * deviations
    middle, half = yes + square / 2, deviations * F.sqrt(yes * no / seen + square / 4)
    return (middle - half) / (seen + square - middle + half)


def token_scores(documents: DataFrame, labels: DataFrame) -> np.ndarray:
    """Score per token number, 0 for tokens that say nothing; ``labels`` is (doc_id, label).

    The array has ``2**TOKEN_BITS`` numbers whatever the corpus size. Documents without a
    label count towards the prior only.
    """
    texts = documents.select("doc_id", "text").join(F.broadcast(labels), "doc_id", "left").select(
        "text", "label")
    counts = texts.mapInArrow(_count, "token int, toxic int, clean int, every int")
    counts = stage(counts.groupBy("token").agg(*[F.sum(c).alias(c) for c in ("toxic", "clean", "every")]),
                   "token-counts")
    classes = {r.label: r["count"] for r in labels.groupBy("label").count().collect()}
    toxic, clean = classes.get(1, 0), classes.get(0, 0)
    scores = np.zeros(1 << TOKEN_BITS, dtype=np.float32)
    if not toxic or not clean:
        return scores
    total = documents.count()
    prior = F.lit(PRIOR_DOCUMENTS) * (F.col("every") + 1) / F.lit(total + 1)
    odds = _least_odds(F.col("toxic") + prior, F.col("clean") + prior, CONFIDENCE)
    usual = F.lit((toxic + PRIOR_DOCUMENTS) / (clean + PRIOR_DOCUMENTS))
    found = (counts.select("token", F.log(odds / usual).alias("score"))
                   .where(F.col("score") > LEAST_SCORE).toPandas())
    scores[found.token] = found.score
    return scores


def maximal_segments(position: np.ndarray, value: np.ndarray, gap_cost: float = GAP_COST) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of one text, in one pass (Ruzzo and Tompa).

    ``position`` and ``value`` give the words with a score; words between them cost
    ``gap_cost`` each. Returns (first word, last word, sum).
    """
    found: list[list[float]] = []  # first, last, sum before, sum after
    total, last = 0.0, -1
    for at, score in zip(position.tolist(), value.tolist()):
        total -= gap_cost * (at - last - 1) if last >= 0 else 0.0
        segment = [at, at, total, total + score]
        total, last = total + score, at
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= segment[2]:
                k -= 1
            if k < 0 or found[k][3] >= segment[3]:
                found.append(segment)
                break
            segment = [found[k][0], at, found[k][2], segment[3]]
            del found[k:]
    return [(int(a), int(b), after - before) for a, b, before, after in found]


def find_segments(documents: DataFrame, scores: np.ndarray, carried: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, carried..., n_words, passages) per document; a passage has begin and end as word
    numbers (end exclusive) and its score. Texts without words have no passages."""
    shared = documents.sparkSession.sparkContext.broadcast(scores)
    own_columns = ("doc_id", *carried)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        for batch in batches:
            counts, passages = [], []
            for _, _, block in text_blocks(batch.column("text"), lower=True):
                words, tokens = _tokens(block)
                value = shared.value[tokens].max(axis=0) if len(words) else np.zeros(0)
                cuts = np.searchsorted(words.row, np.arange(block.rows + 1))
                counts.append(np.diff(cuts))
                hits = np.flatnonzero(value > 0)
                bounds = np.searchsorted(hits, cuts)
                for k in range(block.rows):
                    own = hits[bounds[k]:bounds[k + 1]]
                    passages.append([{"begin": a, "end": b + 1, "score": s} for a, b, s in
                                     maximal_segments(own - cuts[k], value[own])] if len(own) else [])
            yield pa.record_batch(
                [*map(batch.column, own_columns), pa.array(np.concatenate([*counts, []]).astype(np.int64)),
                 pa.array(passages, kind)], names=[*own_columns, "n_words", "passages"])

    kinds = ", ".join(f"{c} {documents.schema[c].dataType.simpleString()}" for c in own_columns)
    return documents.select(*own_columns, "text").mapInArrow(
        scan, f"{kinds}, n_words long, passages array<struct<begin:int,end:int,score:double>>")


def score_toxicity(documents: DataFrame, labels: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, carried..., score, passages) for every document, higher for toxic ones.

    ``carried`` names further columns of ``documents`` to return.

    ``labels`` (doc_id, label) holds the rows to learn from; it comes from
    ``training_labels``, which bounds its size. ``passages`` keeps segments
    that a clean text of that length would show less than once in twenty. Texts without a
    toxic token, NULL and empty ones among them, get the lowest score.
    """
    found = stage(find_segments(documents, token_scores(documents, labels), carried), "toxic-segments")
    best = F.coalesce(F.array_max(F.transform("passages", lambda p: p["score"])), F.lit(0.0))
    found = found.withColumn("best", best)
    clean = found.join(labels.where("label = 0"), "doc_id", "left_semi")
    over = F.greatest(F.col("best") - LEAST_SCORE, F.lit(0.0))
    law = clean.agg(F.sum(F.signum("best")).alias("strong"), F.sum(over).alias("over"),
                    F.sum("n_words").alias("words")).first()
    # Sums over the least score fall off exponentially at this rate; one strong text with a
    # rate of 1 is assumed beforehand, so that few labels still give a law.
    rate = ((law.strong or 0) + 1) / ((law.over or 0) + 1)
    k = ((law.strong or 0) + 1) / ((law.words or 0) + 1)
    expected = lambda score: F.col("n_words") * k * F.exp(-rate * (score - LEAST_SCORE))
    surprise = F.when(F.col("best") > 0, F.least(-F.log(expected(F.col("best"))), F.lit(MOST_SURPRISE)))
    surprise = F.greatest(F.coalesce(surprise, F.lit(-MOST_SURPRISE)), F.lit(-MOST_SURPRISE))
    found = found.withColumn("surprise", surprise)
    # A few hundred rows at most: surprises in quarter steps, by label.
    steps = (found.join(labels, "doc_id").groupBy(F.round(F.col("surprise") * 4).alias("step"), "label")
                  .count().toPandas())
    slope, offset = fit_curve(steps.step.to_numpy(dtype=float) / 4, steps.label.to_numpy() == 1,
                              steps["count"].to_numpy(dtype=float))
    score = 1 / (1 + F.exp(-(F.col("surprise") * slope + offset)))
    significant = F.filter("passages", lambda p: expected(p["score"]) < 0.05)
    return found.select("doc_id", *carried, score.alias("score"), significant.alias("passages"))
