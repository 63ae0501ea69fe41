"""Labels for training: which rows may be learned from, and texts joined with them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its key as text, modulo the number of folds."""
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(folds))


# Labelled documents to learn from, about: a few megabytes of ids, which every task gets.
TRAINING_ROWS = 200_000


def training_labels(labels: DataFrame, label: str, held_out: Column, most: int = TRAINING_ROWS) -> DataFrame:
    """One (doc_id, label) row per labelled document outside the held-out fold.

    A document labelled twice counts as positive if any of its labels is. Of more than
    ``most`` documents, a sample of about that many is taken by a hash of the id, so the
    result can be sent to the texts instead of moving the texts.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out)
    known = known.where(sampled("doc_id", most / max(known.count(), 1), seed=1))
    return known.groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("label"))


def sampled(key: str, share: float, seed: int) -> Column:
    """True for about this share of the rows, always the same ones for a seed."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1_000_000)) < F.lit(min(share, 1.0) * 1_000_000)


def fit_curve(margins: np.ndarray, positive: np.ndarray,
              weights: np.ndarray | None = None) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margins to the chance of a positive label.

    Targets are smoothed by class size (Platt's), so separable classes give a finite slope.
    ``weights`` counts how many documents each entry stands for.
    """
    weights = np.ones(len(margins)) if weights is None else weights
    n_yes, n_no = weights[positive].sum(), weights[~positive].sum()
    target = np.where(positive, (n_yes + 1) / (n_yes + 2), 1 / (n_no + 2))
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    start = np.array([1.0, 0.0])

    def loss(fit: np.ndarray) -> float:
        z = x @ fit
        return float(weights @ (np.logaddexp(0, z) - target * z) + 5e-4 * ((fit - start) ** 2).sum())

    fit = start
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        curve = (x * (weights * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, x.T @ (weights * (p - target)) + 1e-3 * (fit - start))
        while loss(fit - step) > loss(fit) and np.abs(step).max() > 1e-9:
            step = step / 2
        fit = fit - step
        if np.abs(step).max() < 1e-6:
            break
    return float(max(fit[0], 1e-3)), float(fit[1])
