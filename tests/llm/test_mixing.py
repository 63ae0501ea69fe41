"""Balanced mixing: targets against a plain loop, and how near the mix comes to them."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from clickmart.llm import mixing


def targets(sizes: dict) -> dict:
    """Share 150 % of all sizes by weight, stop at twice a size, share the excess anew."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    got, left, open_ = dict.fromkeys(names, 0.0), 1.5 * sum(sizes.values()), set(names)
    while left > 1e-9 and open_:
        part = left / sum(weight[s] for s in open_)
        left = 0.0
        for s in sorted(open_, key=str):
            got[s] += part * weight[s]
            if got[s] >= 2 * sizes[s]:
                left += got[s] - 2 * sizes[s]
                got[s] = 2.0 * sizes[s]
                open_.discard(s)
    return got


@pytest.mark.parametrize("group_rows", [100, 4096])
def test_sources_come_near_their_targets(spark, monkeypatch, group_rows):
    monkeypatch.setattr(mixing, "GROUP_ROWS", group_rows)
    rng = random.Random(8)
    names = ["a"] * 700 + ["b"] * 300 + ["C"] * 90 + [None] * 200 + ["é"] * 60 + ["tiny"]
    rows = [(k, s, rng.choice([None, "", " \n", "w " * rng.randint(1, 60), "long\tword " * 900 if k % 97 == 0 else "x"]), 0)
            for k, s in enumerate(names)]
    rows += [(None, "a", "no id here", 0)] * 3
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string, size int").repartition(3)
    got = mixing.mix_sources(documents).collect()
    assert sorted(got, key=str) == sorted(mixing.mix_sources(documents.repartition(2)).collect(), key=str)
    assert len(got) == len(rows)
    source, size = {k: s for k, s, *_ in rows}, {k: len((t or "").split()) for k, _, t, _ in rows}
    source[None] = "a"
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in got:
        s = source[r.doc_id]
        assert r.size == size[r.doc_id] and r.taken in (0, r.size, 2 * r.size)
        sizes[s] += r.size
        taken[s] += r.taken
    wanted = targets(sizes)
    for r in got:
        assert r.source_size == sizes[source[r.doc_id]]
        assert r.target == pytest.approx(wanted[source[r.doc_id]])
    for s in sizes:
        assert abs(taken[s] - wanted[s]) <= max(3, 0.01 * wanted[s]) or s == "tiny", s


def test_flight_keeps_both_totals_and_the_chances():
    luck = np.random.default_rng(1)
    sizes = luck.integers(1, 500, 200).astype(float).tolist()
    chances = luck.random(200).tolist()
    mean = np.zeros(200)
    for _ in range(400):
        out = np.array(mixing.fly(sizes, chances, luck))
        assert ((out > 0) & (out < 1)).sum() <= 2
        assert out.sum() == pytest.approx(sum(chances)) and out @ sizes == pytest.approx(np.dot(sizes, chances))
        mean += out / 400
    assert np.abs(mean - chances).max() < 0.15


def test_documents_without_words_and_no_documents(spark):
    rows = spark.createDataFrame([(1, "a", None), (2, "a", " ")], "doc_id long, source string, text string")
    assert [(r.size, r.target, r.taken) for r in mixing.mix_sources(rows).collect()] == [(0, 0.0, 0)] * 2
    assert mixing.mix_sources(rows.limit(0)).count() == 0
