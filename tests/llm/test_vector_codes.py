"""Vector codes against plain loops over all entries, in Python integers."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from clickmart.llm import vector_codes


def expected(rows: list[tuple]) -> list[tuple]:
    """(vec_id, code, error, label_error, digest) by the definition."""
    kept = [(k, [math.floor(4096 * x) for x in v], label) for k, v, label in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // 8
    cut = lambda v, p: v[p * width:(p + 1) * width]
    first = sorted(kept, key=lambda r: r[0])[:16]
    books = [[cut(v, p) for _, v, _ in first] for p in range(8)]
    nearest = lambda book, x: min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(book))
    for _ in range(6):
        for p, book in enumerate(books):
            groups = defaultdict(list)
            for _, v, _ in kept:
                groups[nearest(book, cut(v, p))[1]].append(cut(v, p))
            for k, own in groups.items():
                book[k] = [sum(column) // len(own) for column in zip(*own)]
    out, errors = [], defaultdict(int)
    for k, v, label in kept:
        found = [nearest(books[p], cut(v, p)) for p in range(8)]
        error = sum(d for d, _ in found)
        errors[label] += error
        out.append((k, "".join(f"{e:02x}" for _, e in found), error, label))
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    return sorted((k, code, error, errors[label], digest) for k, code, error, label in out)


@pytest.mark.parametrize("count", [3, 150])
def test_equals_a_search_over_all_entries(spark, count):
    rng = random.Random(count)
    step = lambda: rng.choice([-0.5, 0.0, 0.25, rng.gauss(0, 1)])  # few values, so that distances tie
    rows = [(k, [float(np.float32(step())) for _ in range(16)], rng.choice([None, 1, 2])) for k in range(count)]
    odd = [(900, None, 1), (901, [None] * 16, 1), (-5, [math.nan] * 16, 1), (902, [math.inf] + [0.0] * 15, None)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd + rows[:2]],
                                  "vec_id long, embedding array<float>, label int, code string")
    got = sorted(map(tuple, vector_codes.compress_vectors(table.repartition(3)).collect()))
    assert got == expected(rows + rows[:2])


def test_tree_finds_the_nearest_entry_and_skips_others():
    rng = np.random.default_rng(5)
    centres = rng.integers(-4000, 4000, (8, 4))
    entries = np.concatenate([c + rng.integers(-40, 40, (8, 4)) for c in centres])
    entries[7] = entries[3]
    points = entries[rng.integers(0, 64, 3000)] + rng.integers(-60, 60, (3000, 4))
    squared = vector_codes.squared_distances(points, entries)
    looked_at = 0

    class Counting(vector_codes.Nearest):
        def offer(self, rows, squared, entry):
            nonlocal looked_at
            looked_at += len(rows)
            super().offer(rows, squared, entry)

    found = Counting(np.full(3000, 2**62), np.full(3000, 99))
    vector_codes.NearTree(entries, np.arange(64)).search(points, np.arange(3000), found)
    assert (found.entry == squared.argmin(axis=1)).all() and (found.squared == squared.min(axis=1)).all()
    assert looked_at < squared.size / 2


def test_no_vectors(spark):
    table = spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int")
    assert vector_codes.compress_vectors(table).count() == 0
