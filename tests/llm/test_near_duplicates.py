"""The similarity join against all pairs, on rows the test makes up."""

from __future__ import annotations

import random
import re

from clickmart.llm import near_duplicates
from clickmart.llm.components import connected_components
from clickmart.llm.near_duplicates import choose_bands, join_near_duplicates


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    n = min(5, len(words))
    return frozenset(tuple(words[i:i + n]) for i in range(len(words) - n + 1)) if words else frozenset()


def all_pairs(texts: list[str | None]) -> list[tuple[int, int]]:
    """(class_id, n_links) of each text, from every pair."""
    sets = [shingles(t) for t in texts]
    parent, links = list(range(len(texts))), [0] * len(texts)
    for i in range(len(texts)):
        for j in range(i):
            union = len(sets[i] | sets[j])
            if not union or len(sets[i] & sets[j]) >= 0.8 * union:
                links[i] += 1
                links[j] += 1
                a, b = i, j
                while parent[a] != a:
                    a = parent[a]
                while parent[b] != b:
                    b = parent[b]
                parent[max(a, b)] = min(a, b)
    def root(k: int) -> int:
        return k if parent[k] == k else root(parent[k])
    return [(root(k), links[k]) for k in range(len(texts))]


def make_texts(seed: int) -> list[str | None]:
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefg") for _ in range(4))
    texts: list[str | None] = [None, "", " \n", "one two", "One, two!", "one two three"]
    for size in (1, 2, 5, 40):
        base = [word() for _ in range(200)]
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    return texts + texts[-3:] + [" ".join(word() for _ in range(3000))]


def test_equals_all_pairs(spark, monkeypatch):
    texts = make_texts(3)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    want = all_pairs(texts)
    for members in (1024, 8):  # the second cuts the large group into blocks
        monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", members)
        got = {r.doc_id: (r.class_id, r.n_links) for r in join_near_duplicates(rows).collect()}
        assert [got[k] for k in range(len(texts))] == want


def test_bands_reach_the_recall():
    bands, rows = choose_bands(0.8, 0.995)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.995 and bands * rows <= near_duplicates.MOST_HASHES
    for similarity in (0.01, 0.05):
        bands, rows = choose_bands(similarity, 0.995)
        assert 1 - (1 - similarity ** rows) ** bands >= 0.995


def test_odd_rows(spark):
    rows = spark.createDataFrame([(None, "a b c", 1), (None, None, 2), (5, "a b c", 3), (5, "a b c", 3)],
                                 "doc_id long, text string, class_id int")
    got = sorted((r.doc_id or 0, r.class_id or 0, r.n_links or 0) for r in join_near_duplicates(rows).collect())
    assert got == [(0, 0, 0), (0, 0, 0), (5, 5, 1), (5, 5, 1)]
    assert join_near_duplicates(rows.limit(0)).count() == 0


def test_components_of_chains(spark):
    edges = [(k, k + 1) for k in range(100, 140)] + [(7, 3), (3, 9), (9, 9), (50, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {k: 100 for k in range(101, 141)} | {7: 3, 9: 3, 50: 3}


def test_repeated_rows_with_near_copies(spark):
    texts = make_texts(9)[10:60]
    ids = [*range(len(texts)), 3, 3, 20]
    rows = spark.createDataFrame([(k, texts[k]) for k in ids], "doc_id long, text string")
    links = [n for _, n in all_pairs([texts[k] for k in ids])]
    assert max(links) > 5
    got = sorted((r.doc_id, r.n_links) for r in join_near_duplicates(rows.repartition(3)).collect())
    assert got == sorted(zip(ids, links))
