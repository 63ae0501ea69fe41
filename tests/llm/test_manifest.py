"""The manifest against a tree built in one go from the definition."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from clickmart.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string"


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def grow(nodes: list[str]) -> tuple[str, list[str]]:
    """The root over the nodes, and for each node its siblings in order, level by level."""
    siblings, place = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[k:k + 16] for k in range(0, len(nodes), 16)]
        for k, at in enumerate(place):
            run = runs[at // 16]
            siblings[k] += "".join(x for j, x in enumerate(run) if j != at % 16)
        nodes, place = [h(*run) for run in runs], [at // 16 for at in place]
    return nodes[0], siblings


def expected(rows: list[tuple]) -> dict:
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for s in sources:
        own = sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
        trees[s] = (own, *grow([leaf_of(r) for r in own]))
    root, above = grow([trees[s][1] for s in sources])
    return sorted(((r[0] is not None, r[0] or 0, leaf_of(r), trees[s][1], root, h(w + above[k]))
                   for k, s in enumerate(sources) for r, w in zip(trees[s][0], trees[s][2])))


def rows_of(spark, rows):
    return spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)


@pytest.mark.parametrize("block_levels", [1, 3])
def test_equals_a_tree_built_in_one_go(spark, block_levels):
    rng = random.Random(3)
    sources = ["a"] * 300 + ["b"] * 17 + ["é"] * 16 + [None] * 5 + ["one"] + ["Z"] * 33
    rows = [(k, s, rng.choice(["en", None]), rng.choice([None, 7]), rng.choice([None, "", "Text", "ß x", "q" * 999]))
            for k, s in enumerate(sources)]
    rows += [(None, "a", None, None, "x")] * 3 + [rows[5]] * 2
    rng.shuffle(rows)
    got = manifest.build_manifest(rows_of(spark, rows).repartition(3), block_levels=block_levels).collect()
    assert all(r.verified and r.folded_root == r.root for r in got)
    found = sorted((r.doc_id is not None, r.doc_id or 0, r.leaf, r.subroot, r.root, r.proof_sha256) for r in got)
    assert found == expected(rows)


def test_many_sources_and_tampering(spark):
    rows = [(k, f"s{k % 40}", "en", 4, "Text" if k % 3 else "text") for k in range(400)]
    got = manifest.build_manifest(rows_of(spark, rows), claimed=F.lower("text")).collect()
    assert len(got) == 400
    for r in got:
        assert r.verified == (r.doc_id % 3 == 0) == (r.folded_root == r.root)


def test_one_row_and_none(spark):
    one = manifest.build_manifest(rows_of(spark, [(1, "s", "en", 1, "x")])).first()
    assert one.leaf == one.subroot == one.root == one.folded_root and one.proof_sha256 == h("")
    assert manifest.build_manifest(rows_of(spark, [(1, "s", "en", 1, "x")]).limit(0)).count() == 0
