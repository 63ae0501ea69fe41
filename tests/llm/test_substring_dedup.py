"""Substring deduplication against a brute-force search over every window."""

from __future__ import annotations

import random
from collections import Counter

from clickmart.llm.substring_dedup import LENGTH, SCAN_BYTES, drop_repeated_strings

LETTERS = "abcdefgh é\n"


def brute_force(texts: list[str | None]) -> list[tuple[bytes, list[tuple[int, int]]]]:
    """Kept bytes and removed ranges, by counting every string of the length."""
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i:i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - LENGTH + 1):
            if counts[d[i:i + LENGTH]] > 1:
                gone[i:i + LENGTH] = b"\1" * LENGTH
        spans, i = [], 0
        while i < len(d):
            j = i
            while j < len(d) and gone[j] == gone[i]:
                j += 1
            if gone[i]:
                spans.append((i, j))
            i = j
        out.append((bytes(b for b, g in zip(d, gone) if not g), spans))
    return out


def _prose(rng: random.Random, n: int) -> str:
    return "".join(rng.choice(LETTERS) for _ in range(n))


def test_equals_brute_force(spark):
    rng = random.Random(7)
    shared = [_prose(rng, n) for n in (395, 400, 401, 650, 1500)]
    texts: list[str | None] = [None, "", "a" * 399, "a" * 400, "b" * 1200, "xyz" * 500]
    for k in range(60):
        parts = [_prose(rng, rng.randint(0, 300))]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(shared)
            begin = rng.randint(0, 60) if rng.random() < 0.5 else 0
            end = len(passage) - (rng.randint(0, 200) if rng.random() < 0.5 else 0)
            parts += [passage[begin:end], _prose(rng, rng.randint(0, 150))]
        texts.append("".join(parts))
    near = shared[4]
    for k in range(25):  # near copies: one letter changed here and there
        at = rng.randrange(len(near))
        texts.append(near[:at] + rng.choice(LETTERS) + near[at + 1:])
    texts += [texts[10], texts[10]]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {r.doc_id: (bytes(r.kept), [(s.begin, s.end) for s in r.removed])
           for r in drop_repeated_strings(rows).collect()}
    want = brute_force(texts)
    assert {k for k in range(len(texts)) if got[k] != want[k]} == set()


def test_equal_rows_repeat_each_other_and_empty_tables_pass(spark):
    row = (None, "long text " * 60, "other")
    rows = spark.createDataFrame([row, row], "doc_id long, text string, kept string")
    assert [bytes(r.kept) for r in drop_repeated_strings(rows).collect()] == [b"", b""]
    assert drop_repeated_strings(rows.limit(0)).count() == 0


def test_passages_across_the_parts_of_a_long_text(spark):
    rng = random.Random(11)
    text = _prose(rng, 3 * SCAN_BYTES).replace("é", "e")
    cuts = [(SCAN_BYTES - 5000, SCAN_BYTES + 700), (2 * SCAN_BYTES - 399, 2 * SCAN_BYTES + 1), (2 * SCAN_BYTES + 9000, 2 * SCAN_BYTES + 9399)]
    rows = spark.createDataFrame([(0, text), *((k, text[a:b]) for k, (a, b) in enumerate(cuts, 1))], "doc_id long, text string")
    got = {r.doc_id: [(s.begin, s.end) for s in r.removed] for r in drop_repeated_strings(rows).collect()}
    assert got == {0: cuts[:2], 1: [(0, 5700)], 2: [(0, 400)], 3: []}
