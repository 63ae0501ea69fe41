"""Containment search against every item and document, on made-up words."""

from __future__ import annotations

import random

from clickmart.llm.decontamination import find_leaks


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = (text or "").lower().replace(",", " ").split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_equals_all_pairs(spark):
    rng = random.Random(9)
    prose = lambda n: ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n)]
    items = [None, "", "one two three four", *(" ".join(prose(n)) for n in (5, 9, 15, 30, 60, 200) for _ in range(4))]
    texts = [None, ""]
    for k in range(120):
        words = prose(rng.choice([0, 20, 400, 3000]))
        item = rng.choice(items[3:]).split()
        if k % 2:
            if k % 3 == 0:
                item[rng.randrange(len(item))] = "other"
            at = rng.randint(0, len(words))
            words[at:at] = item
        texts.append(", ".join(words).upper() if k % 5 == 0 else " ".join(words))
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([(k, t) for k, t in enumerate(items)], "item_id long, text string")
    want = {(d, i) for d, t in enumerate(texts) for i, item in enumerate(items)
            if (own := shingles(item)) and len(own & shingles(t)) >= 0.8 * len(own)}
    for per_block in (1000, 7):
        got = find_leaks(docs.repartition(3), bench, items_per_block=per_block).collect()
        assert {(r.doc_id, r.item_id) for r in got} == want and len(got) == len(want)
    assert find_leaks(docs, bench.limit(0)).count() == find_leaks(docs.limit(0), bench).count() == 0


def test_finds_small_shares_when_asked(spark):
    rng = random.Random(4)
    prose = lambda n: ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n)]
    items = [prose(12) for _ in range(200)]
    docs = spark.createDataFrame([(k, " ".join(prose(40) + item[:7] + prose(40))) for k, item in enumerate(items)],
                                 "doc_id long, text string")
    bench = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(docs, bench, least=0.3).collect()}
    assert found == {(k, k) for k in range(200)}
