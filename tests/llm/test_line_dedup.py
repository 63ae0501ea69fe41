"""Line deduplication against a direct search over all windows, on made-up lines."""

from __future__ import annotations

import random

from clickmart.llm.line_dedup import drop_repeated_lines


def expected(texts: list[str | None]) -> list[str | None]:
    first, out = {}, []
    for text in texts:
        lines = (text or "").split("\n")
        written = [k for k, line in enumerate(lines) if line.split()]
        gone = set()
        for a, b, c in zip(written, written[1:], written[2:]):
            key = (lines[a], lines[b], lines[c])
            if key in first:
                gone.update(range(a, c + 1))
            first.setdefault(key, True)
        out.append("\n".join(x for k, x in enumerate(lines) if k not in gone) if gone else text)
    return out


def test_equals_a_direct_search(spark):
    rng = random.Random(4)
    lines = ["", " ", *"abcdé"]
    texts = [None, "", "a\nb\nc", "a\nb\nc\na\nb\nc",
             *("\n".join(rng.choice(lines) for _ in range(rng.randint(0, 14))) for _ in range(150))]
    rows = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, covered string")
    got = drop_repeated_lines(rows.repartition(4))
    assert got.columns == rows.columns
    found = {r.doc_id: r.text for r in got.collect()}
    assert [found[k] for k in range(len(texts))] == expected(texts)


def test_equal_rows_stay_alike(spark):
    rows = spark.createDataFrame([(None, "a\nb\nc")] * 2 + [(3, "a\nb\nc")], "doc_id long, text string")
    assert sorted(r.text for r in drop_repeated_lines(rows).collect()) == ["", "a\nb\nc", "a\nb\nc"]
    assert drop_repeated_lines(rows.limit(0)).count() == 0


def test_lines_written_to_collide_both_stay(spark):
    """Thue-Morse patterns share any polynomial hash modulo a power of two."""
    one = "".join("ab"[k.bit_count() % 2] for k in range(2048))
    other = one.translate(str.maketrans("ab", "ba"))
    texts = [f"x\n{one}\ny", f"x\n{other}\ny"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.text for r in drop_repeated_lines(rows).orderBy("doc_id").collect()] == texts
