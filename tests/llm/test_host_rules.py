"""Rule counts against plain Python, and host verdicts on made-up hosts."""

from __future__ import annotations

import random
import re
from collections import Counter

from clickmart.llm.host_rules import COUNTS, judge_documents


def count(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    seen, repeats = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeats += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(covered)


def test_counts_equal_plain_python(spark):
    rng = random.Random(6)
    parts = ["a", "b", "ñé", "🙂", "#", "<|>", " ", " ", "  ", "\n", "\t", "\x0b", "\x1f", "\r\n"]
    # Two Thue-Morse patterns, which share any polynomial hash modulo a power of two.
    pattern = "".join("ab"[k.bit_count() % 2] for k in range(2048))
    other = pattern.translate(str.maketrans("ab", "ba"))
    texts = [None, "", " \n ", "a b c d e " * 9, f"{pattern}\n{other}\n{pattern}", f"{pattern} a b c d {other} a b c d",
             *("".join(rng.choice(parts) for _ in range(rng.randint(0, 90))) for _ in range(300))]
    rows = spark.createDataFrame([(k, t, None, 1) for k, t in enumerate(texts)], "doc_id long, text string, source string, host int")
    got = {r.doc_id: r for r in judge_documents(rows.repartition(3)).collect()}
    for k, text in enumerate(texts):
        assert tuple(got[k][c] for c in COUNTS) == count(text)
        n, repeated = got[k].n_words, got[k].n_repeat_words
        assert got[k].base_failed == (n < 10 or 100 * repeated > 20 * n) == (not got[k].kept)


def test_bad_hosts_take_their_documents_along(spark):
    good, bad = " ".join(f"word{k}" for k in range(30)), "too few words"
    rows = [("fine", good)] * 300 + [("fine", bad)] * 3 + [("spam", bad)] * 60 + [("spam", good)] * 5 + [("tiny", bad), ("tiny", good)]
    docs = spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], "doc_id long, source string, text string")
    kept = Counter(r.host for r in judge_documents(docs).where("kept").collect())
    assert kept == {"fine": 300, "tiny": 1}
    assert judge_documents(docs.limit(0)).count() == 0


def test_junk_that_passes_the_rules_counts_against_its_host(spark):
    prose = " ".join(f"word{k}" for k in range(30))
    junk = {  # made up for this test
        "symbols": " ".join(f"### word{k}" for k in range(30)),
        "lines": "\n".join([*(f"these are words of line{k}" for k in range(9)), *["menu"] * 9]),
        "short": " ".join(f"{a} {b}{a}" for a in "abcdef" for b in "ghijk"),
        "long": " ".join(f"averyveryverylongword{k}" for k in range(30))}
    fine = {"prose": prose, "unspaced": " ".join(chr(0x4E00 + k) * 15 for k in range(30))}
    rows = [(host, text) for host, text in (junk | fine).items() for _ in range(60)] + [("prose", junk["symbols"])]
    docs = spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], "doc_id long, source string, text string")
    judged = judge_documents(docs).collect()
    assert not any(r.base_failed for r in judged)
    assert Counter(r.host for r in judged if r.kept) == {"prose": 61, "unspaced": 60}
