"""The secret scan against Python's own search. All credentials here are made up."""

from __future__ import annotations

import random
import re

from clickmart.llm.secret_scan import BASE_RULES, MORE_RULES, Rule, find_secrets, trigram_query

ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def search(text: str) -> list[tuple[int, int, str, int]]:
    found = []
    for k, (kind, pattern, flags, group, least) in enumerate([
            ("assign", ASSIGN, re.I | re.A, 2, 8), ("access", "AKIA[A-Z0-9]+", 0, 0, 16), ("hex", "[0-9a-f]+", 0, 0, 32)]):
        found += [(m.start(), k, kind, m.end()) for m in re.finditer(pattern, text, flags) if len(m[group]) >= least]
    for k, rule in enumerate(MORE_RULES, 3):
        found += [(m.start(), k, rule.kind, m.end()) for m in re.finditer(rule.pattern, text)]
    return sorted(found)


def test_equals_a_plain_search(spark):
    rng = random.Random(11)
    parts = ["password", "PassWd", "secret", "token", "api_key", "APIKEY", "AKIA", "ghp_", "=", ":", '"', "'", "  ", "\n",
             "é🙂", "0123456789abcdef" * 2, "ABCDEFGH12345678", "deadbeef", "-----BEGIN RSA PRIVATE KEY-----", "x" * 40, "eyJ", ".", "ſecret"]
    texts = [None, "", *("".join(rng.choice(parts) for _ in range(rng.randint(1, 60))) for _ in range(400))]
    rows = spark.createDataFrame([(k, t, [1]) for k, t in enumerate(texts)], "doc_id long, text string, rules array<int>")
    for r in find_secrets(rows.repartition(4)).collect():
        assert [tuple(s) for s in r.spans] == search(texts[r.doc_id] or "")
    assert find_secrets(rows.limit(0)).count() == 0


def test_queries_name_what_a_match_must_hold():
    assert trigram_query("abcd|xyz[0-9]+") == [frozenset({"abc", "bcd"}), frozenset({"xyz"})]
    assert trigram_query("AKIA[A-Z0-9]+") == [frozenset({"aki", "kia"})]
    assert set(trigram_query("a[bc]d?e")) == {frozenset(x) for x in (["abe"], ["ace"], ["abd", "bde"], ["acd", "cde"])}
    assert trigram_query("ab.cd") == trigram_query("[0-9a-f]{32,}") == []
    assert len(trigram_query(BASE_RULES[0].pattern)) == 6


def test_rules_without_trigrams_alone(spark):
    rows = spark.createDataFrame([(None, "a1b22"), (None, "a1b22")], "doc_id long, text string")
    found = find_secrets(rows, (Rule("digits", "[0-9]+", 0, 2),)).collect()
    assert [[tuple(s) for s in r.spans] for r in found] == [[(3, 0, "digits", 5)]] * 2


def test_very_many_matches_in_one_text(spark):
    text = "".join(f"token={'short' if k % 3 == 0 else 'longenough'}{k % 10} é" for k in range(100_000))
    found = find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().spans
    assert [tuple(s) for s in found] == search(text)
