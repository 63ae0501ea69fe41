"""Secret scan: regular expressions behind a trigram index.

For each rule, the trigrams that any match must hold are derived from its pattern as a
Boolean query: alternatives, each a set of trigrams that occur together. The index lists,
for every trigram some rule asks for, the texts that hold it. Intersecting those lists
gives each rule its candidate texts, and only these are searched with the pattern. Rules
whose pattern has no mandatory trigram search every text.

Everything runs as DataFrame expressions; patterns are in the syntax that Java and Python
share.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from re import _constants as kinds
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.sources.tables import stage

MOST_ALTERNATIVES = 200
MOST_CLASS_LETTERS = 4


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches whose ``group`` is under ``least`` characters are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", "AKIA[A-Z0-9]+", 0, 16),
    # Equal to matching [0-9a-f]+ and dropping runs under 32, without a match per letter.
    Rule("hex", "[0-9a-f]{32,}"),
)
MORE_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)

State = tuple[frozenset[str], str]  # trigrams so far, and the last letters of the open literal


def _letters(parts: list) -> list[str] | None:
    """The letters of a small character class, in lower case; None for larger ones."""
    found = set()
    for kind, value in parts:
        if kind is not kinds.LITERAL:
            return None
        found.add(chr(value).lower())
    return sorted(found) if len(found) <= MOST_CLASS_LETTERS else None


def _walk(parts: Iterable, states: set[State]) -> set[State]:
    """Follow a parsed pattern, adding the trigrams each alternative must hold."""
    for kind, value in parts:
        letters = None
        if kind is kinds.LITERAL:
            letters = [chr(value).lower()]
        elif kind is kinds.IN:
            letters = _letters(value)
        if letters:
            states = {(grams | {tail + c} if len(tail) == 2 else grams, (tail + c)[-2:])
                      for grams, tail in states for c in letters}
        elif kind is kinds.SUBPATTERN:
            states = _walk(value[3], states)
        elif kind is kinds.BRANCH:
            states = set().union(*(_walk(option, states) for option in value[1]))
        elif kind is kinds.MAX_REPEAT and value[0] == 0 and value[1] == 1:
            states = states | _walk(value[2], states)
        elif kind is kinds.MAX_REPEAT and value[0] >= 1:
            for _ in range(min(value[0], 3)):
                states = _walk(value[2], states)
            if value[1] != value[0] or value[0] > 3:
                states = {(grams, "") for grams, _ in states}
        else:
            states = {(grams, "") for grams, _ in states}
        if len(states) > MOST_ALTERNATIVES:
            states = {(grams, "") for grams, _ in states}
    return states


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives, each a set of lower-case trigrams that a match holds together.

    An empty list means that the pattern has no mandatory trigram.
    """
    found = {grams for grams, _ in _walk(parser.parse(pattern), {(frozenset(), "")})}
    least = [a for a in found if not any(b < a for b in found)]
    return [] if frozenset() in least or len(least) > MOST_ALTERNATIVES else sorted(least, key=sorted)


def trigram_index(texts: DataFrame, trigrams: Iterable[str]) -> DataFrame:
    """(trigram, place): which texts of (place, text) hold which of the trigrams, in any case."""
    low = F.lower("text")
    held = F.array_compact(F.array(*[F.when(F.contains(low, F.lit(t)), F.lit(t)) for t in sorted(trigrams)]))
    return texts.select(F.explode(held).alias("trigram"), "place")


def find_candidates(index: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """(place, rules): for each text, the kinds whose trigram query it meets."""
    wanted = F.array(*[
        F.struct(F.lit(trigram).alias("trigram"), F.lit(f"{kind} {number}").alias("alternative"),
                 F.lit(kind).alias("kind"), F.lit(len(grams)).alias("needed"))
        for kind, query in queries.items() for number, grams in enumerate(query) for trigram in sorted(grams)])
    wanted = index.sparkSession.range(1).select(F.inline(wanted))
    return (index.join(F.broadcast(wanted), "trigram")  # as many rows as the rules have trigrams
                 .groupBy("place", "alternative", "kind", "needed").agg(F.count_distinct("trigram").alias("held"))
                 .where("held = needed").groupBy("place").agg(F.collect_set("kind").alias("rules")))


_STRETCHES = "array<struct<gap:int,length:int,kept:boolean>>"
_SPANS = "array<struct<begin:int,order:int,kind:string,end:int>>"
# Matches whose places are worked out in one go. Adding to an array copies it, so all of a
# text's matches in one array would take time with the square of their number.
STRETCHES_AT_ONCE = 256


def _stretches(text: Column, rule: Rule) -> Column:
    """All matches of a rule, leftmost first and not overlapping: their lengths and the gaps before them."""
    between = F.split(text, rule.pattern, -1)
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    held = found if rule.group == 0 else F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    parts = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("gap"), found.alias("match"), held.alias("held"))
    lengths = F.transform(parts, lambda p: F.struct(F.length(p["gap"]).alias("gap"), F.length(p["match"]).alias("length"),
                                                    (F.length(p["held"]) >= rule.least).alias("kept")))
    return F.when(F.regexp_like(text, F.lit(rule.pattern)), lengths).otherwise(F.array().cast(_STRETCHES))


def _spans(stretches: str, rule: Rule, order: int) -> Column:
    """The kept matches among the stretches of a column, as (begin, order, kind, end)."""
    every, none = F.col(stretches), F.array()
    firsts = F.filter(F.sequence(F.lit(1), F.size(every) + 1, F.lit(STRETCHES_AT_ONCE)), lambda k: k <= F.size(every))
    chunks = F.transform(firsts, lambda k: F.slice(every, k, F.lit(STRETCHES_AT_ONCE)))

    def with_start(state: Column, chunk: Column) -> Column:
        after = F.aggregate(chunk, state["at"], lambda at, s: at + s["gap"] + s["length"])
        return F.struct(after.alias("at"), F.concat(state["chunks"], F.array(
            F.struct(state["at"].alias("at"), chunk.alias("own")))).alias("chunks"))

    def add(state: Column, stretch: Column) -> Column:
        begin = state["at"] + stretch["gap"]
        end = begin + stretch["length"]
        span = F.struct(begin.alias("begin"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(stretch["kept"], F.concat(state["spans"], F.array(span)))
                                          .otherwise(state["spans"]).alias("spans"))

    started = F.aggregate(chunks, F.struct(F.lit(0).alias("at"), none.cast(f"array<struct<at:int,own:{_STRETCHES}>>").alias("chunks")),
                          with_start, lambda state: state["chunks"])
    return F.flatten(F.transform(started, lambda chunk: F.aggregate(
        chunk["own"], F.struct(chunk["at"].alias("at"), none.cast(_SPANS).alias("spans")), add, lambda state: state["spans"])))


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """(doc_id, spans) for every document: spans are (begin, order, kind, end), by begin and
    then by the order of the rules, in characters with the end exclusive.

    NULL and empty texts have no spans. Rows equal in doc_id and text are found alike.
    """
    place = F.xxhash64("doc_id", "text")
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    trigrams = {t for query in queries.values() for grams in query for t in grams}
    texts = documents.select("doc_id", "text", place.alias("place"))
    if trigrams:
        index = stage(trigram_index(texts.select("place", "text"), trigrams), "trigram-index")
        texts = texts.join(find_candidates(index, queries), "place", "left")
    else:
        texts = texts.withColumn("rules", F.lit(None).cast("array<string>"))
    text = F.coalesce("text", F.lit(""))
    asked = lambda rule: F.array_contains("rules", rule.kind) if queries[rule.kind] else F.lit(True)
    found = texts.select("doc_id", *[F.when(asked(rule), _stretches(text, rule)).otherwise(F.array().cast(_STRETCHES)).alias(f"found_{k}")
                                     for k, rule in enumerate(rules)])
    spans = F.concat(*[_spans(f"found_{k}", rule, k) for k, rule in enumerate(rules)])
    return found.select("doc_id", F.array_sort(spans).alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:begin:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")
