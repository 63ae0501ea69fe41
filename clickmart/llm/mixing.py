"""Mix sources of documents to target weights by balanced sampling.

Every source has a target in words. A document of a source that needs more than it has is
taken once for sure and once more with some probability; of other sources it is taken with
some probability only. These probabilities are then rounded to yes or no by the cube method:
three undecided documents at a time, their probabilities are moved along the one direction
that changes neither the number of words nor the number of documents expected, until one of
them reaches 0 or 1 and the next document takes its place. Each group of documents ends with
two undecided ones at most. These meet again in fewer groups, until a source has a single
group. The first group also holds back a few documents of all sizes: what is then left of a
source is landed so that its words end up as near to the target as they can.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.ordering import number_in_order
from clickmart.llm.textarrays import text_blocks
from clickmart.sources.tables import stage

WEIGHTS = (5, 2, 1)
SHARE = Fraction(3, 2)
MOST_REPEATS = 2
GROUP_ROWS = 4096
LANDED = 64
CLOSE = 1e-9


def count_words(documents: DataFrame) -> DataFrame:
    """(doc_id, source, size, key): words between ASCII white space per text; NULL has none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [np.zeros(0, dtype=np.int64)]
            for _, _, block in text_blocks(batch.column("text")):
                sizes.append(np.bincount(block.words().row, minlength=block.rows).astype(np.int64))
            yield pa.record_batch([batch.column("doc_id"), batch.column("source"), pa.array(np.concatenate(sizes)),
                                   batch.column("key")], names=["doc_id", "source", "size", "key"])

    types = {name: documents.schema[name].dataType.simpleString() for name in ("doc_id", "source")}
    return documents.select("doc_id", "source", "text", F.xxhash64("doc_id", "text").alias("key")).mapInArrow(
        count, f"doc_id {types['doc_id']}, source {types['source']}, size long, key long")


def share_out(sources: DataFrame, total: Fraction, most: int = MOST_REPEATS) -> DataFrame:
    """Add ``target``: ``total`` shared by ``weight``, but at most ``most`` times a source's size.

    What a full source can't take is shared anew among the others, until none is above its
    limit. Each round brings only sums to the driver.
    """
    limit = F.col("source_size") * most
    full = F.lit(False)
    while True:
        taken, weight, n = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight"))),
                                       F.count_if(full)).first()
        if not weight:
            return sources.withColumn("target", limit.cast("double"))
        rate = (total - int(taken or 0)) / int(weight)
        whole = lambda number: F.lit(str(number)).cast("decimal(38,0)")
        full = limit.cast("decimal(18,0)") * whole(rate.denominator) <= F.col("weight") * whole(rate.numerator)
        if sources.where(full).count() == n:
            share = F.col("weight") * F.lit(float(rate))
            return sources.withColumn("target", F.when(full, limit).otherwise(share).cast("double"))


def fly(sizes: Sequence[float], chances: Sequence[float], luck: np.random.Generator) -> list[float]:
    """Move chances to 0 or 1, keeping their sum and that of chance times size; two at most stay between."""
    out = list(chances)
    held: list[int] = []
    for k, (chance, draw) in enumerate(zip(chances, luck.random(len(out)).tolist())):
        if not CLOSE < chance < 1 - CLOSE:
            out[k] = float(round(chance))
            continue
        held.append(k)
        if len(held) < 3:
            continue
        a, b, c = held
        # The null space of the two constraints, one row of ones and one of sizes.
        way = (sizes[c] - sizes[b], sizes[a] - sizes[c], sizes[b] - sizes[a])
        if not any(way):
            way = (1.0, -1.0, 0.0)
        up = min((1 - out[i]) / w if w > 0 else -out[i] / w for i, w in zip(held, way) if w)
        down = min(out[i] / w if w > 0 else (out[i] - 1) / w for i, w in zip(held, way) if w)
        step = up if draw * (up + down) < down else -down
        for i, w in zip(held, way):
            out[i] += step * w
            if not CLOSE < out[i] < 1 - CLOSE:
                out[i] = float(round(out[i]))
        held = [i for i in held if 0 < out[i] < 1]
    return out


def land(sizes: Sequence[float], chances: Sequence[float]) -> list[float]:
    """Decide all that is open, the largest first, so that the words taken stay nearest to those expected."""
    out, owed = list(chances), 0.0
    for k in sorted((k for k, chance in enumerate(chances) if 0 < chance < 1), key=lambda k: -sizes[k]):
        owed += sizes[k] * chances[k]
        out[k] = float(2 * owed > sizes[k])
        owed -= sizes[k] * out[k]
    return out


def hold_back(sizes: Sequence[float], chances: Sequence[float], most: int = LANDED) -> dict[int, float]:
    """Chances of some undecided documents, spread over all sizes, that wait for the landing."""
    undecided = [k for k, chance in enumerate(chances) if 0 < chance < 1 and sizes[k]]
    return {k: chances[k] for k in undecided[::max(1, -(-len(undecided) // most))]}


def _decide(undecided: DataFrame) -> DataFrame:
    """Fly every group of a source once; where a source has a single group, land it too."""
    def decide(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("size", "descending"), ("key", "ascending"), ("chance", "ascending")])
        number, group, groups = (table[name][0].as_py() for name in ("number", "group", "groups"))
        sizes = table["size"].cast(pa.float64()).to_pylist()
        chances = table["chance"].to_pylist()
        waiting = hold_back(sizes, chances) if group == 0 else {}
        flown = fly(sizes, [0.0 if k in waiting else chance for k, chance in enumerate(chances)],
                    np.random.default_rng([number, group, groups]))
        chances = [waiting.get(k, chance) for k, chance in enumerate(flown)]
        if groups == 1:
            chances = land(sizes, chances)
        return table.set_column(table.schema.get_field_index("chance"), "chance", pa.array(chances))

    return undecided.groupBy("number", "group").applyInArrow(decide, undecided.schema)


def mix_sources(documents: DataFrame, weights: Sequence[int] = WEIGHTS, share: Fraction = SHARE) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every row: how many words of it the mix takes.

    Sources in order of their names, NULL last, have the given weights in turn and share
    ``share`` times all words; none gets more than ``MOST_REPEATS`` times its own. ``taken``
    is the document's size times how often it is taken. The same rows always give the same
    mix. Texts without a word and NULL have size 0, repeated rows count each, and other
    columns than doc_id, source and text play no part.
    """
    sized = stage(count_words(documents), "document-sizes")
    totals = stage(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"),
                                               F.isnull("source").alias("unnamed")), "source-sizes")
    numbered = stage(number_in_order(totals, ["unnamed", "source"], "number"), "numbered-sources")
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights)).cast("int") + 1)
    total = int(totals.agg(F.sum("source_size")).first()[0] or 0)
    targets = share_out(numbered.withColumn("weight", turn), total * share)

    copies = F.col("target") / F.greatest("source_size", F.lit(1))
    times = F.floor(copies + CLOSE).cast("long")
    groups = lambda rows: F.greatest(F.ceil(rows / GROUP_ROWS), F.lit(1)).cast("long")
    targets = stage(targets.select(F.col("source").alias("of"), "number", "source_size", "target", times.alias("times"),
                                   F.greatest(copies - times, F.lit(0.0)).alias("chance"), groups(F.col("rows")).alias("groups")), "targets")
    rows = sized.join(targets, sized["source"].eqNullSafe(targets["of"])).drop("source", "of")
    in_group = lambda: F.pmod(F.col("key"), F.col("groups")).alias("group")

    decided, most = [], None
    undecided = rows.select("*", in_group())
    while most is None or most > 1:
        done = stage(_decide(undecided), "decided-documents")
        decided.append(done.where("chance in (0, 1)"))
        most = done.agg(F.max("groups")).first()[0] or 0
        # Two documents at most are left of each group, and those that the first holds back.
        left = done.where("chance > 0 and chance < 1").drop("group")
        undecided = left.withColumn("groups", groups(2 * F.col("groups") + LANDED)).select("*", in_group())
    taken = F.col("size") * (F.col("times") + F.col("chance").cast("long"))
    return reduce(DataFrame.unionByName, decided).select("doc_id", "size", "source_size", "target", taken.alias("taken"))
