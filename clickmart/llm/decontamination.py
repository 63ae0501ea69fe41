"""Benchmark decontamination: short test items inside documents of any length.

The measure is containment: the share of an item's five-word shingles that a document
holds. MinHash estimates similarity of like-sized sets, so both sides are partitioned by
size. Items are put in classes by their number of shingles (up to 8, 16, 32, ...), and for
each class every document is read as overlapping passages of twice the class size, so an
item within a text always lies whole within one passage. That bounds the similarity of an
item and the passage around it from below, and the bound sets how many hash functions a
class needs for the target recall. Candidates are verified on the full shingle sets.

Benchmarks are searched in blocks of at most ``ITEMS_PER_BLOCK`` items; one block's index
is what is sent to the tasks. Documents are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from clickmart.llm.textarrays import ASCII_SEPARATORS, TextBlock, distinct_in_rows, mix, ngrams, text_blocks

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
RECALL = 0.999
ITEMS_PER_BLOCK = 20_000


def shingles(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of five neighbouring words, punctuation aside, and the row of each."""
    words = block.words(ASCII_SEPARATORS)
    hashes, at = ngrams(block.hashes(words.begin, words.end), words.row, SHINGLE_WORDS)
    return hashes, words.row[at]


@dataclass(frozen=True)
class SizeClass:
    """Items of about one size: for each hash function, their smallest values in order."""

    size: int
    factors: np.ndarray
    values: np.ndarray  # one row per hash function
    items: np.ndarray   # the item each value belongs to

    def candidates(self, hashes: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, item) pairs that share a smallest value with some passage of the row."""
        length = np.diff(cuts)
        pieces = -(-length // self.size)
        row = np.repeat(np.arange(len(length)), pieces)
        number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin = cuts[row] + number * self.size
        if not len(begin):
            return row, row
        followed = np.flatnonzero(row[1:] == row[:-1])
        found = []
        for factor, values, items in zip(self.factors, self.values, self.items):
            least = np.minimum.reduceat(hashes * factor, begin)
            passage = least.copy()
            passage[followed] = np.minimum(least[followed], least[followed + 1])
            low = np.searchsorted(values, passage, side="left")
            several = np.searchsorted(values, passage, side="right") - low
            at = np.flatnonzero(several)
            if len(at):
                offset = np.arange(several[at].sum()) - np.repeat(np.cumsum(several[at]) - several[at], several[at])
                found.append(row[np.repeat(at, several[at])] * 2**32 + items[np.repeat(low[at], several[at]) + offset])
        pairs = np.unique(np.concatenate(found)) if found else np.zeros(0, dtype=np.int64)
        return pairs >> 32, pairs & (2**32 - 1)


@dataclass(frozen=True)
class BenchmarkIndex:
    """The items of one block: their ids, shingle sets and size classes."""

    ids: list
    hashes: np.ndarray
    cuts: np.ndarray
    classes: list[SizeClass]


def index_items(ids: list, texts: list[str | None], containment: float = CONTAINMENT) -> BenchmarkIndex:
    """Index one block of items, to be found where a text holds at least this share of them.

    Items under five words have no shingles and match nothing.
    """
    hashes, cuts = [], [0]
    for _, _, block in text_blocks(pa.array(texts, pa.large_string()), lower=True):
        own, bounds = distinct_in_rows(*shingles(block), block.rows)
        hashes.append(own)
        cuts.extend((bounds[1:] + cuts[-1] - bounds[0]).tolist())
    hashes, cuts = np.concatenate([*hashes, np.zeros(0, dtype=np.uint64)]), np.array(cuts)
    sizes = np.diff(cuts)
    level = np.maximum(np.ceil(np.log2(np.maximum(sizes, 1))), 3).astype(int)
    classes = []
    for k in sorted(set(level[sizes > 0].tolist())):
        items = np.flatnonzero((level == k) & (sizes > 0))
        shared = containment * sizes[items].min()
        least = shared / (2 * 2**k + sizes[items].min() - shared)
        count = math.ceil(math.log(1 - RECALL) / math.log(1 - least))
        factors = mix(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)
        of = np.concatenate([np.arange(cuts[i], cuts[i + 1]) for i in items])
        begin = np.cumsum(sizes[items]) - sizes[items]
        values = np.stack([np.minimum.reduceat(hashes[of] * f, begin) for f in factors])
        order = np.argsort(values, axis=1)
        classes.append(SizeClass(2**k, factors, np.take_along_axis(values, order, 1), items[order]))
    return BenchmarkIndex(ids, hashes, cuts, classes)


def _leaks_of(block: TextBlock, index: BenchmarkIndex, least: float) -> list[tuple[int, int, float]]:
    """(row, item, containment) for texts of a block that hold enough of an item."""
    hashes, rows = shingles(block)
    cuts = np.searchsorted(rows, np.arange(block.rows + 1))
    found = [size_class.candidates(hashes, cuts) for size_class in index.classes]
    leaks = []
    for row, item in {pair for rows, items in found for pair in zip(rows.tolist(), items.tolist())}:
        own = index.hashes[index.cuts[item]:index.cuts[item + 1]]
        held = np.isin(own, hashes[cuts[row]:cuts[row + 1]]).sum()
        if held >= least * len(own):
            leaks.append((row, item, float(held / len(own))))
    return leaks


def find_leaks(documents: DataFrame, benchmark: DataFrame, least: float = CONTAINMENT,
               items_per_block: int = ITEMS_PER_BLOCK) -> DataFrame:
    """(doc_id, item_id, containment) for each document that holds a benchmark item.

    NULL and empty texts hold nothing. Repeated items and documents give repeated rows.
    """
    blocks = max(1, -(-benchmark.count() // items_per_block))
    item_kind = benchmark.schema["item_id"].dataType.simpleString()
    doc_kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", "text")

    def search(k: int) -> DataFrame:
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).select("item_id", "text").collect()
        shared = documents.sparkSession.sparkContext.broadcast(
            index_items([r.item_id for r in rows], [r.text for r in rows], least))

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                ids = batch.column("doc_id")
                for first, _, block in text_blocks(batch.column("text"), lower=True):
                    leaks = _leaks_of(block, index, least)
                    yield pa.record_batch(
                        [ids.take(pa.array([first + row for row, _, _ in leaks], pa.int64())),
                         pa.array([index.ids[item] for _, item, _ in leaks], benchmark_type),
                         pa.array([share for _, _, share in leaks], pa.float64())],
                        names=["doc_id", "item_id", "containment"])

        return texts.mapInArrow(scan, f"doc_id {doc_kind}, item_id {item_kind}, containment double")

    benchmark_type = to_arrow_type(benchmark.schema["item_id"].dataType)
    return reduce(DataFrame.unionByName, map(search, range(blocks)))
