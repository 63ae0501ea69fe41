"""Compress vectors to short codes: each part of a vector becomes the number of its nearest entry.

Components are turned into integers, and a vector is cut into equal parts with a codebook
each. Codebooks are fitted to all vectors in rounds: every part goes to its nearest entry,
and the entry moves to the middle of its parts. All of it is integer arithmetic, so the
result does not depend on how rows are spread over the cluster.

Nearest entries are found in a geometric near-neighbour access tree over each codebook. Some
entries are split points, the others belong to the nearest of them. For every split point the
tree keeps the range of distances to the entries below every other one. The distances from a
vector to the split points then rule out whole subtrees: those whose range it cannot reach
within the best distance found. Ranges are compared in floating point with a margin on the
safe side, and only strictly worse subtrees go; what is left is settled in integers, ties to
the lower entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.sources.tables import stage

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
SPLITS = 4
# Larger components have squared distances beyond 64 bits.
LARGEST = 2.0 ** 15
MARGIN = 1e-9
CHUNK_ROWS = 8192


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer points (rows) to entries (columns)."""
    return np.stack([((points - entry) ** 2).sum(axis=1) for entry in entries], axis=1)


@dataclass
class Nearest:
    """The best entry of each point so far."""

    squared: np.ndarray
    entry: np.ndarray

    def offer(self, rows: np.ndarray, squared: np.ndarray, entry: int) -> None:
        old, best = self.squared[rows], self.entry[rows]
        better = (squared < old) | ((squared == old) & (entry < best))
        self.squared[rows[better]] = squared[better]
        self.entry[rows[better]] = entry


@dataclass
class NearTree:
    """Split points, the subtree below each, and how far its entries are from every split point."""

    entries: np.ndarray
    numbers: np.ndarray
    splits: np.ndarray = field(init=False)
    below: list[NearTree | None] = field(init=False)
    nearest: np.ndarray = field(init=False)
    farthest: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        chosen = [0]
        while len(chosen) < min(SPLITS, len(self.entries)):
            apart = squared_distances(self.entries, self.entries[chosen]).min(axis=1)
            apart[chosen] = -1
            chosen.append(int(apart.argmax()))
        self.splits = np.array(chosen)
        rest = np.setdiff1d(np.arange(len(self.entries)), self.splits)
        apart = squared_distances(self.entries[rest], self.entries[self.splits])
        owner = apart.argmin(axis=1)
        self.below, shape = [], (len(chosen), len(chosen))
        self.nearest, self.farthest = np.zeros(shape), np.zeros(shape)
        for k in range(len(chosen)):
            mine = rest[owner == k]
            self.below.append(NearTree(self.entries[mine], self.numbers[mine]) if len(mine) else None)
            if len(mine):
                roots = np.sqrt(apart[owner == k].astype(np.float64))
                self.nearest[:, k], self.farthest[:, k] = roots.min(axis=0), roots.max(axis=0)

    def search(self, points: np.ndarray, rows: np.ndarray, found: Nearest) -> None:
        """Offer to ``found`` every entry that may be the nearest of the points in ``rows``."""
        squared = squared_distances(points[rows], self.entries[self.splits])
        for k, number in enumerate(self.numbers[self.splits].tolist()):
            found.offer(rows, squared[:, k], number)
        away = np.sqrt(squared.astype(np.float64))
        for k, subtree in enumerate(self.below):
            if subtree is None:
                continue
            best = np.sqrt(found.squared[rows].astype(np.float64))[:, None]
            slack = MARGIN * (1 + away + best + self.farthest[:, k])
            out = (away - best > self.farthest[:, k] + slack) | (away + best < self.nearest[:, k] - slack)
            left = rows[~out.any(axis=1)]
            if len(left):
                subtree.search(points, left, found)


def nearest_entries(points: np.ndarray, tree: NearTree) -> Nearest:
    """The nearest entry of each integer point, ties to the lowest number."""
    found = Nearest(np.full(len(points), np.iinfo(np.int64).max), np.full(len(points), np.iinfo(np.int64).max))
    if len(points):
        tree.search(points, np.arange(len(points)), found)
    return found


def whole_vectors(table: DataFrame, key: str, vector: str, parts: int = PARTS) -> DataFrame:
    """Rows whose vector can be coded, as (key, ..., vector of integers).

    Left out are vectors that are NULL, hold a NULL, an infinite or not-a-number component or
    one of ``LARGEST`` or more, and those whose length is no multiple of ``parts``.
    """
    values = F.col(vector)
    usable = F.forall(values, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))  # NaN is above all numbers
    kept = table.where(values.isNotNull() & (F.size(values) > 0) & (F.size(values) % parts == 0) & usable)
    return kept.withColumn(vector, F.transform(values, lambda x: F.floor(x.cast("double") * SCALE).cast("int")))


def _chunks(batch: pa.RecordBatch, vector: str, parts: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The batch's vectors, some thousand at a time: first row, and the rows of each part."""
    for first in range(0, batch.num_rows, CHUNK_ROWS):
        column = batch.column(vector).slice(first, CHUNK_ROWS)
        table = column.flatten().to_numpy().astype(np.int64).reshape(len(column), -1)
        yield first, np.split(table, parts, axis=1)


def fit_codebooks(vectors: DataFrame, key: str, vector: str, parts: int = PARTS, entries: int = ENTRIES,
                  rounds: int = ROUNDS) -> list[np.ndarray]:
    """One array of entries per part, fitted to all vectors in the given rounds.

    They start as the parts of the vectors with the smallest keys. An entry that no part is
    nearest to stays as it is. A task reports a count and a sum for each entry, so what
    reaches the driver does not grow with the table.
    """
    first = vectors.orderBy(F.col(key).asc_nulls_last(), vector).limit(entries).select(vector).collect()
    books = [np.array(part, dtype=np.int64) for part in
             np.split(np.array([row[0] for row in first], dtype=np.int64), parts, axis=1)] if first else []
    for _ in range(rounds if first else 0):
        trees = [NearTree(book, np.arange(len(book))) for book in books]

        def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = [np.zeros((len(tree.entries), tree.entries.shape[1] + 1), dtype=np.int64) for tree in trees]
            for batch in batches:
                for _, pieces in _chunks(batch, vector, parts):
                    for piece, tree, total in zip(pieces, trees, sums):
                        entry = nearest_entries(piece, tree).entry
                        order = np.argsort(entry, kind="stable")
                        used, begin = np.unique(entry[order], return_index=True)
                        total[used, 0] += np.diff([*begin, len(entry)])
                        total[used, 1:] += np.add.reduceat(piece[order], begin, axis=0)
            rows = [(part, entry, row.tolist()) for part, total in enumerate(sums) for entry, row in enumerate(total) if row[0]]
            yield pa.record_batch([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.int32()),
                                   pa.array([r[2] for r in rows], pa.list_(pa.int64()))], names=["part", "entry", "sums"])

        gathered = vectors.select(vector).mapInArrow(gather, "part int, entry int, sums array<long>")
        totals = gathered.select("part", "entry", F.posexplode("sums").alias("at", "value")).groupBy("part", "entry", "at").agg(
            F.sum("value").alias("value")).groupBy("part", "entry").agg(
            F.map_from_entries(F.collect_list(F.struct("at", "value"))).alias("sums")).collect()
        for row in totals:
            books[row.part][row.entry] = [row.sums[k + 1] // row.sums[0] for k in range(books[row.part].shape[1])]
    return books


def encode_vectors(vectors: DataFrame, books: list[np.ndarray], key: str, vector: str, carried: tuple[str, ...] = ()) -> DataFrame:
    """(key, carried columns, code, error): the entries' numbers in hex, and the squared distance to them."""
    trees = [NearTree(book, np.arange(len(book))) for book in books]
    names = [key, *carried]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = [], [np.zeros(0, dtype=np.int64)]
            for _, pieces in _chunks(batch, vector, len(trees)):
                found = [nearest_entries(piece, tree) for piece, tree in zip(pieces, trees)]
                numbers = np.stack([f.entry for f in found], axis=1).astype(np.uint8)
                codes += [row.tobytes().hex() for row in numbers]
                errors.append(sum(f.squared for f in found))
            yield pa.record_batch([*map(batch.column, names), pa.array(codes, pa.string()), pa.array(np.concatenate(errors))],
                                  names=[*names, "code", "error"])

    types = [f"{name} {vectors.schema[name].dataType.simpleString()}" for name in names]
    return vectors.select(*names, vector).mapInArrow(encode, ", ".join([*types, "code string", "error long"]))


def codebooks_digest(books: list[np.ndarray]) -> str:
    """SHA-256 over all components in decimal, by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()


def compress_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """(key, code, error, label_error, codebooks_sha256) for every vector that can be coded.

    ``label_error`` adds up the errors of all vectors with the same label, NULL being one too.
    Rows that ``whole_vectors`` leaves out have no row here; repeated rows are coded each. With
    fewer vectors than entries, the codebooks are that much shorter. All vectors must have the
    same length.
    """
    vectors = stage(whole_vectors(table.select(key, vector, label), key, vector), "integer-vectors")
    books = fit_codebooks(vectors, key, vector)
    coded = stage(encode_vectors(vectors, books, key, vector, (label,)), "vector-codes")
    totals = stage(coded.groupBy(F.col(label).alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(totals, coded[label].eqNullSafe(totals["of"])).select(
        key, "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256"))
