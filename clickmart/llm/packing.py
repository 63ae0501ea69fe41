"""Pack tokenized documents into training sequences of a fixed length.

Only lengths matter for packing, and there are at most as many lengths as tokens in a
sequence. So documents are counted by length, the counts are packed on the driver whatever
the number of documents, and every piece then finds its place by its rank among pieces of
its length.

The plan starts with Martello and Toth's dominance reduction: going from the longest piece
down, a set of up to three pieces is fixed as one sequence when no other way to fill that
sequence can be better, as when two pieces fill it exactly. What cannot be decided that way
goes best-fit: longest pieces first, each to the fullest open sequence that takes it.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickmart.sources.tables import stage

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
TOKENIZER = "byte_bpe_50k"
# How the vocabulary splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def _encoders(folder: str, name: str) -> tuple[tiktoken.Encoding, Tokenizer, tuple[str, ...]]:
    """The vocabulary in its fast form, the full tokenizer, and its special strings."""
    with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    full = Tokenizer.from_file(os.path.join(folder, f"{name}.json"))
    special = tuple(t.content for t in full.get_added_tokens_decoder().values())
    return tiktoken.Encoding(name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), full, special


def encode(text: str, folder: str, name: str = TOKENIZER) -> np.ndarray:
    """Token ids of a text as the tokenizer file gives them, without added tokens.

    The fast form knows no special tokens, so a text that spells one out goes to the full
    tokenizer. So does one that the fast form refuses, as it does very long runs of spaces.
    """
    fast, full, special = _encoders(folder, name)
    if not any(s in text for s in special):
        try:
            return fast.encode_to_numpy(text, disallowed_special=()).astype(np.uint32, copy=False)
        except ValueError:
            pass
    return np.array(full.encode(text, add_special_tokens=False).ids, dtype=np.uint32)


def cut_documents(documents: DataFrame, tokenizer_dir: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) for each piece of each tokenized document.

    A document ends with ``END_TOKEN``; NULL and empty texts are that token alone. Documents
    longer than a sequence are cut into full pieces, with what is left over coming first.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, piece, start, length, checks = [], [], [], [], []
            for k, text in enumerate(batch.column("text")):
                ids = np.append(encode(text.as_py() or "", tokenizer_dir), np.uint32(END_TOKEN)).astype("<u4")
                edges = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)] if len(ids) > capacity \
                    else [0, len(ids)]
                for n, (a, b) in enumerate(zip(edges, edges[1:])):
                    row.append(k)
                    piece.append(n)
                    start.append(a)
                    length.append(b - a)
                    checks.append(zlib.crc32(ids[a:b].tobytes()))
            yield pa.record_batch(
                [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                 *(pa.array(x, pa.int64()) for x in (start, length, checks))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


class _Lengths:
    """A multiset of piece lengths."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts.copy()

    def largest(self, limit: int) -> int:
        """The longest piece of at most this length, or 0."""
        found = np.flatnonzero(self.counts[:max(limit, 0) + 1])
        return int(found[-1]) if len(found) else 0

    def smallest(self, n: int) -> list[int]:
        found = np.flatnonzero(self.counts)[:n]
        return np.repeat(found, np.minimum(self.counts[found], n))[:n].tolist()

    def best_pair(self, limit: int) -> tuple[int, int]:
        """Two pieces with the largest sum within the limit, the longer first, or zeros."""
        best = (0, 0)
        for a in np.flatnonzero(self.counts[:limit]).tolist():
            self.counts[a] -= 1
            b = self.largest(min(a, limit - a))
            self.counts[a] += 1
            if b and a + b > sum(best):
                best = (a, b)
        return best


def reduce_by_dominance(counts: np.ndarray, capacity: int) -> tuple[list[tuple[tuple[int, ...], int]], np.ndarray]:
    """Sequences that can be fixed without loss, as (lengths, times), and the counts left over.

    ``counts[n]`` is the number of pieces of length n.
    """
    left, fixed = _Lengths(counts), []
    for length in range(capacity, 0, -1):
        while left.counts[length]:
            left.counts[length] -= 1  # the rest, without the piece in question
            room = capacity - length
            mate, small = left.largest(room), left.smallest(3)
            times, chosen = 1, None
            if not mate:
                chosen, times = (length,), int(left.counts[length]) + 1 if 2 * length > capacity else 1
            elif length + mate == capacity or sum(small[:2]) > room or len(small) < 2:
                chosen = (length, mate)
                times = (int(left.counts[length]) + 1) // 2 if mate == length else \
                    min(int(left.counts[length]) + 1, int(left.counts[mate]))
            elif sum(small) > room or len(small) < 3:
                a, b = left.best_pair(room)
                if mate >= a + b:
                    chosen = (length, mate)
                elif mate == a:
                    # Pieces longer than b: at most one besides a, or two of them are too long.
                    left.counts[a] -= 1
                    longer = np.repeat(np.arange(b + 1, a + 1), np.minimum(left.counts[b + 1:a + 1], 2))[:2]
                    left.counts[a] += 1
                    if len(longer) < 2 or longer.sum() > room:
                        chosen = (length, a, b)
            left.counts[length] += 1
            if chosen is None:
                break
            for n in chosen:
                left.counts[n] -= times
            fixed.append((chosen, times))
    return fixed, left.counts


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing over counts: (lengths, times) of the sequences."""
    open_bins: dict[int, list[list]] = {capacity: []}
    for length in np.flatnonzero(counts)[::-1].tolist():
        n = int(counts[length])
        while n:
            room = min((r for r, bins in open_bins.items() if r >= length and bins), default=0)
            filled, times = open_bins[room].pop() if room else ((), n)
            room = room or capacity
            # The sequence stays the fullest that takes this length until it is too full.
            fit = min(room // length, n)
            used = min(times, n // fit)
            if times > used and filled:
                open_bins[room].append([filled, times - used])
            open_bins.setdefault(room - fit * length, []).append([filled + (length,) * fit, used])
            n -= fit * used
    return [(tuple(filled), times) for bins in open_bins.values() for filled, times in bins]


@dataclass(frozen=True)
class Places:
    """Where the pieces of each length go: runs of places, in order of length and rank."""

    first: np.ndarray      # place number at which each run begins
    per_sequence: np.ndarray
    sequence: np.ndarray   # first sequence of the run
    offset: np.ndarray     # of the first piece of that length in its sequence
    length: np.ndarray
    start: np.ndarray      # by length: its first place number

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these ranks among their length."""
        place = self.start[length] + rank
        run = np.searchsorted(self.first, place, side="right") - 1
        inside = place - self.first[run]
        return (self.sequence[run] + inside // self.per_sequence[run],
                self.offset[run] + inside % self.per_sequence[run] * self.length[run])


def plan_places(counts: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> Places:
    """Pack pieces counted by length."""
    fixed, left = reduce_by_dominance(counts, capacity)
    runs, sequence = [], 0
    for lengths, times in fixed + best_fit(left, capacity):
        offset = 0
        for length in sorted(set(lengths), reverse=True):
            per = lengths.count(length)
            runs.append((length, sequence, per, offset, per * times))
            offset += per * length
        sequence += times
    table = np.array(sorted(runs), dtype=np.int64).reshape(-1, 5)
    first = np.cumsum(table[:, 4]) - table[:, 4]
    start = np.concatenate([[0], np.cumsum(counts)])[:len(counts)]
    return Places(first, table[:, 2], table[:, 1], table[:, 3], table[:, 0], start)


def pack_documents(documents: DataFrame, tokenizer_dir: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset) for every piece.

    Pieces of a sequence follow each other without gaps from offset 0.
    """
    pieces = stage(cut_documents(documents, tokenizer_dir, capacity).withColumn("part", F.spark_partition_id()),
                   "token-pieces")
    # One row per task and length; each task's pieces are ranked apart, then follow earlier tasks'.
    parts = stage(pieces.groupBy("part", "length").count(), "piece-counts")
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in parts.groupBy("length").agg(F.sum("count").alias("n")).collect():
        counts[row.length] = row.n
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("part", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    own = Window.partitionBy("part", "length").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (pieces.withColumn("own", F.row_number().over(own) - 1).join(before, ["part", "length"])
                    .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("own")).alias("rank")))
    shared = documents.sparkSession.sparkContext.broadcast(plan_places(counts, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = shared.value.find(batch.column("length").to_numpy(), batch.column("rank").to_numpy())
            yield pa.record_batch([*batch.columns[:5], pa.array(sequence), pa.array(offset)],
                                  names=[*batch.schema.names[:5], "sequence_id", "offset"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return ranked.mapInArrow(place, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, "
                                    "sequence_id long, offset long")
