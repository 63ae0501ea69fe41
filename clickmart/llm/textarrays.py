"""Whole texts as flat numpy arrays: words, lines and span hashes without per-word Python.

The document operators read Arrow batches of texts. A batch is cut into blocks of a few
megabytes (a longer text is a block of its own), and everything in a block is computed
over its UTF-8 bytes at once, so memory follows the block and not the batch.

Span hashes are 64-bit polynomial hashes taken from one running sum, finished with a
bit mixer. Equal bytes have equal hashes wherever they stand. Long strings of a regular
pattern can be made to share such a hash, so what decides whether lines or words are equal
takes ``sound_hashes``, which reads each long span by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 1024 * 1024
LONG_SPAN = 128
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_STEP = 0xD6E8FEB86659FD93


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so distinct stay distinct)."""
    h = values.astype(np.uint64, copy=True)
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def byte_set(chars: bytes) -> np.ndarray:
    """Lookup table that is True for the given byte values."""
    table = np.zeros(256, dtype=bool)
    table[list(chars)] = True
    return table


ASCII_SPACE = byte_set(b" \t\n\x0b\x0c\r")
# White space, control characters and ASCII punctuation: what stands between plain words.
ASCII_SEPARATORS = byte_set(bytes(b for b in range(128) if not chr(b).isalnum()))
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_powers: dict[str, np.ndarray] = {}


def _power_table(name: str, base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the life of the worker."""
    table = _powers.get(name)
    if table is None or len(table) < n:
        table = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if n <= 8 * BLOCK_BYTES:
            _powers[name] = table
    return table[:n]


@dataclass(frozen=True)
class Spans:
    """Byte ranges of a block, in order, with the block row each one lies in."""

    begin: np.ndarray
    end: np.ndarray
    row: np.ndarray

    def __len__(self) -> int:
        return len(self.begin)


@dataclass(frozen=True)
class TextBlock:
    """Some texts of a batch: their bytes end to end, and where each text starts."""

    data: np.ndarray
    starts: np.ndarray  # one more than there are texts

    @property
    def rows(self) -> int:
        return len(self.starts) - 1

    @cached_property
    def _sums(self) -> np.ndarray:
        n = len(self.data)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * _power_table("up", _BASE, n), out=sums[1:])
        return sums

    def hashes(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """One hash per byte range."""
        down = _power_table("down", _BASE_INVERSE, len(self.data) + 1)
        return mix((self._sums[end] - self._sums[begin]) * down[begin])

    def sound_hashes(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """One hash per byte range, also for long ranges that were written to collide."""
        found = self.hashes(begin, end)
        long = np.flatnonzero(end - begin > LONG_SPAN)
        view = memoryview(self.data)
        found[long] = [xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(begin[long].tolist(), end[long].tolist())]
        return found

    def per_row(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        sums = np.zeros(len(flags) + 1, dtype=np.int64)
        np.cumsum(flags, out=sums[1:])
        return sums[self.starts[1:]] - sums[self.starts[:-1]]

    def words(self, separators: np.ndarray = ASCII_SPACE) -> Spans:
        """Maximal runs of bytes that are not separators, cut at text ends."""
        inside = ~separators[self.data]
        n = len(inside)
        edge = np.zeros(n + 1, dtype=bool)
        edge[self.starts] = True
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1] | edge[1:n]
        closes[:-1] &= ~inside[1:] | edge[1:n]
        begin = np.flatnonzero(opens)
        return Spans(begin, np.flatnonzero(closes) + 1, self.row_of(begin))

    def lines(self) -> Spans:
        """What stands between line feeds; an empty text has one empty line."""
        breaks = np.flatnonzero(self.data == 10)
        rows = np.arange(self.rows)
        begin = np.concatenate([self.starts[:-1], breaks + 1])
        end = np.concatenate([self.starts[1:], breaks])
        row_of_break = self.row_of(breaks)
        row = np.concatenate([rows, row_of_break])
        order = np.lexsort((begin, row))
        end_order = np.lexsort((end, row))
        return Spans(begin[order], end[end_order], row[order])

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        """The text each byte position lies in (empty texts hold none)."""
        return np.searchsorted(self.starts, positions, side="right") - 1


def _buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets of the texts of a column, and its bytes."""
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    return offsets, np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES,
                lower: bool = False) -> Iterator[tuple[int, int, TextBlock]]:
    """Cut a column of texts into blocks: (first row, row after the last, block).

    NULL reads as the empty text. Binary values are taken as they are. With ``lower``, texts
    are brought to lower case, block by block.
    """
    if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
        column = column.cast(pa.large_binary()).fill_null(b"")
    else:
        column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets, data = _buffers(column)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        if lower:
            starts, own = _buffers(lowered(column.slice(first, last - first)))
        else:
            starts, own = offsets[first:last + 1], data
        yield first, last, TextBlock(own[starts[0]:starts[-1]], starts - starts[0])
        first = last


def ngrams(hashes: np.ndarray, rows: np.ndarray, n: int,
           step: int = _STEP) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of n neighbouring items within one text, and the index each one starts at.

    Another odd ``step`` gives a second, independent hash of the same items.
    """
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    joined = hashes[:count].copy()
    for k in range(1, n):
        joined *= np.uint64(step)
        joined += hashes[k:k + count]
    at = np.flatnonzero(rows[:count] == rows[n - 1:])
    return mix(joined[at]), at


def distinct_in_rows(hashes: np.ndarray, rows: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each row in order, and where each row's begin (one more than rows).

    ``rows`` must not decrease.
    """
    hashes = hashes.copy()
    cuts = np.searchsorted(rows, np.arange(n_rows + 1))
    for begin, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        hashes[begin:end].sort()
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[cuts]


def repeated_in_rows(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags, in input order: occurs twice or more in its row; occurs earlier in its row."""
    if not len(hashes):
        return np.zeros(0, dtype=bool), np.zeros(0, dtype=bool)
    keys = mix(hashes + mix(rows.astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    same = ordered[1:] == ordered[:-1]
    later, several = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    later[order[1:]] = same
    several[order[1:]] = same
    several[order[:-1]] |= same
    return several, later


def lowered(column: pa.Array) -> pa.Array:
    """Texts in lower case; where a text is not valid UTF-8, only ASCII letters change."""
    column = column.cast(pa.large_string())
    try:
        return pc.utf8_lower(column)
    except pa.ArrowInvalid:
        return pc.ascii_lower(column)
