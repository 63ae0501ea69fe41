"""Exact substring deduplication: remove every byte inside a long string that occurs twice.

A string of ``LENGTH`` bytes starts at nearly every byte of a corpus, too many to compare
one by one. Each such window is therefore filed under its anchor, the ``ANCHOR_BYTES``-byte
stretch with the smallest hash in it. The anchor depends on the window's bytes alone, so
equal windows have equal anchors at equal offsets, and neighbouring windows mostly share
one anchor. That gives one region, a run of windows, per hundred bytes or so.

Regions are settled together: equal regions hold only repeated windows, and a region whose
anchor occurs nowhere else holds none. What is left, the edges of shared passages, is cut
into short runs of windows and settled again, and at last window by window. Only one region
of each kind is cut further, so a passage shared by a third of all documents costs no more
than one shared by two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.llm.textarrays import TextBlock, mix, text_blocks
from clickmart.sources.tables import stage

LENGTH = 400
ANCHOR_BYTES = 128
RUN_WINDOWS = 16
SCAN_BYTES = 256 * 1024  # searched at once; every byte needs some 200 bytes of memory
# Names a text in 96 bits, so that even among billions of texts no two others share a name.
PLACE = ["place", "place_more"]
PIECE = "core long, whole long, place long, place_more int, anchor int, begin int, end int"
_NAMES = ["core", "whole", *PLACE, "anchor", "begin", "end"]


def _text_place() -> list[Column]:
    """The name of a text: rows equal in doc_id and text share it, and count as two places."""
    return [F.xxhash64("doc_id", "text").alias("place"), F.hash("doc_id", "text").alias("place_more")]


def _piece_batch(core, whole, texts: pa.RecordBatch, row, anchor, begin, end) -> pa.RecordBatch:
    return pa.record_batch([pa.array(core.view(np.int64)), pa.array(whole.view(np.int64)),
                            *(texts.column(c).take(pa.array(row)) for c in PLACE), *(pa.array(x.astype(np.int32)) for x in (anchor, begin, end))], names=_NAMES)


def _stretches(block: TextBlock) -> Iterator[tuple[int, TextBlock]]:
    """A block, or the parts of a longer text, each with where it begins.

    Every window lies whole in one part, so memory does not follow the length of a text.
    """
    if len(block.data) <= SCAN_BYTES:
        yield 0, block
        return
    for begin in range(0, len(block.data) - LENGTH + 1, SCAN_BYTES):
        part = block.data[begin:begin + SCAN_BYTES + LENGTH - 1]
        yield begin, TextBlock(part, np.array([0, len(part)]))


def window_anchors(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Regions of a block: anchor position, first window, window after the last, and row."""
    none = np.zeros(0, dtype=np.int64)
    count = len(block.data) - ANCHOR_BYTES + 1
    if len(block.data) < LENGTH:
        return none, none, none, none
    at = np.arange(count)
    # Hash above, position below: the smallest value is the leftmost of the smallest hashes.
    keys = (block.hashes(at, at + ANCHOR_BYTES) & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    width = LENGTH - ANCHOR_BYTES + 1
    table = np.full(-(-count // width) * width, 2**64 - 1, dtype=np.uint64)
    table[:count] = keys
    table = table.reshape(-1, width)
    before = np.minimum.accumulate(table, axis=1).ravel()
    after = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    window = np.arange(len(block.data) - LENGTH + 1)
    row = block.row_of(window)
    inside = window + LENGTH <= block.starts[row + 1]
    window, row = window[inside], row[inside]
    if not len(window):
        return none, none, none, none
    anchor = (np.minimum(after[window], before[window + width - 1]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])]))
    last = np.concatenate([first[1:], [len(window)]]) - 1
    return anchor[first], window[first], window[last] + 1, row[first]


def _regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, _, texts in text_blocks(batch.column("text"), SCAN_BYTES):
            for shift, block in _stretches(texts):
                anchor, begin, end, row = window_anchors(block)
                start = block.starts[row] - shift
                yield _piece_batch(block.hashes(anchor, anchor + ANCHOR_BYTES), block.hashes(begin, end + LENGTH - 1),
                                   batch, row + first, anchor - start, begin - start, end - start)


def _cut(run: int):
    """Cut regions into runs of ``run`` windows, lined up by their distance from the anchor."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors, begins, ends, bases = (batch.column(c).to_numpy().astype(np.int64)
                                            for c in ("anchor", "begin", "end", "base"))
            for first, last, block in text_blocks(batch.column("bytes"), SCAN_BYTES):
                anchor, begin, end, base = (x[first:last] for x in (anchors, begins, ends, bases))
                low, high = (anchor - end + 1) // run, (anchor - begin) // run
                count = high - low + 1
                row = np.repeat(np.arange(len(count)), count)
                number = low[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                near, far = anchor[row] - number * run, anchor[row] - number * run - run + 1
                shift = block.starts[row] - base[row]
                # What all windows of a full run share, even where this one is cut short.
                core = block.hashes(near + shift, far + LENGTH + shift)
                begin, end = np.maximum(far, begin[row]), np.minimum(near + 1, end[row])
                whole = block.hashes(begin + shift, end + LENGTH - 1 + shift)
                if run == 1:
                    core = block.hashes(begin + shift, begin + LENGTH // 2 + shift)
                salt = mix(number.astype(np.uint64))
                yield _piece_batch(core ^ salt, whole ^ salt, batch, row + first, anchor[row], begin, end)
    return cut


def _settle(pieces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Byte ranges of repeated pieces, and one piece of each kind that is alike only in its core."""
    kinds = stage(pieces.groupBy("core", "whole").agg(
        F.count(F.lit(1)).alias("places"),
        F.min(F.struct(*PLACE, "anchor", "begin", "end")).alias("one")), "piece-kinds")
    repeated = kinds.where("places > 1").select("core", "whole")
    covered = pieces.join(repeated, ["core", "whole"]).select(
        *PLACE, "begin", (F.col("end") + LENGTH - 1).alias("end"))
    alike = stage(kinds.groupBy("core").count().where("count > 1").select("core"), "shared-cores")
    return covered, kinds.join(alike, "core").select("one.*")


def repeated_ranges(documents: DataFrame) -> DataFrame:
    """(place, place_more, ranges): byte ranges of each text that are covered by repeated strings."""
    texts = documents.select(*_text_place(), "text").where(F.octet_length("text") >= LENGTH)
    regions = stage(texts.mapInArrow(_regions, PIECE), "regions")
    covered, unclear = _settle(regions)
    found = [covered]
    # A text may stand in several rows; its bytes are the same in all of them.
    shared = texts.join(stage(unclear, "unclear-regions"), PLACE).select(
        *PLACE, "anchor", "begin", "end", F.col("begin").alias("base"),
        F.expr(f"substring(encode(text, 'utf-8'), begin + 1, end - begin + {LENGTH - 1})").alias("bytes"))
    shared = stage(shared.dropDuplicates([*PLACE, "anchor", "begin"]), "unclear-texts")
    covered, unclear = _settle(stage(shared.mapInArrow(_cut(RUN_WINDOWS), PIECE), "runs"))
    found.append(covered)
    runs = (shared.select(*PLACE, "anchor", "base", "bytes").join(unclear, [*PLACE, "anchor"])
                  .where("begin >= base and end - base + {0} <= length(bytes)".format(LENGTH - 1)))
    windows = stage(runs.select(*PLACE, "anchor", "begin", "end", "base", "bytes")
                        .mapInArrow(_cut(1), PIECE), "windows")
    found.append(_settle(windows)[0])
    every = found[0].unionByName(found[1]).unionByName(found[2])
    return every.groupBy(*PLACE).agg(F.collect_set(F.struct("begin", "end")).alias("ranges"))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        kept, removed = [], []
        texts, ranges = batch.column("text").cast(pa.large_binary()).fill_null(b""), batch.column("ranges")
        for text, found in zip(texts, ranges):
            text, merged = text.as_py(), []
            if found.is_valid:
                begin, end = (found.values.field(k).to_numpy() for k in (0, 1))
                order = np.argsort(begin, kind="stable")
                begin, end = begin[order], np.maximum.accumulate(end[order])
                new = np.flatnonzero(np.concatenate([[True], begin[1:] > end[:-1]]))
                last = np.concatenate([new[1:], [len(begin)]]) - 1
                merged = list(zip(begin[new].tolist(), end[last].tolist()))
                edges = [0, *(x for pair in merged for x in pair), len(text)]
                text = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            kept.append(text)
            removed.append([{"begin": a, "end": b} for a, b in merged])
        yield pa.record_batch([batch.column("doc_id"), pa.array(kept, pa.binary()), pa.array(removed, span)],
                              names=["doc_id", "kept", "removed"])


def drop_repeated_strings(documents: DataFrame) -> DataFrame:
    """(doc_id, kept, removed) per document: the remaining bytes, and the byte ranges taken out.

    Every byte covered by a string of ``LENGTH`` bytes that starts anywhere else too is
    removed, in all of its places. NULL, empty and shorter texts keep everything. Two equal
    rows repeat each other.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", "text", *_text_place())
    return (texts.join(repeated_ranges(documents), PLACE, "left").select("doc_id", "text", "ranges")
                 .mapInArrow(_remove, f"doc_id {kind}, kept binary, removed array<struct<begin:int,end:int>>"))
