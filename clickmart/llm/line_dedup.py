"""Line deduplication by overlapping windows of three lines.

Every three consecutive lines of a document form a window (lines without a word are passed
over). A window found in several places belongs to the first of them, by doc_id and then
by position; everywhere else its lines are covered. Covered positions of a document are
merged, so a long repeated passage goes as a whole while single common lines stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from clickmart.llm.textarrays import ASCII_SPACE, ngrams, text_blocks
from clickmart.sources.tables import stage

WINDOW_LINES = 3
_SECOND_STEP = 0xA24BAED4963EE407


def line_windows(documents: DataFrame) -> DataFrame:
    """(doc_id, text_key, begin, end, high, low): each window's lines, end exclusive, and its hash.

    ``text_key`` tells texts apart that share a doc_id.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, block in text_blocks(batch.column("text")):
                lines = block.lines()
                words = np.concatenate([[0], np.cumsum(~ASCII_SPACE[block.data])])
                written = np.flatnonzero(words[lines.end] > words[lines.begin])
                hashes, row = block.sound_hashes(lines.begin[written], lines.end[written]), lines.row[written]
                high, at = ngrams(hashes, row, WINDOW_LINES)
                low, _ = ngrams(hashes, row, WINDOW_LINES, _SECOND_STEP)
                number = written - np.searchsorted(lines.row, np.arange(block.rows))[row]
                of = pa.array(row[at] + first)
                yield pa.record_batch(
                    [batch.column("doc_id").take(of), batch.column("text_key").take(of),
                     pa.array(number[at].astype(np.int32)),
                     pa.array((number[at + WINDOW_LINES - 1] + 1).astype(np.int32)),
                     pa.array(high.view(np.int64)), pa.array(low.view(np.int64))],
                    names=["doc_id", "text_key", "begin", "end", "high", "low"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        cut, f"doc_id {kind}, text_key long, begin int, end int, high long, low long")


def repeated_lines(documents: DataFrame) -> DataFrame:
    """(doc_id, text_key, covered): line ranges that repeat an earlier place, for documents with any."""
    windows = stage(line_windows(documents), "line-windows")
    first = (windows.groupBy("high", "low")
                    .agg(F.count(F.lit(1)).alias("places"), F.min(F.struct("doc_id", "text_key", "begin")).alias("first"))
                    .where("places > 1"))
    # Stored, so that a window found in a third of all documents can be split by the join.
    later = (windows.join(stage(first, "repeated-windows"), ["high", "low"])
                    .where(~F.struct("doc_id", "text_key", "begin").eqNullSafe(F.col("first"))))
    return later.groupBy("doc_id", "text_key").agg(
        F.collect_set(F.struct("begin", "end")).alias("covered"))


@F.pandas_udf(StringType())
def _without(text: pd.Series, covered: pd.Series) -> pd.Series:
    """Each text without the covered ranges of lines; NULL where nothing is covered."""
    kept = []
    for whole, ranges in zip(text, covered):
        if ranges is None:
            kept.append(None)
            continue
        lines = whole.split("\n")
        keep = np.ones(len(lines), dtype=bool)
        for part in ranges:
            keep[part["begin"]:part["end"]] = False
        kept.append("\n".join(lines[k] for k in np.flatnonzero(keep)))
    return pd.Series(kept, dtype=object)


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated passages taken out of ``text``; other columns stay as they are.

    NULL and empty texts do not change, and neither do texts of fewer than three lines. A
    text that only repeats others becomes empty. Rows equal in doc_id and text count as one
    document and get the same result.
    """
    same = (F.col("d.doc_id").eqNullSafe(F.col("r.doc_id"))
            & (F.xxhash64("d.text") == F.col("r.text_key")))
    joined = documents.alias("d").join(repeated_lines(documents).alias("r"), same, "left")
    # Only texts that change are sent to the function, which runs for every row.
    changing = F.when(F.col("r.covered").isNotNull(), F.col("d.text"))
    trimmed = F.coalesce(_without(changing, "r.covered"), "d.text")
    return joined.select(*[trimmed.alias("text") if c == "text" else F.col(f"d.`{c}`") for c in documents.columns])
