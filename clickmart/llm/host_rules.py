"""Quality rules judged by host: documents fail rules, and hosts fail with their documents.

Each document is counted in one pass (words, symbols, repeated lines and word windows) and
checked against the rules. Some rules reject a document by themselves. Others (symbols,
repeated lines, odd word lengths) also fit tables, verse or code, so they only count against
its host. Failures of both are added up by host. A host with few documents says little, so its failure rate is shrunk towards the other hosts' by a beta prior whose mean
and strength are estimated from all hosts. Hosts whose shrunk rate is too high are
rejected, and the verdict is joined back to their documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.llm.textarrays import ASCII_SPACE, TextBlock, byte_set, ngrams, repeated_in_rows, text_blocks
from clickmart.sources.tables import stage

SYMBOLS = byte_set(b"#*$%&|<>")
WINDOW_WORDS = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
MOST_SYMBOLS_PERCENT = 10  # of the number of words
MOST_REPEATED_LINES_PERCENT = 30
WORD_LENGTHS = (3, 10)  # on average
MOST_HOST_FAILURES = 0.5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_COUNTED = (*COUNTS, "n_lines", "n_wide")


def count_text(block: TextBlock) -> np.ndarray:
    """The ``COUNTS`` of each text, its lines with a word and its characters of three or more bytes."""
    rows = block.rows
    words = block.words()
    in_word = ~ASCII_SPACE[block.data]
    lines = block.lines()
    in_words = np.concatenate([[0], np.cumsum(in_word)])
    written = in_words[lines.end] > in_words[lines.begin]
    _, again = repeated_in_rows(block.sound_hashes(lines.begin[written], lines.end[written]), lines.row[written])
    windows, at = ngrams(block.sound_hashes(words.begin, words.end), words.row, WINDOW_WORDS)
    several, _ = repeated_in_rows(windows, words.row[at])
    cover = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(cover, at[several], 1)
    np.add.at(cover, at[several] + WINDOW_WORDS, -1)
    covered = np.cumsum(cover[:-1]) > 0
    return np.stack([
        np.bincount(words.row, minlength=rows),
        block.per_row(in_word & ((block.data & 0xC0) != 0x80)),
        block.per_row(SYMBOLS[block.data]),
        np.bincount(lines.row[written][again], minlength=rows),
        np.bincount(words.row[covered], minlength=rows),
        np.bincount(lines.row[written], minlength=rows),
        block.per_row(block.data >= 0xE0)], axis=1).astype(np.int64)


def count_documents(documents: DataFrame, host: str) -> DataFrame:
    """(doc_id, host, counts...) per document; NULL texts count as empty."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [count_text(block) for _, _, block in text_blocks(batch.column("text"))]
            table = np.concatenate([*found, np.zeros((0, len(_COUNTED)), dtype=np.int64)])
            yield pa.record_batch([batch.column("doc_id"), batch.column("host"), *map(pa.array, table.T.copy())],
                                  names=["doc_id", "host", *_COUNTED])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col(host).cast("string").alias("host"), "text").mapInArrow(
        count, f"doc_id {kind}, host string, " + ", ".join(f"{c} long" for c in _COUNTED))


def fails_rules() -> Column:
    """Too few words, or too many of them in repeated windows."""
    return ((F.col("n_words") < LEAST_WORDS)
            | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))


def speaks_against_host() -> Column:
    """Fails the rules, or has too many symbols or repeated lines, or too short or long words.

    Characters of three or more bytes do not make a word long: among them are the scripts
    written without spaces.
    """
    shortest, longest = WORD_LENGTHS
    return (fails_rules()
            | (100 * F.col("n_symbols") > MOST_SYMBOLS_PERCENT * F.col("n_words"))
            | (100 * F.col("n_dup_lines") > MOST_REPEATED_LINES_PERCENT * F.col("n_lines"))
            | (F.col("word_chars") < shortest * F.col("n_words"))
            | (F.col("word_chars") - F.col("n_wide") > longest * F.col("n_words")))


def shrunk_rates(hosts: DataFrame) -> DataFrame:
    """Add ``rate`` to (host, documents, failed): each host's failure rate under the prior.

    The prior's mean is the overall rate; its strength follows from how much more the
    hosts' rates differ than chance explains (method of moments). Only five sums over the
    hosts reach the driver.
    """
    total = hosts.agg(F.sum("documents").alias("n"), F.sum("failed").alias("f"),
                      F.count(F.lit(1)).alias("hosts"),
                      F.sum(F.col("failed") * F.col("failed") / F.col("documents")).alias("squares"),
                      F.sum(F.col("documents").cast("double") * F.col("documents")).alias("sizes")).first()
    mean = (total.f or 0) / max(total.n or 0, 1)
    chance = mean * (1 - mean)
    spread = (total.squares or 0.0) - mean * (total.f or 0) - chance * (total.hosts - 1)
    room = chance * ((total.n or 0) - (total.sizes or 0.0) / max(total.n or 0, 1) - (total.hosts - 1))
    alike = min(max(spread / room if room > 0 else 0.0, 1e-4), 0.999)
    strength = (1 - alike) / alike
    return hosts.withColumn("rate", (F.col("failed") + mean * strength) / (F.col("documents") + strength))


def judge_documents(documents: DataFrame, host: str = "source") -> DataFrame:
    """Counts and verdicts per document: (doc_id, host, counts..., base_failed, host_rate, kept).

    A document is kept if it passes the rules and its host is not rejected; ``host_rate`` also
    counts documents that only speak against their host. Documents
    without a host are judged by the rules alone and have no host rate.
    """
    judged = stage(count_documents(documents, host).withColumn("base_failed", fails_rules()), "rule-counts")
    hosts = stage(judged.where("host is not null").groupBy("host").agg(
        F.count(F.lit(1)).alias("documents"), F.sum(speaks_against_host().cast("long")).alias("failed")), "hosts")
    rates = shrunk_rates(hosts).select("host", F.col("rate").alias("host_rate"))
    rejected = F.coalesce(F.col("host_rate") > MOST_HOST_FAILURES, F.lit(False))
    return (judged.drop("n_lines", "n_wide").join(rates, "host", "left")
                  .withColumn("kept", ~F.col("base_failed") & ~rejected))
