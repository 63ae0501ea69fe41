"""Similarity join on five-word shingles: MinHash banding, verified on the full sets.

Documents with the same shingles are one class and are compared once. Each class gets a
MinHash signature cut into bands; the rows per band and the number of bands follow from the
target recall at the similarity threshold. Classes that share a band's hash meet in a
bucket. Buckets with the same members are merged, and a large bucket is cut into blocks
whose pairs are separate groups, so no task holds more than two blocks. Each group compares
its full shingle sets at once as a matrix product and returns one row per member: how many
documents it is linked to, and one link that keeps the group connected. Pairs are counted,
never listed, and a pair that meets in several bands is counted in the first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.components import connected_components
from clickmart.llm.textarrays import ASCII_SEPARATORS, TextBlock, distinct_in_rows, mix, ngrams, text_blocks
from clickmart.sources.tables import stage

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.995
MOST_HASHES = 96
BLOCK_MEMBERS = 1024


def choose_bands(similarity: float = SIMILARITY, recall: float = RECALL,
                 most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """(bands, rows per band): the most selective bands that reach the recall at the threshold.

    Low thresholds need more than ``most_hashes`` even with one row per band, and get them.
    """
    for rows in range(1, most_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows)) if similarity < 1 else 1
        if rows > 1 and bands * rows > most_hashes:
            break
        best = (bands, rows)
    return best


def shingle_sets(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, and where each text's begin.

    A text of one to four words has one shingle, all of its words.
    """
    words = block.words(ASCII_SEPARATORS)
    hashes = block.hashes(words.begin, words.end)
    grams, at = ngrams(hashes, words.row, SHINGLE_WORDS)
    grams, rows = [grams], [words.row[at]]
    for n in range(1, SHINGLE_WORDS):
        short, at = ngrams(hashes, words.row, n)
        only = np.bincount(words.row, minlength=block.rows)[words.row[at]] == n
        grams.append(short[only])
        rows.append(words.row[at][only])
    grams, rows = np.concatenate(grams), np.concatenate(rows)
    order = np.argsort(rows, kind="stable")
    return distinct_in_rows(grams[order], rows[order], block.rows)


def signatures(documents: DataFrame, bands: int, rows: int) -> DataFrame:
    """(doc_id, text_key, high, low, bands): a digest of each document's shingle set, and its band hashes.

    Texts without a word have digest 0 and no bands.
    """
    factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            high, low, found = [], [], []
            for _, _, block in text_blocks(batch.column("text"), lower=True):
                grams, cuts = shingle_sets(block)
                full = np.flatnonzero(np.diff(cuts))
                table = np.zeros((block.rows, bands), dtype=np.uint64)
                digests = np.zeros((2, block.rows), dtype=np.uint64)
                if len(full):
                    begin = cuts[full]
                    for k in range(bands):
                        for factor in factors[k * rows:(k + 1) * rows]:
                            table[full, k] = mix(table[full, k] + np.minimum.reduceat(grams * factor, begin))
                    digests[0, full] = np.add.reduceat(mix(grams), begin)
                    digests[1, full] = np.add.reduceat(mix(grams ^ np.uint64(0x5851F42D4C957F2D)), begin)
                high.append(digests[0])
                low.append(digests[1])
                some = np.zeros(block.rows, dtype=bool)
                some[full] = True
                found += [row if has else None for row, has in zip(table.view(np.int64), some)]
            join = lambda parts: pa.array(np.concatenate([*parts, np.zeros(0, dtype=np.uint64)]).view(np.int64))
            yield pa.record_batch([batch.column("doc_id"), batch.column("text_key"), join(high), join(low), pa.array(found, pa.list_(pa.int64()))],
                                  names=["doc_id", "text_key", "high", "low", "bands"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        sign, f"doc_id {kind}, text_key long, high long, low long, bands array<long>")


def link_members(texts: pa.Array, bands: np.ndarray, band: int, copies: np.ndarray, side: np.ndarray,
                 similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Links and a connecting neighbour for each member of a group.

    ``side`` is 0 for groups within one block; between two blocks, only members of
    different sides are compared. The neighbour is the first member of the linked part.
    """
    grams, sizes = [], []
    for _, _, block in text_blocks(texts, lower=True):
        own, cuts = shingle_sets(block)
        grams.append(own)
        sizes.append(np.diff(cuts))
    grams, sizes = np.concatenate(grams), np.concatenate(sizes)
    count = len(sizes)
    member = np.repeat(np.arange(count), sizes)
    _, number, times = np.unique(grams, return_inverse=True, return_counts=True)
    several = times[number] > 1
    member, number = member[several], np.unique(number[several], return_inverse=True)[1]
    shared = np.zeros((count, count), dtype=np.float32)
    order = np.argsort(number, kind="stable")
    member, number = member[order], number[order]
    width = max(1, 8_000_000 // count)
    for low in range(0, int(number[-1]) + 1 if len(number) else 0, width):
        part = slice(*np.searchsorted(number, [low, low + width]))
        holds = np.zeros((count, width), dtype=np.float32)
        holds[member[part], number[part] - low] = 1
        shared += holds @ holds.T
    linked = shared * (1 + similarity) >= similarity * (sizes[:, None] + sizes[None, :]) - 1e-3
    np.fill_diagonal(linked, False)
    if side.any():
        linked &= side[:, None] != side[None, :]
    counted = linked.copy()
    for k in range(band):
        counted &= bands[:, k][:, None] != bands[:, k][None, :]
    first = np.arange(count)
    while True:  # spread the smallest member number along the links
        least = np.minimum(first, np.where(linked, first[None, :], count).min(axis=1))
        least = least[least]
        if (least == first).all():
            return counted @ copies, first
        first = least


def join_near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, class_id, n_links) per document.

    ``n_links`` counts the other documents whose shingle sets have at least this Jaccard
    similarity; documents connected by links share a ``class_id``, the smallest doc_id among
    them. Texts without a word are copies of one another. Rows that share a doc_id count as
    one node of the graph; rows without a doc_id have no class.
    """
    n_bands, rows = choose_bands(similarity)
    signed = stage(signatures(documents, n_bands, rows), "signatures")
    classes = stage(signed.where("doc_id is not null").groupBy("high", "low").agg(
        F.min(F.struct("doc_id", "text_key")).alias("of"), F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands"))
        .select("high", "low", F.col("of.doc_id").alias("node"), "of.text_key", "copies", "bands"), "copies")
    places = classes.select("node", "text_key", "copies", "bands", F.posexplode("bands").alias("band", "hash"))
    members = places.select("node", "band", "hash")
    buckets = members.groupBy("band", "hash").agg(
        F.count(F.lit(1)).alias("members"), F.bit_xor(F.xxhash64("node")).alias("mark"), F.min("node").alias("least"))
    # Of buckets with the same members, the one of the first band: it is where they meet first.
    buckets = buckets.where("members > 1").groupBy("members", "mark", "least").agg(
        F.min(F.struct("band", "hash")).alias("of")).select("of.*", "members")
    blocks = F.ceil(F.col("members") / BLOCK_MEMBERS).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    met = (places.join(stage(buckets, "buckets"), ["band", "hash"]).withColumn("blocks", blocks)
                 .withColumn("own", own)
                 .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                 .select("node", "text_key", "copies", "bands", "band", "hash", F.least("own", "other").alias("one"),
                         F.greatest("own", "other").alias("two"), "own"))
    texts = documents.select(F.col("doc_id").alias("node"), F.xxhash64("text").alias("text_key"), "text")
    groups = met.join(texts, ["node", "text_key"])

    def compare(table: pa.Table) -> pa.Table:
        # Repeated rows bring the same member several times; its copies are counted already.
        table = table.take(table.select(["node", "text_key"]).append_column("at", pa.array(range(len(table)))).group_by(
            ["node", "text_key"]).aggregate([("at", "min")])["at_min"]).combine_chunks()
        one, two = table["one"][0].as_py(), table["two"][0].as_py()
        own = table["own"].to_numpy()
        side = (own == two).astype(int) if one != two else np.zeros(len(own), dtype=int)
        bands = np.array(table["bands"].to_pylist())
        links, first = link_members(table["text"].combine_chunks(), bands, table["band"][0].as_py(),
                                    table["copies"].to_numpy(), side, similarity)
        node = table["node"].combine_chunks()
        return pa.table({"node": node, "links": pa.array(links.astype(np.int64)), "linked": node.take(pa.array(first))})

    kind = documents.schema["doc_id"].dataType.simpleString()
    links = stage(groups.groupBy("band", "hash", "one", "two").applyInArrow(
        compare, f"node {kind}, links long, linked {kind}"), "links")
    components = connected_components(links.select("node", "linked").where("node <> linked"))
    totals = links.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = stage(classes.select("high", "low", "node", "copies").join(components, "node", "left").join(totals, "node", "left")
                  .select("high", "low", F.coalesce("component", "node").alias("class_id"),
                          (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "classes")
    return (signed.select("doc_id", "high", "low").join(nodes, ["high", "low"], "left")
                  .select("doc_id", F.when(F.col("doc_id").isNotNull(), F.col("class_id")).alias("class_id"),
                          F.when(F.col("doc_id").isNotNull(), F.col("n_links")).alias("n_links")))
