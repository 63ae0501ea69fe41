"""A Merkle manifest of a dataset: one root that vouches for every document, and a proof each.

Every source has a tree over its documents in order of their ids; the roots of these trees
are, in order of the sources, the leaves of one more tree. Up to ``FAN`` neighbours are
hashed into their parent.

Trees grow by appending. Each open run of siblings keeps, for the leaves below its members,
their witnesses so far: what stands to the left and right of them, level by level. Whoever
completes a run extends all of these witnesses. Spark deals the leaves of a tree out in
aligned blocks; what a block comes to is appended to the next level's tree like any other
leaf, and the witness that it gets there extends the witnesses of its own leaves. So no task
holds more than a block, however large a source is.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.llm.ordering import number_in_order
from clickmart.sources.tables import stage

FAN = 16
BLOCK_LEVELS = 3  # a block holds FAN ** BLOCK_LEVELS leaves
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

Step = tuple[str, str]  # digests left and right of a node in its run, each joined to one text


def digest(*parts: str) -> str:
    """SHA-256 of the parts put together, in lower-case hex."""
    return sha256("".join(parts).encode()).hexdigest()


def leaf_digest(**changed: Column) -> Column:
    """Digest of a document's fields, each as its UTF-8 length, a colon and its value, or ``-`` for NULL."""
    def written(name: str) -> Column:
        value = changed.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*map(written, FIELDS)), 256)


class GrowingTree:
    """A tree that digests are appended to; ``witnesses[k]`` follows the k-th one up."""

    def __init__(self) -> None:
        self.witnesses: list[list[Step]] = []
        self.open: list[list[tuple[str, range]]] = [[]]  # by level: nodes of the open run, and the leaves below each

    def append(self, node: str) -> None:
        self.witnesses.append([])
        self._add(0, node, range(len(self.witnesses) - 1, len(self.witnesses)))

    def _add(self, level: int, node: str, leaves: range) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append((node, leaves))
        if len(self.open[level]) == FAN:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        nodes = [node for node, _ in run]
        for k, (_, leaves) in enumerate(run):
            step = ("".join(nodes[:k]), "".join(nodes[k + 1:]))
            for leaf in leaves:
                self.witnesses[leaf].append(step)
        self._add(level + 1, digest(*nodes), range(run[0][1].start, run[-1][1].stop))

    def close(self, levels: int | None) -> str:
        """Complete the open runs up to this level, or until one node remains; returns that node."""
        level = 0
        while level != levels and (levels is not None or len(self.open[level]) > 1 or any(self.open[level + 1:])):
            if self.open[level]:
                self._complete(level)
            level += 1
        return self.open[level][0][0]


def _grown(table: pa.Table, levels: int) -> tuple[pa.Table, GrowingTree, str]:
    """A block's rows in order, the tree over them, and what it comes to.

    A block that is only part of its tree fills all its levels.
    """
    table = table.combine_chunks().sort_by("position")
    tree = GrowingTree()
    for node in table["node"].to_pylist():
        tree.append(node)
    return table, tree, tree.close(levels if table["nodes"][0].as_py() > FAN ** levels else None)


def _block(levels: int) -> Column:
    return F.floor(F.col("position") / FAN ** levels).cast("long").alias("block")


def _rounds(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """Nodes (tree, position, node, nodes), from the leaves to what each tree comes to.

    ``nodes`` is how many nodes the tree has at that level.
    """
    def grow(table: pa.Table) -> pa.Table:
        table, _, top = _grown(table, levels)
        position, nodes = (table[name][0].as_py() for name in ("position", "nodes"))
        return pa.table({"tree": table["tree"][:1], "position": pa.array([position // FAN ** levels]),
                         "node": [top], "nodes": pa.array([-(-nodes // FAN ** levels)])})

    rounds, most = [leaves], None
    while most is None or most > 1:
        blocks = rounds[-1].select("tree", "position", "node", "nodes").groupBy("tree", _block(levels))
        rounds.append(stage(blocks.applyInArrow(grow, "tree long, position long, node string, nodes long"), "block-roots"))
        most = rounds[-1].agg(F.max("nodes")).first()[0] or 0
    return rounds


_STEPS = "array<struct<left:string,right:string>>"


def _extended(nodes: DataFrame, above: DataFrame, levels: int, finish: Callable[..., pa.Table], schema: str) -> DataFrame:
    """Grow each block once more and continue its leaves' witnesses with the block's own.

    ``above`` has one row (tree, position, steps, ...) per block.
    """
    def extend(own: pa.Table, block: pa.Table) -> pa.Table:
        table, tree, _ = _grown(own, levels)
        row = block.to_pylist()[0]
        upper = [(s["left"], s["right"]) for s in row["steps"]]
        return finish(table, [witness + upper for witness in tree.witnesses], row)

    blocks = above.withColumnRenamed("position", "block")
    return nodes.groupBy("tree", _block(levels)).cogroup(blocks.groupBy("tree", "block")).applyInArrow(extend, schema)


def _witnesses(rounds: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """Follow witnesses down from what the trees come to, through every round but the leaves."""
    def list_steps(table: pa.Table, witnesses: list[list[Step]], _: dict) -> pa.Table:
        steps = [[{"left": left, "right": right} for left, right in w] for w in witnesses]
        kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
        return pa.table({"tree": table["tree"], "position": table["position"], "steps": pa.array(steps, kind)})

    for nodes in reversed(rounds):
        above = stage(_extended(nodes, above, levels, list_steps, f"tree long, position long, steps {_STEPS}"), "witnesses")
    return above


def fold(node: str, witness: list[Step]) -> str:
    """The root that a node and its witness lead to."""
    for left, right in witness:
        node = digest(left, node, right)
    return node


def build_manifest(documents: DataFrame, claimed: Column | None = None, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified) for every row.

    ``claimed`` is a text to check against the manifest, by default the document's own; where
    it is another, ``folded_root`` misses the root and ``verified`` is false. ``proof_sha256``
    is the digest of the document's siblings on its way up, which is all that a proof holds.

    Rows are ordered by doc_id with NULL first, then by their digests; repeated rows are leaves
    of their own. A source of one document has its leaf as root, and so has a table of one
    source with its subroot. Other columns than ``FIELDS`` play no part.
    """
    original = leaf_digest()
    claim = original if claimed is None else F.when(~claimed.eqNullSafe(F.col("text")), leaf_digest(text=claimed))
    leaves = stage(documents.select("doc_id", "source", original.alias("node"), claim.alias("claim")), "leaves")
    ordered = number_in_order(leaves, ["source", "doc_id", "node"], "at")
    sources = stage(ordered.groupBy("source").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("nodes")), "sources")
    trees = stage(number_in_order(sources, ["source"], "tree").withColumnRenamed("source", "of"), "trees")
    leaves = ordered.join(trees, ordered["source"].eqNullSafe(trees["of"])).select(
        "tree", (F.col("at") - F.col("first")).alias("position"), "node", "nodes", "doc_id", "claim")

    rounds = _rounds(leaves, block_levels)
    subroots = rounds[-1].select("tree", F.col("node").alias("subroot"))
    n_trees = trees.count()
    top = _rounds(rounds[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("position"), "node",
                                    F.lit(n_trees).cast("long").alias("nodes")), block_levels)
    root = top[-1].select("tree", "position", F.array().cast(_STEPS).alias("steps"))
    found = top[-1].first()
    root_digest = found.node if found else None

    over_sources = _witnesses(top[:-1], root, block_levels).select(
        F.col("position").alias("tree"), F.lit(0).cast("long").alias("position"), "steps")
    above = _witnesses(rounds[1:-1], over_sources, block_levels).join(subroots, "tree")

    def prove(table: pa.Table, witnesses: list[list[Step]], row: dict) -> pa.Table:
        claims = table["claim"].to_pylist()
        nodes = table["node"].to_pylist()
        folded = [fold(claim or node, w) for claim, node, w in zip(claims, nodes, witnesses)]
        return pa.table({
            "doc_id": table["doc_id"], "leaf": table["node"], "subroot": pa.array([row["subroot"]] * len(nodes)),
            "root": pa.array([root_digest] * len(nodes)),
            "proof_sha256": [digest(*(side for step in w for side in step)) for w in witnesses],
            "folded_root": folded, "verified": [f == root_digest for f in folded]})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return _extended(leaves, above, block_levels, prove, f"doc_id {kind}, leaf string, subroot string, root string, "
                                                         "proof_sha256 string, folded_root string, verified boolean")
