"""Connected components of a graph that is too large for one machine.

Alternating star contraction: every node first hands its larger neighbours to its smallest
one, then its smaller neighbours likewise, until each component is a star around its
smallest node. Each round is two aggregates and two joins over the edges; edges only ever
move, so their number does not grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.sources.tables import stage


def _least_neighbours(edges: DataFrame) -> DataFrame:
    """Smallest of each node and its neighbours; stored, so that a join can split a busy node."""
    return stage(edges.groupBy("node").agg(F.min("other").alias("least")), "least-neighbours")


def _contract(edges: DataFrame) -> DataFrame:
    """One round over edges (node, other) with other < node."""
    both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    least = _least_neighbours(both).withColumn("least", F.least("least", "node"))
    moved = (both.join(least, "node").where("other > node")
                 .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
    moved = stage(moved, "large-stars")
    least = _least_neighbours(moved)
    joined = moved.join(least, "node")
    return stage(joined.select(F.explode(F.array(
        F.struct("node", F.col("least").alias("other")),
        F.struct(F.col("other").alias("node"), F.col("least").alias("other")))).alias("edge"))
        .select("edge.*").where("other < node").distinct(), "small-stars")


def _mark(edges: DataFrame) -> tuple[int, int]:
    """Tells edge sets apart by their number and the sum of their hashes."""
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
    return int(row[0]), int(row[1] or 0)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that has an edge and is not its component's smallest.

    ``edges`` has two columns of node ids. Loops and repeated edges do no harm.
    """
    a, b = (F.col(c) for c in edges.columns)
    edges = stage(edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
                       .where("other < node").distinct(), "edges")
    mark = _mark(edges)
    while mark[0]:
        edges = _contract(edges)
        before, mark = mark, _mark(edges)
        if mark == before:
            break
    return edges.select("node", F.col("other").alias("component"))
