"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitlake.sources.store import materialize


#: Edges of one task. Few edges in many tasks would cost a file for each at every shuffle.
TASK_EDGES = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b); root is the smallest
    node that can be reached, and roots have a row of their own.

    Each pass hangs the neighbours of a node under the smallest node among
    them, first for larger neighbours, then for smaller ones, which at least
    halves the depth of long chains. Passes end when the edges stay the same.
    Minima are combined before each shuffle, and only (node, node) pairs move.
    """
    edges = materialize(
        edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")).distinct()
    )
    tasks = 1 + edges.count() // TASK_EDGES  # passes never add edges
    edges, before = edges.coalesce(tasks), None
    while True:
        both = edges.select(F.col("node").alias("at"), F.col("parent").alias("near")).union(
            edges.select(F.col("parent").alias("at"), F.col("node").alias("near"))
        )
        lowest = both.groupBy("at").agg(F.least(F.min("near"), F.col("at")).alias("low"))
        hung = both.where("near > at").join(lowest, "at").select(F.col("near").alias("node"), F.col("low").alias("parent"))
        lowest = hung.groupBy("node").agg(F.min("parent").alias("low"))
        moved = hung.join(lowest, "node").select(F.col("parent").alias("node"), F.col("low").alias("parent"))
        edges = materialize(
            moved.where("node != parent")
            .union(lowest.select("node", F.col("low").alias("parent")))
            .distinct()
            .coalesce(tasks)
        )
        now = edges.agg(F.count("*"), F.sum(F.hash("node", "parent").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select("node", F.col("parent").alias("root")).union(
        edges.select(F.col("parent").alias("node"), F.col("parent").alias("root")).distinct()
    )
