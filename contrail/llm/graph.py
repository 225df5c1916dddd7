"""Connected components of large undirected graphs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.work import stage

# Rounds that join nodes to their smallest neighbour; later ones go by a new random order each.
PLAIN_ROUNDS = 3


def _thin(batches: Iterable) -> Iterator:
    """Replace a task's edges by one from each node to the smallest node it reaches there."""
    import pyarrow as pa

    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while (up := parent.setdefault(node, node)) != node:
            parent[node] = node = parent[up]
        return node

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    edges = [(node, root(node)) for node in list(parent) if root(node) != node]
    for at in range(0, len(edges), 100_000):
        a, b = zip(*edges[at:at + 100_000], strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of an edge ``(a, b)``; the component is its smallest node.

    Each round joins nodes to a neighbour and keeps the edges between joined
    nodes, until none is left. Every round's result is a stored table. Edges
    with a null end and loops are ignored.
    """
    edges = edges.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a != b")
    edges = stage(edges.mapInArrow(_thin, "a long, b long"), "edges")
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        order = ((lambda c: c) if len(steps) < PLAIN_ROUNDS
                 else lambda c, salt=len(steps): F.xxhash64(F.lit(salt), c))
        both = edges.union(edges.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min(F.struct(order(F.col("b")).alias("rank"), F.col("b").alias("to"))).alias("n"))
        own = F.struct(order(F.col("a")).alias("rank"), F.col("a").alias("to"))
        step = stage(nearest.select(F.col("a").alias("node"),
                                    F.when(F.col("n") < own, F.col("n.to")).otherwise(F.col("a")).alias("up")), "joined")
        steps.append(step)
        left, right = (step.select(F.col("node").alias(end), F.col("up").alias(f"up_{end}")) for end in "ab")
        joined = (edges.join(left, "a").join(right, "b")
                  .select(F.col("up_a").alias("a"), F.col("up_b").alias("b")).where("a != b").distinct())
        edges = stage(joined.mapInArrow(_thin, "a long, b long"), "edges")
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    reached = steps[0]
    for step in steps[1:]:
        later = step.select(F.col("node").alias("up"), F.col("up").alias("later"))
        reached = reached.join(later, "up", "left").select("node", F.coalesce("later", "up").alias("up"))
    if len(steps) <= PLAIN_ROUNDS:
        return reached.select("node", F.col("up").alias("component"))
    smallest = reached.groupBy("up").agg(F.min("node").alias("component"))
    return reached.join(smallest, "up").select("node", "component")
