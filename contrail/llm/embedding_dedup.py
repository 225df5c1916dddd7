"""Near-duplicate embeddings: small-world graphs per shard, exact cosine, components.

Vectors are compared within a label. A label's distinct vectors are dealt to
shards of bounded size, and each shard gets a navigable small-world graph.
Every vector is looked up in every shard of its label. Before a shard answers,
an audit compares sampled queries with a plain scan; while it misses links or
nearest neighbours, the search beam is widened. Found pairs are checked by their cosine in double
precision.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm import small_world
from contrail.llm.graph import connected_components
from contrail.llm.work import stage

SHARD_VECTORS = 4096
FIRST_BEAM = 32
AUDITED, LEAST_RECALL = 64, 0.995
# Single-precision search keeps pairs this much below the limit for the exact check.
MARGIN = 1e-4
# Single-precision products of the same vectors differ by less.
ROUNDING = 1e-5
SHARD_SCHEMA = "label string, dims int, shard int, nodes binary, copies binary, vectors binary, links binary"


def _build_shard(table):
    """One row with a shard's vectors, in level order, and its graph."""
    import pyarrow as pa

    n, dims = table.num_rows, table["dims"][0].as_py()
    vectors = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(n, dims)
    order, sizes = small_world.level_order(n)
    vectors = np.ascontiguousarray(vectors[order])
    layers = small_world.build(_unit(vectors).astype(np.float32), sizes)
    columns = [table["node"].to_numpy()[order].astype("<i8"), table["copies"].to_numpy()[order].astype("<i8"),
               vectors.astype("<f8"), np.concatenate([x.reshape(-1) for x in layers]).astype("<i4")]
    return pa.table([pa.array([table["label"][0].as_py()]), pa.array([dims], pa.int32()),
                     pa.array([table["shard"][0].as_py()], pa.int32())] + [pa.array([c.tobytes()]) for c in columns],
                    names=[field.split()[0] for field in SHARD_SCHEMA.split(", ")])


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def _audited_beam(layers, vectors: np.ndarray, queries: np.ndarray, least: float, same: bool) -> int:
    """The first beam width at which sampled queries find nearly all their links.

    A query without links has to find its nearest vector, so the audit has
    evidence where links are rare. With ``same``, the queries are the vectors,
    and finding itself does not count.
    """
    sampled = np.arange(0, len(queries), max(1, len(queries) // AUDITED))
    near = queries[sampled] @ vectors.T
    if same:
        near[np.arange(len(sampled)), sampled] = -1
    limits = np.minimum(least, near.max(1) - ROUNDING)
    wanted = (near >= limits[:, None]).sum(1)
    beam = FIRST_BEAM
    while beam * 8 < len(vectors):
        query, node = small_world.near_nodes(layers, vectors, queries[sampled], limits, beam)
        if same:
            query = query[node != sampled[query]]
        found = np.bincount(query, minlength=len(sampled))
        # Neither may queries with many links hide the others, nor the other way round.
        if min(found.sum() / wanted.sum(), (found / wanted).mean()) >= LEAST_RECALL:
            break
        beam *= 2
    return beam


def _join_roots(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of each pair in a table of parents."""
    while True:
        x, y = parent[a], parent[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while not (parent[parent] == parent).all():
            parent[:] = parent[parent]


def _search_shards(batches: Iterable, least: float) -> Iterator:
    """Look one shard's vectors up in another: link counts, and an edge per joined node."""
    import pyarrow as pa

    for batch in batches:
        for row in batch.to_pylist():
            nodes, copies, raw = {}, {}, {}
            for side in ("left", "right"):
                nodes[side] = np.frombuffer(row[side]["nodes"], "<i8")
                copies[side] = np.frombuffer(row[side]["copies"], "<i8")
                raw[side] = _unit(np.frombuffer(row[side]["vectors"], "<f8").reshape(-1, row["dims"]))
            same = row["left"]["shard"] == row["right"]["shard"]
            n, m = len(nodes["left"]), len(nodes["right"])
            queries, vectors = (raw[side].astype(np.float32) for side in ("left", "right"))
            flat, layers = np.frombuffer(row["right"]["links"], "<i4").astype(int), []
            for size in reversed(small_world.level_order(m)[1]):
                layers.append(flat[:size * 2 * small_world.NEIGHBOURS].reshape(size, -1))
                flat = flat[layers[-1].size:]
            beam = _audited_beam(layers, vectors, queries, least - MARGIN, same)
            links, parent = np.zeros(n + m, np.int64), np.arange(n + m)
            for start in range(0, n, small_world.QUERY_BLOCK):
                a, b = small_world.near_nodes(layers, vectors, queries[start:start + small_world.QUERY_BLOCK],
                                              least - MARGIN, beam)
                a = a + start
                exact = np.concatenate([np.einsum("ij,ij->i", raw["left"][a[k:k + 65536]], raw["right"][b[k:k + 65536]])
                                        for k in range(0, len(a), 65536)] or [np.zeros(0)]) >= least
                if same:
                    exact &= a != b
                a, b = a[exact], b[exact]
                links[:n] += np.bincount(a, copies["right"][b], n).astype(np.int64)
                if not same:
                    links[n:] += np.bincount(b, copies["left"][a], m).astype(np.int64)
                _join_roots(parent, a, b if same else b + n)
            every = np.concatenate([nodes["left"], nodes["right"]])
            linked = np.flatnonzero((links > 0) | (parent != np.arange(n + m)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(every[linked]), pa.array(links[linked]), pa.array(every[parent[linked]])],
                names=["node", "links", "joined"])


def link_near_vectors(vectors: DataFrame, least_cosine: float = 0.93, id_col: str = "vec_id",
                      vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row.

    Two rows are linked if their labels are equal and not null and their
    cosine is at least ``least_cosine``. A vector that is null, empty or zero,
    or holds a null or non-finite component, links with nothing, and so do
    vectors of different length. The component's id is the smallest id in it; the row
    with that id is kept. Rows that repeat an id count as separate vectors.
    """
    rows = stage(vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("string").alias("label"),
                                F.col(vector_col).cast("array<double>").alias("embedding"),
                                F.monotonically_increasing_id().alias("row")), "vectors")
    usable = (F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    # Adding zero makes -0.0 and 0.0 one value, so equal vectors are equal keys.
    keyed = (rows.where(usable).select("row", "label", F.size("embedding").alias("dims"),
                                       F.transform("embedding", lambda x: x + F.lit(0.0)).alias("embedding"))
             .withColumn("same", F.sha2(F.concat_ws(",", F.transform("embedding", lambda x: x.cast("string"))), 256)))
    distinct = keyed.groupBy("label", "dims", "same").agg(
        F.min("row").alias("node"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    distinct = stage(distinct, "distinct-vectors")
    shards = (distinct.groupBy("label", "dims").agg(F.count("*").alias("vectors"))
              .withColumn("shards", F.ceil(F.col("vectors") / SHARD_VECTORS)))
    number = max(1, shards.agg(F.sum("shards")).first()[0] or 0)
    dealt = (distinct.join(shards, ["label", "dims"])
             .withColumn("shard", F.pmod(F.xxhash64("node"), F.col("shards")).cast("int"))
             .select("label", "dims", "shard", "node", "copies", "embedding"))
    built = stage(dealt.repartition(2 * number, "label", "dims", "shard").groupBy("label", "dims", "shard")
                  .applyInArrow(_build_shard, SHARD_SCHEMA), "shards")
    part = F.struct("shard", "nodes", "copies", "vectors", "links")
    pairs = (built.select("label", "dims", part.alias("left"))
             .join(built.select("label", "dims", part.alias("right")), ["label", "dims"])
             .where("left.shard <= right.shard").select("dims", "left", "right"))
    found = stage(pairs.repartition(4 * number).mapInArrow(
        functools.partial(_search_shards, least=least_cosine), "node long, links long, joined long"), "links")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("joined").alias("b")))
    nodes = (distinct.select("label", "dims", "same", "node", "copies").join(counts, "node", "left")
             .join(groups, "node", "left")
             .select("label", "dims", "same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("root")))
    linked = keyed.select("row", "label", "dims", "same").join(nodes, ["label", "dims", "same"]).select("row", "n_links", "root")
    every = rows.select("row", "vec_id").join(linked, "row", "left").withColumn("root", F.coalesce("root", "row"))
    smallest = every.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    return (every.join(smallest, "root")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id",
                    F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")))
