"""Mixing sources to target weights by capped water-filling.

Every source gets a share of the wanted total in proportion to its weight. A
source whose share exceeds ``max_epochs`` times its size is held there, and
what it cannot take is shared among the others by weight, until no source is
above its limit. A source then repeats each document a whole number of times,
and a seeded sample of its documents once more to make up the fraction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.work import free_name

WEIGHT_CYCLE = (3.0, 1.0, 2.0)
# Documents are dealt to so many seeded buckets; the sample is cut between two of them.
SAMPLE_BUCKETS = 1 << 13
# The part of a source still missing at which no more buckets are tried.
CLOSE_ENOUGH = 0.0005


def water_fill(sizes: Sequence[float], weights: Sequence[float], total: float, max_epochs: float) -> list[float]:
    """Targets that add up to ``total``, or to all limits where that is less."""
    limits = [size * max_epochs for size in sizes]
    targets = [0.0] * len(sizes)
    open_ = [i for i, weight in enumerate(weights) if weight > 0]
    left = min(float(total), sum(limits[i] for i in open_))
    while open_:
        share = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if share * weights[i] >= limits[i]]
        if not full:
            for i in open_:
                targets[i] = share * weights[i]
            break
        for i in full:
            targets[i] = limits[i]
            left -= limits[i]
        left = max(left, 0.0)
        open_ = [i for i in open_ if i not in set(full)]
    return targets


def word_count(text: Column) -> Column:
    """Number of runs of characters that are not ASCII white space; null has 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(per_source: DataFrame, weight_cycle: Sequence[float], total_share: float,
                   max_epochs: float) -> DataFrame:
    """``source, source_size, target`` from one row ``source, source_size`` per source.

    The rows, one per source, are read by the driver. Sources take the weights
    of the cycle in code-point order, a null source last.
    """
    rows = sorted(((r[0], int(r[1] or 0)) for r in per_source.collect()), key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [size for _, size in rows]
    weights = [weight_cycle[i % len(weight_cycle)] for i in range(len(rows))]
    targets = water_fill(sizes, weights, total_share * sum(sizes), max_epochs)
    return per_source.sparkSession.createDataFrame(
        [(name, size, float(target)) for (name, size), target in zip(rows, targets, strict=True)],
        "source string, source_size long, target double")


def _choose_buckets(buckets):
    """Of one source's buckets, those in the sample: all up to a cut, and later ones that bring it nearer to its part."""
    import numpy as np
    import pandas as pd

    buckets = buckets.sort_values("bucket")
    number, size = buckets["bucket"].to_numpy(), buckets["size"].to_numpy()
    part = float(buckets["part"].iloc[0])
    within = int(np.searchsorted(np.cumsum(size), part, "right"))
    left, more = part - size[:within].sum(), []
    for at in range(within + 1, len(size)):
        if left < CLOSE_ENOUGH * part:
            break
        if size[at] <= left:
            more.append(int(number[at]))
            left -= size[at]
    # One bucket too many may come nearer to the part than one too few.
    out = np.flatnonzero(~np.isin(number, more) & (np.arange(len(size)) >= within))
    if len(out):
        nearest = out[np.argmin(np.abs(size[out] - left))]
        if abs(size[nearest] - left) < left:
            more.append(int(number[nearest]))
    return pd.DataFrame({"source": [buckets["source"].iloc[0]], "cut": [int(number[within - 1]) if within else -1],
                         "more": [more]})


def mix_sources(docs: DataFrame, size_col: str = "size", source_col: str = "source", id_col: str = "doc_id",
                weight_cycle: Sequence[float] = WEIGHT_CYCLE, total_share: float = 1.5,
                max_epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies``, how often the mix takes the row.

    No row is dropped here: one that the mix leaves out has 0 copies. Whether a
    row is in the sampled part depends on the seed, its id, source and size
    only, so a rerun agrees, and rows equal in all three are taken together.
    A source's taken size differs from its target by half its smallest bucket
    left out at most, or by ``CLOSE_ENOUGH``. Columns of ``docs`` with the new names are
    replaced. An empty table gives an empty result.
    """
    docs = docs.drop("source_size", "target", "copies")
    bucket, key, cut, more, whole = (
        free_name(docs.columns, n) for n in ("bucket", "mix_source", "cut", "more", "whole"))
    seeded = docs.withColumn(bucket, F.pmod(F.xxhash64(F.lit(seed), id_col, source_col, size_col),
                                            F.lit(SAMPLE_BUCKETS)))
    filled = (seeded.groupBy(F.col(source_col).alias("source"), F.col(bucket).alias("bucket"))
              .agg(F.sum(size_col).alias("size")))
    targets = source_targets(filled.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weight_cycle, total_share, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("whole", epochs.cast("int"))
    part = F.col("t.target") - F.col("t.whole") * F.col("t.source_size")
    wanted = (filled.alias("f").join(targets.alias("t"), F.col("f.source").eqNullSafe(F.col("t.source")))
              .select("f.source", "bucket", "size", part.alias("part")).where("part > 0 and size > 0"))
    cuts = wanted.groupBy("source").applyInPandas(_choose_buckets, "source string, cut int, more array<int>")
    plan = (targets.alias("t").join(cuts.alias("c"), F.col("t.source").eqNullSafe(F.col("c.source")), "left")
            .select(F.col("t.source").alias(key), "source_size", "target", F.col("whole").alias(whole),
                    F.coalesce("cut", F.lit(-1)).alias(cut), F.coalesce("more", F.array().cast("array<int>")).alias(more)))
    return (seeded.join(plan, F.col(source_col).eqNullSafe(F.col(key)))
            .withColumn("copies", F.col(whole) + ((F.col(bucket) <= F.col(cut)) | F.array_contains(F.col(more), F.col(bucket).cast("int"))).cast("int"))
            .drop(bucket, key, cut, more, whole))


def repeat_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     source_col: str = "source", **options) -> DataFrame:
    """The mixed corpus: each row as often as the mix takes it, with the columns of ``docs``."""
    size = free_name(docs.columns, "mix_size")
    mixed = mix_sources(docs.withColumn(size, word_count(F.col(text_col))), size, source_col, id_col, **options)
    each = F.explode(F.sequence(F.lit(1), F.col("copies"))).alias(free_name(docs.columns, "copy"))
    return mixed.where(F.col("copies") > 0).select(*docs.columns, each).select(*docs.columns)
