"""Packing token pieces into training sequences, large items first.

Only the number of pieces of each length matters for the packing, and lengths
are bounded by the capacity. So the packing is worked out once for the counts
of all lengths, as runs: so many pieces of one length go to so many
consecutive sequences at one offset. Each piece then looks its place up by its
rank among the pieces of its length.

Of pieces longer than a third of the capacity at most two fit together; each
is matched with the longest partner that still fits. Shorter pieces then go,
longest first, where the least room is left over.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.tokens import word_encoder
from contrail.llm.work import free_name, stage

# Pieces of one length are ranked in so many parts, so a common length is no single task.
RANK_PARTS = 256
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def pack_lengths(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Runs ``(length, first_rank, number, first_sequence, offset)`` that place every piece.

    Piece ``first_rank + k`` of a run goes to ``first_sequence + k``. The number
    of runs depends on the capacity, not on the number of pieces.
    """
    left = {length: n for length, n in counts.items() if n > 0}
    rank = dict.fromkeys(left, 0)
    runs: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}
    open_gaps: list[int] = []
    sequences = 0

    def place(length: int, number: int, sequence: int, offset: int) -> None:
        runs.append((length, rank[length], number, sequence, offset))
        rank[length] += number
        left[length] -= number

    def leave(gap: int, sequence: int, number: int) -> None:
        if gap and number:
            if gap not in gaps:
                gaps[gap] = []
                bisect.insort(open_gaps, gap)
            gaps[gap].append((sequence, number))

    large = sorted(length for length in left if 3 * length > capacity)
    for length in reversed(large):
        while left[length]:
            at = bisect.bisect_right(large, capacity - length) - 1
            while at >= 0 and left[large[at]] < 1 + (large[at] == length):
                at -= 1
            partner = large[at] if at >= 0 else None
            if partner is None:
                number = left[length]
            elif partner == length:
                number = left[length] // 2
            else:
                number = min(left[length], left[partner])
            place(length, number, sequences, 0)
            if partner is not None:
                place(partner, number, sequences, length)
            leave(capacity - length - (partner or 0), sequences, number)
            sequences += number

    for length in sorted((length for length in left if 3 * length <= capacity), reverse=True):
        while left[length]:
            at = bisect.bisect_left(open_gaps, length)
            if at == len(open_gaps):
                # As many new sequences as the rest fills, the last one perhaps in part.
                number = -(-left[length] // (capacity // length))
                leave(capacity, sequences, number)
                sequences += number
                continue
            gap = open_gaps[at]
            sequence, number = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], open_gaps[at]
            each = min(gap // length, left[length])
            used = min(number, left[length] // each)
            for k in range(each):
                place(length, used, sequence, capacity - gap + k * length)
            leave(gap - each * length, sequence, used)
            leave(gap, sequence + used, number - used)
    return runs


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token pieces of whole texts: ``doc_id, piece, start, length, ids``.

    ``tokenizer`` is the content of a tokenizer file. Every document, also an
    empty or null one, ends with ``end_id``. Only documents longer than
    ``capacity`` are cut. ``ids`` are little-endian unsigned 32-bit numbers.
    """
    width = 4 * capacity
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterable) -> Iterator:
        import pyarrow as pa

        encoder = word_encoder(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows = [(doc_id, k // width, k // 4, len(piece) // 4, piece)
                        for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist()),
                                               strict=True)
                        for whole in (ids + end,)
                        for k in range(0, len(whole), width)
                        for piece in (whole[k:k + width],)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in
                     zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()),
                         strict=True)],
                    names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(cut, PIECE_SCHEMA)


def place_pieces(pieces: DataFrame, capacity: int, length_col: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in as few sequences as the method finds.

    ``pieces`` is read twice and should be a stored table; each row has a length
    from 1 to ``capacity``. All its columns pass through one shuffle. Equal rows are
    interchangeable. Columns already named ``sequence_id`` or ``offset`` are
    replaced. An empty table gives an empty result.
    """
    import numpy as np

    pieces = pieces.drop("sequence_id", "offset")
    part, before, rank = (free_name(pieces.columns, n) for n in ("rank_part", "before", "rank"))
    names = pieces.columns
    split = pieces.withColumn(part, F.pmod(F.xxhash64(*names), F.lit(RANK_PARTS)))
    sizes = split.groupBy(length_col, part).agg(F.count("*").alias("pieces"))
    counts = {int(r[0]): int(r[1]) for r in sizes.groupBy(length_col).agg(F.sum("pieces")).collect()}
    if counts and not 1 <= min(counts) <= max(counts) <= capacity:
        raise ValueError(f"piece lengths must be from 1 to {capacity}")
    runs = np.array(sorted(pack_lengths(counts, capacity)), dtype=np.int64).reshape(-1, 5)
    plan = pieces.sparkSession.sparkContext.broadcast(
        ((runs[:, 0] << 44) + runs[:, 1], runs[:, 3] - runs[:, 1], runs[:, 4].astype(np.int32)))

    earlier = Window.partitionBy(length_col).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(length_col, part, F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias(before))
    ranked = (split.withColumn(rank, F.row_number().over(Window.partitionBy(length_col, part).orderBy(*names)))
              .join(offsets, [length_col, part])
              .select(*names, (F.col(before) + F.col(rank) - 1).alias(rank)))

    @F.pandas_udf("sequence_id long, offset int")
    def look_up(length, position):
        import pandas as pd

        starts, shift, offset = plan.value
        at = np.searchsorted(starts, (length.to_numpy() << 44) + position.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": shift[at] + position.to_numpy(), "offset": offset[at]})

    place = free_name(names, "place")
    return (ranked.withColumn(place, look_up(F.col(length_col).cast("long"), F.col(rank).cast("long")))
            .select(*names, f"{place}.sequence_id", F.col(f"{place}.offset").cast("long").alias("offset")))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 4096,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every token piece of ``docs`` with its place: ``doc_id, piece, start, length, ids, sequence_id, offset``.

    A sequence is the ``ids`` of its pieces in the order of ``offset``.
    """
    return place_pieces(stage(cut_documents(docs, tokenizer, end_id, capacity, id_col, text_col), "pieces"), capacity)
