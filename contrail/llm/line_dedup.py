"""Removing lines that many documents share, but for the last document with each.

Lines are counted by a 128-bit hash. Those of several documents go into an
index of shards: a minimal perfect hash gives each line of a shard a number,
and under this number compact arrays hold its fingerprint, how many documents
have it and the last of these. Documents then probe the arrays: a task sends
each shard the distinct hashes of its whole block of documents and gets back
those found, so neither lines nor documents are joined line by line, and a line
that a third of all documents hold costs one hash for each block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.perfect_hash import ABSENT, PerfectHash
from contrail.llm.slices import rows_batch
from contrail.llm.textwords import LOWER, SPACES, TextHashes, mix, text_blocks
from contrail.llm.work import stage

# Another code for each byte, for a second hash that does not depend on the first.
OTHER_CODES = np.argsort(mix(np.arange(256, dtype=np.uint64))).astype(np.uint8)
# Lines of one block of documents, and of one shard of the index, about.
LINES_A_BLOCK, LINES_A_SHARD = 1 << 20, 1 << 19
# A null id counts as the smallest.
NO_ID = -(1 << 63)
BLOCKS = "block long, ids binary, sizes binary, marks binary, prints binary"
SHARDS = "shard int, levels binary, bits binary, prints binary, documents binary, last binary"
ANSWERS = "block long, marks binary, prints binary, last binary"


def find_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """``starts, ends, rows`` of all lines of a block of texts; an empty text has one empty line."""
    breaks = np.flatnonzero(data == 10)
    rows = np.searchsorted(offsets, breaks, "right") - 1
    number = np.bincount(rows, minlength=len(offsets) - 1) + 1
    return (np.sort(np.r_[offsets[:-1], breaks + 1]), np.sort(np.r_[breaks, offsets[1:]]),
            np.repeat(np.arange(len(number)), number))


def line_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, shortest: int) -> tuple[np.ndarray, ...]:
    """``chosen, marks, prints``: which lines have a long enough key, and two hashes of each such key.

    A key is the line without white space at both ends, A-Z as a-z.
    """
    solid = np.flatnonzero(~SPACES[data])
    if not len(solid):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    first, after = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    filled = np.flatnonzero(first < after)
    begin, end = solid[first[filled]], solid[after[filled] - 1] + 1
    points = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
    enough = points[end] - points[begin] >= shortest
    begin, end = begin[enough], end[enough]
    marks = TextHashes(data).of(begin, end)
    prints = TextHashes(OTHER_CODES[LOWER[data]], fold=False).of(begin, end)
    return filled[enough], marks, prints


def _distinct(*columns: np.ndarray) -> np.ndarray:
    """Order of rows and the first of each group of equal ones: ``order, begins``."""
    order = np.lexsort(columns[::-1])
    changed = np.zeros(max(0, len(order) - 1), bool)
    for column in columns:
        changed |= column[order][1:] != column[order][:-1]
    return order, np.flatnonzero(np.r_[True, changed]) if len(order) else np.zeros(0, np.int64)


def _hold_lines(shortest: int):
    """Task body: for each block of documents, the distinct long lines of each."""
    def hold(batches: Iterable) -> Iterator:
        from pyspark import TaskContext

        task, blocks = TaskContext.get().partitionId(), 0
        ids, sizes, marks, prints = [], [], [], []

        def block():
            yield rows_batch([((task << 32) + blocks, np.concatenate(ids).tobytes(), np.concatenate(sizes).tobytes(),
                               np.concatenate(marks).tobytes(), np.concatenate(prints).tobytes())], BLOCKS)

        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")
            for row, data, offsets in text_blocks(batch.column(1)):
                starts, ends, rows = find_lines(data, offsets)
                chosen, mark, print_ = line_hashes(data, starts, ends, shortest)
                order, begins = _distinct(rows[chosen], mark, print_)
                kept = order[begins]
                ids.append(own[row:row + len(offsets) - 1])
                sizes.append(np.bincount(rows[chosen[kept]], minlength=len(offsets) - 1).astype("<i4"))
                marks.append(mark[kept])
                prints.append(print_[kept])
                if sum(map(len, marks)) >= LINES_A_BLOCK:
                    yield from block()
                    blocks += 1
                    ids, sizes, marks, prints = [], [], [], []
        if ids:
            yield from block()
    return hold


def _unpack(row: dict) -> tuple[np.ndarray, ...]:
    return tuple(np.frombuffer(row[name], kind) for name, kind in
                 (("ids", "<i8"), ("sizes", "<i4"), ("marks", "<u8"), ("prints", "<u8")))


def _count_lines(batches: Iterable) -> Iterator:
    """Task body: per distinct line of a block, the number of its documents and the last of them."""
    import pyarrow as pa

    for batch in batches:
        for row in batch.to_pylist():
            ids, sizes, marks, prints = _unpack(row)
            order, begins = _distinct(marks, prints)
            if len(order):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(marks[order][begins].view(np.int64)), pa.array(prints[order][begins].view(np.int64)),
                     pa.array(np.diff(np.r_[begins, len(order)])),
                     pa.array(np.maximum.reduceat(np.repeat(ids, sizes)[order], begins))],
                    names=["mark", "print", "documents", "last"])


def _shard(marks: np.ndarray, bits: int) -> np.ndarray:
    return (marks >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(marks), np.int64)


def _build_shard(key, table):
    """One shard of the index from its lines."""
    import pyarrow as pa

    marks, prints = (table[name].to_numpy().view(np.uint64) for name in ("mark", "print"))
    # Lines with one mark but different prints share a number by way of the print.
    hashed = mix(marks) ^ prints
    index = PerfectHash.build(hashed)
    numbers = index.numbers(hashed)
    arrays = [np.empty(len(marks), kind) for kind in ("<u8", "<i8", "<i8")]
    for array, column in zip(arrays, (prints, table["documents"].to_numpy(), table["last"].to_numpy()), strict=True):
        array[numbers] = column
    return pa.Table.from_batches([rows_batch(
        [(key[0].as_py(), index.sizes.tobytes(), index.packed.tobytes(), *(a.tobytes() for a in arrays))], SHARDS)])


def index_lines(held: DataFrame) -> tuple[DataFrame, int]:
    """The index of all lines that two documents have or more, and the bits of a mark that tell its shard."""
    lines = stage(held.mapInArrow(_count_lines, "mark long, print long, documents long, last long")
                  .groupBy("mark", "print").agg(F.sum("documents").alias("documents"), F.max("last").alias("last"))
                  .where("documents > 1"), "shared-lines")
    bits = (lines.count() // LINES_A_SHARD).bit_length()
    shard = F.shiftrightunsigned("mark", 64 - bits).cast("int") if bits else F.lit(0)
    return stage(lines.groupBy(shard.alias("shard")).applyInArrow(_build_shard, SHARDS), "line-index"), bits


def _ask(bits: int):
    """Task body: the distinct lines of each block, dealt to the shards that may know them."""
    def ask(batches: Iterable) -> Iterator:
        for batch in batches:
            for row in batch.to_pylist():
                _, _, marks, prints = _unpack(row)
                order, begins = _distinct(marks, prints)
                marks, prints = marks[order][begins], prints[order][begins]
                shards = _shard(marks, bits)
                cuts = np.flatnonzero(np.r_[True, shards[1:] != shards[:-1]]) if len(shards) else []
                rows = [(int(shards[a]), row["block"], marks[a:b].tobytes(), prints[a:b].tobytes())
                        for a, b in zip(cuts, np.r_[cuts[1:], len(shards)].astype(int), strict=True)] if len(shards) else []
                yield rows_batch(rows, "shard int, block long, marks binary, prints binary")
    return ask


def _answer(least: int):
    """Look up the lines of all blocks in one shard; those of at least ``least`` documents come back."""
    def answer(questions, shards):
        import pyarrow as pa

        found = []
        for shard in shards.to_pylist():
            index = PerfectHash(np.frombuffer(shard["levels"], np.int64), np.frombuffer(shard["bits"], np.uint8))
            known, documents, last = (np.frombuffer(shard[name], kind) for name, kind in
                                      (("prints", "<u8"), ("documents", "<i8"), ("last", "<i8")))
            for batch in questions.to_batches():
                asked = batch.select(["block", "marks", "prints"]).to_pylist()
                marks, prints = (np.frombuffer(b"".join(row[name] for row in asked), "<u8") for name in ("marks", "prints"))
                owner = np.repeat(np.arange(len(asked)), [len(row["marks"]) // 8 for row in asked])
                number = index.numbers(mix(marks) ^ prints)
                shared = (number != ABSENT) & (known[number] == prints) & (documents[number] >= least)
                cuts = np.searchsorted(owner[shared], np.arange(len(asked) + 1))
                columns = marks[shared], prints[shared], last[number[shared]]
                found += [(asked[i]["block"], *(c[a:b].tobytes() for c in columns))
                          for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if a < b]
        return pa.Table.from_batches([rows_batch(found, ANSWERS)])
    return answer


def _choose(batches: Iterable) -> Iterator:
    """Task body: from a block's documents and the answers to it, the lines that each document loses."""
    for batch in batches:
        for row in batch.to_pylist():
            ids, sizes, marks, prints = _unpack(row)
            known, known_prints, last = (np.frombuffer(b"".join(x[i] for x in row["answers"]), kind)
                                         for i, kind in (("marks", "<u8"), ("prints", "<u8"), ("last", "<i8")))
            order = np.argsort(known ^ mix(known_prints))
            keys, asked = (known ^ mix(known_prints))[order], marks ^ mix(prints)
            at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
            owners = np.repeat(np.arange(len(ids)), sizes)
            lost = np.flatnonzero((keys[at] == asked) & (last[order][at] != ids[owners]))
            cuts = np.flatnonzero(np.r_[True, np.diff(owners[lost]) > 0]) if len(lost) else []
            rows = [(int(ids[owners[lost[a]]]), asked[lost[a:b]].tobytes())
                    for a, b in zip(cuts, np.r_[cuts[1:], len(lost)].astype(int), strict=True)] if len(lost) else []
            yield rows_batch(rows, "lost_id long, lost binary")


def _cut_lines(shortest: int):
    """Task body: texts without their lost lines."""
    def cut(batches: Iterable) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            texts, lost, kept, numbers, dropped = batch.column(1), batch.column(2), [], [], []
            for row, data, offsets in text_blocks(texts):
                starts, ends, rows = find_lines(data, offsets)
                chosen, marks, prints = line_hashes(data, starts, ends, shortest)
                keys = marks ^ mix(prints)
                spans = np.searchsorted(rows[chosen], np.arange(len(offsets)))
                lines = np.searchsorted(rows, np.arange(len(offsets)))
                raw = data.tobytes()
                for i in range(len(offsets) - 1):
                    numbers.append(int(lines[i + 1] - lines[i]))
                    gone = lost[row + i].as_py()
                    if not gone:
                        dropped.append(0)
                        kept.append(raw[offsets[i]:offsets[i + 1]])
                        continue
                    own = slice(spans[i], spans[i + 1])
                    out = set(chosen[own][np.isin(keys[own], np.frombuffer(b"".join(gone), "<u8"))].tolist())
                    dropped.append(len(out))
                    kept.append(b"\n".join(raw[starts[k]:ends[k]] for k in range(lines[i], lines[i + 1]) if k not in out))
            if kept:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(numbers, pa.int64()),
                     pa.array(dropped, pa.int64())], names=["doc_id", "text", "n_lines", "n_dropped"])
    return cut


def drop_shared_lines(docs: DataFrame, shortest: int = 20, least: int = 3, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``doc_id, text, n_lines, n_dropped`` for every row: texts without the lines that ``least`` documents share.

    Lines end at a line feed. They are the same if they agree without white
    space at both ends and with A-Z as a-z; keys of fewer than ``shortest``
    characters never count. The document with the largest id keeps its copies.
    Rows that share an id count as several documents and keep or lose a line
    together. A null id counts as the smallest of all, a null text as empty.
    Other columns are ignored.
    """
    held_id = F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID))
    named = docs.select(held_id.alias("doc_id"), F.col(text_col).alias("text"))
    held = stage(named.mapInArrow(_hold_lines(shortest), BLOCKS), "held-lines")
    index, bits = index_lines(held)
    asked = held.mapInArrow(_ask(bits), "shard int, block long, marks binary, prints binary")
    answers = (asked.groupBy("shard").cogroup(index.groupBy("shard")).applyInArrow(_answer(least), ANSWERS)
               .groupBy("block").agg(F.collect_list(F.struct("marks", "prints", "last")).alias("answers")))
    lost = (held.join(answers, "block").mapInArrow(_choose, "lost_id long, lost binary")
            .groupBy("lost_id").agg(F.collect_list("lost").alias("lost")))
    cut = (named.join(lost, F.col("doc_id") == F.col("lost_id"), "left").select("doc_id", "text", "lost")
           .mapInArrow(_cut_lines(shortest), "doc_id long, text string, n_lines long, n_dropped long"))
    return cut.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
