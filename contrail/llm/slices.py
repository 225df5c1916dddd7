"""Counting hashed tokens over a whole corpus, slice by slice of the hash range.

Tasks send tokens as packed arrays, a row for each slice they have tokens for.
A slice gathers about as many tokens whatever the corpus, and a token that many
texts share is spread no wider than the texts that hold it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

TOKEN_BITS = 48
# Texts whose tokens make up about one slice.
TEXTS_A_SLICE = 16_000


def slice_bits(texts: int) -> int:
    """Leading bits of a token that tell its slice, for a corpus of so many texts."""
    return min(16, max(1, (texts // TEXTS_A_SLICE).bit_length()))


def rows_batch(rows: list[tuple], schema: str):
    """An Arrow batch of rows for a schema of simple types."""
    import pyarrow as pa

    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [field.split() for field in schema.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array([row[i] for row in rows], kinds[kind]) for i, (_, kind) in enumerate(fields)],
        names=[name for name, _ in fields])


def per_slice(task, schema: str):
    """A grouped Arrow function from a task body over batches."""
    def run(table):
        import pyarrow as pa

        batches = list(task(table.to_batches()))
        return pa.Table.from_batches(batches) if batches else pa.Table.from_batches([rows_batch([], schema)])
    return run


def deal_slices(tokens: np.ndarray, sizes: np.ndarray, keys: np.ndarray, bits: int) -> Iterator[tuple]:
    """``(slice, keys, counts, tokens)``: the tokens dealt by their leading bits."""
    part = tokens >> np.uint64(TOKEN_BITS - bits)
    order = np.argsort(part, kind="stable")
    owner = np.repeat(np.arange(len(sizes)), sizes)[order]
    # The next 32 bits tell the tokens of one slice apart.
    rest = ((tokens[order] << np.uint64(64 - TOKEN_BITS + bits)) >> np.uint64(32)).astype("<u4")
    cuts = np.searchsorted(part[order], np.arange((1 << bits) + 1, dtype=np.uint64))
    for number in range(1 << bits):
        a, b = cuts[number], cuts[number + 1]
        if a < b:
            first = np.flatnonzero(np.r_[True, owner[a + 1:b] != owner[a:b - 1]])
            counts = np.diff(np.r_[first, b - a]).astype("<i4")
            yield number, keys[owner[a:b][first]].tobytes(), counts.tobytes(), rest[a:b].tobytes()


def gather_slice(batches: Iterable) -> tuple[np.ndarray, ...]:
    """``keys, owners, tokens`` of a slice; a set that came twice is taken once."""
    keys, counts, tokens = [], [], []
    for batch in batches:
        columns = {name: batch.column(name).to_pylist() for name in ("keys", "counts", "tokens")}
        keys += [np.frombuffer(x, "<i8") for x in columns["keys"]]
        counts += [np.frombuffer(x, "<i4") for x in columns["counts"]]
        tokens += [np.frombuffer(x, "<u4") for x in columns["tokens"]]
    keys, counts, tokens = np.concatenate(keys), np.concatenate(counts), np.concatenate(tokens)
    distinct, first = np.unique(keys, return_index=True)
    taken = np.zeros(len(keys), bool)
    taken[first] = True
    owners = np.repeat(np.searchsorted(distinct, keys).astype(np.int32), counts)
    if taken.all():
        return distinct, owners, tokens
    inside = np.repeat(taken, counts)
    return distinct, owners[inside], tokens[inside]


BY_TEXT = "part int, keys binary, sizes binary, found binary"


def deal_by_text(keys: np.ndarray, sizes: np.ndarray, found: np.ndarray, bits: int):
    """What a slice found for each text, packed by parts of the texts' keys.

    A text has something to find in most slices, so a row for each would grow
    with the number of slices as well as with the texts.
    """
    part = (keys.view(np.uint64) >> np.uint64(64 - bits)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    ends = np.cumsum(sizes)
    starts, sized = (ends - sizes)[order], sizes[order]
    moved = np.repeat(starts - (np.cumsum(sized) - sized), sized) + np.arange(len(found))
    keys, part, found, ends = keys[order], part[order], found[moved], np.r_[0, np.cumsum(sized)]
    cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(part) else np.zeros(0, int)
    return rows_batch([(int(part[a]), keys[a:b].astype("<i8").tobytes(), sized[a:b].astype("<i4").tobytes(),
                        found[ends[a]:ends[b]].astype("<u8").tobytes()) for a, b in zip(cuts, np.r_[cuts[1:], len(part)].astype(int), strict=True)]
                      if len(cuts) else [], BY_TEXT)


def _gather_texts(batches: Iterable) -> tuple[np.ndarray, ...]:
    """``keys, begins, found`` of a part: what all slices found, text after text."""
    columns = [np.concatenate([np.frombuffer(x, kind) for batch in batches for x in batch.column(name).to_pylist()])
               for name, kind in (("keys", "<i8"), ("sizes", "<i4"), ("found", "<u8"))]
    owners = np.repeat(columns[0], columns[1])
    order = np.argsort(owners, kind="stable")
    owners = owners[order]
    begins = np.flatnonzero(np.r_[True, owners[1:] != owners[:-1]])
    return owners[begins], begins, columns[2][order]


def join_found(batches: Iterable) -> Iterator:
    """One row per text with all that was found for it."""
    keys, begins, found = _gather_texts(list(batches))
    yield rows_batch([(key, found[a:b].tobytes()) for key, a, b in
                      zip(keys.tolist(), begins, np.r_[begins[1:], len(found)], strict=True)], "key long, found binary")


def add_found(batches: Iterable) -> Iterator:
    """One row per text with the sum of the numbers found for it."""
    keys, begins, found = _gather_texts(list(batches))
    yield rows_batch(list(zip(keys.tolist(), np.add.reduceat(found, begins).tolist(), strict=True)), "key long, shared long")


def count_shared(bits: int):
    """Task body: per set, the number of its tokens in this slice that another set has too."""
    def count(batches: Iterable) -> Iterator:
        keys, owners, tokens = gather_slice(batches)
        ordered = np.sort(tokens)
        repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        at = np.minimum(np.searchsorted(repeated, tokens), max(0, len(repeated) - 1))
        shared = repeated[at] == tokens if len(repeated) else np.zeros(len(tokens), bool)
        number = np.bincount(owners[shared], minlength=len(keys))
        found = np.flatnonzero(number)
        if len(found):
            yield deal_by_text(keys[found], np.ones(len(found), np.int64), number[found].astype(np.uint64), bits)
    return count
