"""Exact deduplication with a cuckoo-filter index of live digests.

A digest's 16-bit fingerprint sits in one of two buckets of four slots. Each
slot also names the stored entry, so a fingerprint that matches is checked
against the full digest: a false hit of the filter never joins two texts. When
an insertion finds no free slot, the table is built again at twice the size
from the stored digests. Digests can be deleted, after which their text counts
as new.

On Spark the index is split by digest. Every task first folds its own rows
into a small index of its own, so a text that fills a third of the table
reaches the shared shard as one entry per task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.work import free_name, stage

SLOTS = 4
MAX_KICKS = 200
# Digests a shard or a map task's index holds in memory, about 300 bytes each.
SHARD_DIGESTS = 250_000
STORED, DELETED, INSERTED = 0, 1, 2
ENTRY_SCHEMA = "digest binary, keep_id long, keep_row long, copies long"


class CuckooIndex:
    """Digest -> [digest, keep_id, keep_row, copies], behind a cuckoo filter."""

    def __init__(self, buckets: int = 1024):
        self.entries: dict[int, list] = {}
        self._next = 0
        self._clear(buckets)

    def __len__(self) -> int:
        return len(self.entries)

    def _clear(self, buckets: int) -> None:
        self.buckets = buckets
        self.prints = [0] * (buckets * SLOTS)
        self.owners = [0] * (buckets * SLOTS)

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        """Fingerprint (never 0) and the two buckets it may be in."""
        mark = int.from_bytes(digest[8:10], "little") or 1
        first = int.from_bytes(digest[:8], "little") % self.buckets
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 % self.buckets)

    def _slot(self, digest: bytes) -> int:
        """Slot holding this very digest, or -1."""
        mark, first, second = self._places(digest)
        for bucket in (first, second):
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if self.prints[slot] == mark and self.entries[self.owners[slot]][0] == digest:
                    return slot
        return -1

    def get(self, digest: bytes) -> list | None:
        slot = self._slot(digest)
        return None if slot < 0 else self.entries[self.owners[slot]]

    def insert(self, entry: list) -> None:
        """Add an entry whose digest is not in the index."""
        owner = self._next
        self._next += 1
        self.entries[owner] = entry
        if not self._place(owner):
            self._grow()

    def _place(self, owner: int) -> bool:
        mark, first, second = self._places(self.entries[owner][0])
        for bucket in (first, second):
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if not self.prints[slot]:
                    self.prints[slot], self.owners[slot] = mark, owner
                    return True
        bucket = second
        for kick in range(MAX_KICKS):
            slot = bucket * SLOTS + kick % SLOTS
            mark, self.prints[slot] = self.prints[slot], mark
            owner, self.owners[slot] = self.owners[slot], owner
            bucket = self._other(bucket, mark)
            for free in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if not self.prints[free]:
                    self.prints[free], self.owners[free] = mark, owner
                    return True
        return False

    def _grow(self) -> None:
        """Twice the buckets, filled again from the stored digests."""
        buckets = self.buckets * 2
        while True:
            self._clear(buckets)
            if all(self._place(owner) for owner in self.entries):
                return
            buckets *= 2

    def delete(self, digest: bytes) -> bool:
        slot = self._slot(digest)
        if slot < 0:
            return False
        del self.entries[self.owners[slot]]
        self.prints[slot] = 0
        return True

    def merge(self, digest: bytes, keep_id: int | None, keep_row: int, copies: int) -> None:
        """Count more copies of a digest; the smallest id stays, null ids last."""
        entry = self.get(digest)
        if entry is None:
            self.insert([digest, keep_id, keep_row, copies])
            return
        entry[3] += copies
        if (keep_id is None, keep_id or 0, keep_row) < (entry[1] is None, entry[1] or 0, entry[2]):
            entry[1], entry[2] = keep_id, keep_row


def _entry_batches(index: CuckooIndex) -> Iterator:
    import pyarrow as pa

    rows = list(index.entries.values())
    for start in range(0, len(rows), 50_000):
        columns = list(zip(*rows[start:start + 50_000], strict=True))
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.binary())] + [pa.array(c, pa.int64()) for c in columns[1:]],
            names=["digest", "keep_id", "keep_row", "copies"])


def _fold(batches: Iterable, flush_at: int | None) -> Iterator:
    """Apply changes in order; with ``flush_at``, emit and restart when the index is that full."""
    index = CuckooIndex()
    for batch in batches:
        for change, digest, keep_id, keep_row, copies in zip(
                *(batch.column(i).to_pylist() for i in range(5)), strict=True):
            if change == DELETED:
                index.delete(digest)
            else:
                index.merge(digest, keep_id, keep_row, copies)
        if flush_at and len(index) >= flush_at:
            yield from _entry_batches(index)
            index = CuckooIndex()
    if len(index):
        yield from _entry_batches(index)


def _changes(rows: DataFrame, change: int) -> DataFrame:
    return rows.select(F.lit(change).alias("change"), "digest", "keep_id", "keep_row", "copies")


def update_index(index: DataFrame | None, inserted: DataFrame | None = None,
                 deleted: DataFrame | None = None, expected: int | None = None) -> DataFrame:
    """The index after deletions, then insertions.

    ``index`` (or None) and ``inserted`` have ``digest, keep_id, keep_row,
    copies``; ``deleted`` has ``digest``. Digests never stored may be deleted
    without effect. ``expected`` is the number of digests to size shards for;
    left out, it is counted.
    """
    parts = [] if index is None else [_changes(index, STORED)]
    if deleted is not None:
        nothing = F.lit(None).cast("long")
        parts.append(deleted.select(F.lit(DELETED).alias("change"), "digest", nothing.alias("keep_id"),
                                    nothing.alias("keep_row"), nothing.alias("copies")))
    if inserted is not None:
        combined = _changes(inserted, INSERTED).mapInArrow(
            lambda batches: _fold(batches, SHARD_DIGESTS), ENTRY_SCHEMA)
        parts.append(_changes(combined, INSERTED))
    changes = parts[0]
    for part in parts[1:]:
        changes = changes.unionByName(part)
    if expected is None:
        expected = sum(df.count() for df in (index, inserted) if df is not None)
    spark = changes.sparkSession
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-expected // SHARD_DIGESTS) * 2)
    sharded = changes.repartition(shards, "digest")
    if len(parts) > 1:
        sharded = sharded.sortWithinPartitions("change")
    return sharded.mapInArrow(lambda batches: _fold(batches, None), ENTRY_SCHEMA)


def normalised(text: Column) -> Column:
    """Text with each run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                row_col: str | None = None) -> DataFrame:
    """One row per row of ``docs``: which of its equal texts stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256, row``. Texts are
    equal when their normalised forms are. The smallest id stays; null ids come
    last, and of rows that repeat an id only the first stays, so exactly one row
    of each group is kept. Null texts count as empty and equal each other. Other
    columns are ignored. ``row_col`` names a unique long per row if ``docs`` has
    one, by which the result can be joined back.
    """
    row = F.col(row_col) if row_col else F.monotonically_increasing_id()
    keyed = stage(docs.select(F.col(id_col).cast("long").alias("doc_id"), row.alias("row"),
                              F.unhex(F.sha2(normalised(F.col(text_col)), 256)).alias("digest")), "digests")
    index = update_index(None, keyed.select("digest", F.col("doc_id").alias("keep_id"),
                                            F.col("row").alias("keep_row"), F.lit(1).cast("long").alias("copies")),
                         expected=keyed.count())
    return (keyed.join(index, "digest")
            .select("doc_id", "keep_id", F.col("copies").alias("group_size"),
                    (F.col("row") == F.col("keep_row")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256"), "row"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text an earlier row has; same columns."""
    row = free_name(docs.columns, "row")
    numbered = stage(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    dropped = (mark_copies(numbered, id_col, text_col, row).where(~F.col("kept"))
               .select(F.col("row").alias(row)))
    return numbered.join(dropped, row, "left_anti").select(*docs.columns)
