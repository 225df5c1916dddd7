"""Phrases whose words occur together far more often than chance would have it.

Most word sequences are rare, so counting them all is waste. A first pass keeps
a Misra-Gries summary for each slice of the hash range. Its capacity exceeds the
slice's mass divided by the least frequency, so every sequence that frequent
survives. Survivors are marked in a filter of fixed size, which tasks hold in
memory. The next pass only looks at sequences whose parts passed, and the last
one counts what is left exactly, by its words. A filter that lets rare sequences
through costs time, never a result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.slices import rows_batch
from contrail.llm.textwords import LOWER, TextHashes, find_words, mix, text_blocks
from contrail.llm.work import stage

LONGEST = 5
# Bits of the filter: 16 MB, whatever the corpus.
FILTER_BITS = 27
# Sequences that a task gathers before it sends their counts, and bytes of text that make up one slice.
SENT_AT_ONCE, TEXT_A_SLICE = 1 << 21, 1 << 25
# Phrases whose counts a task holds, at most.
PHRASES_AT_ONCE = 1 << 19
BLOCK_BYTES = 1 << 20
SUMMARY = "slice int, mass long, once binary, often binary, counts binary"
DEALT = ["lang", "phrase", "size", "n"]
COUNTED = ["lang", "phrase", "size", "mark", "n"]
BETWEEN_WORDS, BETWEEN_PIECES = np.zeros(256, bool), np.zeros(256, bool)
BETWEEN_PIECES[[10, 11, 12, 13, *b".,;:!?"]] = True
BETWEEN_WORDS[[9, 32]] = True
WORD_BYTES = ~(BETWEEN_WORDS | BETWEEN_PIECES)


class MisraGries:
    """Counts of at most ``capacity`` keys; a key above mass / (capacity + 1) is always among them."""

    def __init__(self, capacity: int):
        self.capacity, self.taken_off = capacity, 0
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add the counts of distinct or repeated keys, such as another summary's."""
        self.keys, where = np.unique(np.r_[self.keys, keys], return_inverse=True)
        self.counts = np.bincount(where, np.r_[self.counts, counts]).astype(np.int64)
        if len(self.keys) > self.capacity:
            off = int(np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1])
            self.taken_off += off
            left = self.counts > off
            self.keys, self.counts = self.keys[left], self.counts[left] - off

    def may_reach(self, least: int) -> np.ndarray:
        """Keys whose true count may be ``least`` or more: all that are, and few others."""
        return self.keys[self.counts + self.taken_off >= least]


def sequences(texts: pa.Array, langs: pa.Array) -> Iterator[tuple]:
    """Per block of texts: ``data, first_row, starts, ends, rows, hashes, follows``.

    ``hashes`` are of single words in their language; ``follows`` tells that a
    word stands in the same piece as the one before.
    """
    for row, data, offsets in text_blocks(texts, BLOCK_BYTES):
        starts, ends, rows = find_words(data, offsets, WORD_BYTES)
        lang = np.array([hash_text(name) for name in langs[row:row + len(offsets) - 1].to_pylist()], np.uint64)
        hashes = mix(TextHashes(data).of(starts, ends) ^ lang[rows])
        breaks = np.r_[0, np.cumsum(BETWEEN_PIECES[data])]
        follows = np.zeros(len(starts), bool)
        follows[1:] = (rows[1:] == rows[:-1]) & (breaks[starts[1:]] == breaks[ends[:-1]])
        yield data, row, starts, ends, rows, hashes, follows


def hash_text(text: str) -> int:
    total = 0
    for byte in text.encode():
        total = (total * 0x100000001B3 + byte + 1) & ((1 << 64) - 1)
    return total


def longer(hashes: np.ndarray, follows: np.ndarray, size: int, open_: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """``at, hashes`` of all sequences of ``size`` words; ``open_`` marks pairs that may be part of one, by first word."""
    at = np.arange(max(0, len(hashes) - size + 1))
    inside = np.ones(len(at), bool)
    for k in range(1, size):
        inside &= follows[k:k + len(at)]
        if open_ is not None:
            inside &= open_[k - 1:k - 1 + len(at)]
    at = at[inside]
    total = mix(hashes[at])
    for k in range(1, size):
        total = mix(total + hashes[at + k])
    return at, total


def passes(filter_: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bit of each hash is set."""
    place = hashes >> np.uint64(64 - FILTER_BITS)
    return (filter_[(place >> np.uint64(3)).astype(np.int64)] >> (7 - (place & np.uint64(7))).astype(np.uint8)) & 1 == 1


def _open_pairs(filter_: np.ndarray | None, hashes: np.ndarray, follows: np.ndarray) -> np.ndarray | None:
    """By first word, the pairs that pass the filter."""
    if filter_ is None:
        return None
    at, pairs = longer(hashes, follows, 2)
    found = np.zeros(len(hashes), bool)
    found[at[passes(filter_, pairs)]] = True
    return found


def _summarise(sizes: range, bits: int, known):
    """Task body: hashes of all sequences of these sizes, counted and dealt to slices."""
    def send(hashes: list[np.ndarray]) -> Iterator:
        # The slice's own bits and the 32 after them.
        keys, counts = np.unique(np.concatenate(hashes) >> np.uint64(32 - bits), return_counts=True)
        cuts = np.searchsorted(keys, np.arange((1 << bits) + 1, dtype=np.uint64) << np.uint64(32))
        rows = []
        for number, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
            if a < b:
                rest, n = keys[a:b].astype("<u4"), counts[a:b]
                rows.append((number, int(n.sum()), rest[n == 1].tobytes(), rest[n > 1].tobytes(),
                             n[n > 1].astype("<i4").tobytes()))
        yield rows_batch(rows, SUMMARY)

    def summarise(batches: Iterable) -> Iterator:
        filter_ = None if known is None else known.value
        held: list[np.ndarray] = []
        for batch in batches:
            for _, _, _, _, _, hashes, follows in sequences(batch.column(0), batch.column(1)):
                open_ = _open_pairs(filter_, hashes, follows)
                held += [longer(hashes, follows, size, open_)[1] for size in sizes]
                if sum(map(len, held)) > SENT_AT_ONCE:
                    yield from send(held)
                    held = []
        if sum(map(len, held)):
            yield from send(held)
    return summarise


def _survivors(least: int, bits: int):
    """Merge the counts of a slice and return its part of the filter."""
    def survivors(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = None
        for batch in batches:
            for row in batch.to_pylist():
                if summary is None:
                    summary = MisraGries(row["total"] // least + 1)
                once, often = np.frombuffer(row["once"], "<u4"), np.frombuffer(row["often"], "<u4")
                summary.merge(np.r_[once, often], np.r_[np.ones(len(once), np.int64), np.frombuffer(row["counts"], "<i4")])
        segment = np.zeros(1 << (FILTER_BITS - bits), np.uint8)
        segment[summary.may_reach(least) >> np.uint32(32 - FILTER_BITS + bits)] = 1
        yield rows_batch([(key[0].as_py(), np.packbits(segment).tobytes())], "slice int, segment binary")
    return survivors


def frequent_filter(texts: DataFrame, sizes: range, least: int, bits: int, known=None) -> np.ndarray:
    """A bit for each hash, set for all sequences of these sizes that occur ``least`` times or more.

    The driver puts it together from one segment per slice, ``2**FILTER_BITS`` bits in all.
    """
    counted = stage(texts.mapInArrow(_summarise(sizes, bits, known), SUMMARY), "summaries")
    # A summary's capacity follows from the whole mass of its slice: one number for each slice.
    mass = counted.groupBy("slice").agg(F.sum("mass").alias("total"))
    segments = (counted.join(mass, "slice").select("slice", "total", "once", "often", "counts")
                .groupBy("slice").applyInArrow(_survivors(least, bits), "slice int, segment binary"))
    found = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    width = len(found) >> bits
    for row in segments.toLocalIterator():
        found[row.slice * width:(row.slice + 1) * width] = np.frombuffer(row.segment, np.uint8)
    return found


def _add_up(tables: list[pa.Table]) -> pa.Table:
    """Counts of equal phrases added."""
    summed = pa.concat_tables(tables).group_by(["lang", "phrase", "size", "mark"]).aggregate([("n", "sum")])
    return summed.rename_columns(["lang", "phrase", "size", "mark", "n"])


def _phrases(langs: pa.Array, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray, hashes: np.ndarray,
             found: list[tuple[np.ndarray, np.ndarray]]) -> pa.Table:
    """Counts of the sequences ``found`` (first words and hashes, by size) in a block, with their words."""
    raw = LOWER.astype(np.uint8)[data].tobytes()
    _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    words = pa.array([raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)], pa.binary()).cast(pa.string())
    names = langs.dictionary_encode()
    total = np.bincount(names.indices.to_numpy(zero_copy_only=False)[rows], minlength=len(names.dictionary))
    tables = [pa.table([names.dictionary, pa.array([""] * len(total)), pa.array(np.zeros(len(total), np.int32)),
                        pa.array(np.zeros(len(total), np.uint64)), pa.array(total)], COUNTED)]
    for size, (at, marks) in enumerate(found, 1):
        marks, one, n = np.unique(marks, return_index=True, return_counts=True)
        text = pc.binary_join_element_wise(*(words.take(pa.array(which[at[one] + k])) for k in range(size)), " ")
        tables.append(pa.table([langs.take(pa.array(rows[at[one]])), text, pa.array(np.full(len(one), size, np.int32)),
                                pa.array(marks), pa.array(n)], COUNTED))
    return pa.concat_tables(tables)


def _count_exactly(pairs, triples, bits: int):
    """Task body: the sequences that pass both filters, counted and dealt to slices; and all words of each language."""
    def send(counted: pa.Table) -> Iterator:
        counted = counted.sort_by("mark").combine_chunks()
        slices = (counted["mark"].to_numpy() >> np.uint64(64 - bits)).astype(np.int32)
        cuts = np.flatnonzero(np.r_[True, slices[1:] != slices[:-1]])
        offsets = pa.array(np.r_[cuts, len(slices)].astype(np.int32))
        lists = [pa.ListArray.from_arrays(offsets, counted[name].combine_chunks()) for name in DEALT]
        yield pa.RecordBatch.from_arrays([pa.array(slices[cuts]), *lists], names=["slice", *DEALT])

    def count(batches: Iterable) -> Iterator:
        held: list[pa.Table] = []
        for batch in batches:
            for data, row, starts, ends, rows, hashes, follows in sequences(batch.column(0), batch.column(1)):
                if not len(hashes):
                    continue
                open_ = _open_pairs(pairs.value, hashes, follows)
                found = []
                for size in range(1, LONGEST + 1):
                    at, marks = longer(hashes, follows, size, open_)
                    good = passes((pairs if size < 3 else triples).value, marks)
                    found.append((at[good], marks[good]))
                held.append(_phrases(batch.column(1)[row:row + int(rows[-1]) + 1], data, starts, ends, rows, hashes, found))
                if sum(map(len, held)) > PHRASES_AT_ONCE:
                    held = [_add_up(held)]
                    if len(held[0]) > PHRASES_AT_ONCE // 2:
                        yield from send(held.pop())
        if held:
            yield from send(_add_up(held))
    return count


def _frequent(least: int):
    """Add up a slice's counts; phrases that occur ``least`` times or more stay."""
    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            columns = [batch.column(name).flatten() for name in DEALT]
            held.append(pa.table([*columns[:3], pa.array(np.zeros(len(columns[0]), np.uint64)), columns[3]], COUNTED))
            if sum(map(len, held)) > PHRASES_AT_ONCE:
                held = [_add_up(held)]
        counted = _add_up(held)
        kept = pc.or_(pc.equal(counted["size"], 0), pc.greater_equal(counted["n"], least))
        yield from counted.filter(kept).select(DEALT).to_batches()
    return frequent


def count_phrases(docs: DataFrame, least: int, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """``lang, phrase, size, n``: all sequences of up to five words that occur ``least`` times or more.

    A row of size 0 has the number of all words of a language.
    """
    texts = docs.select(F.col(text_col).alias("text"), F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"))
    size = texts.agg(F.sum(F.octet_length("text")).alias("n")).first().n or 0
    bits = min(FILTER_BITS - 3, max(3, (size // TEXT_A_SLICE).bit_length()))
    share = docs.sparkSession.sparkContext.broadcast
    pairs = share(frequent_filter(texts, range(1, 3), least, bits))
    triples = share(frequent_filter(texts, range(3, LONGEST + 1), least, bits, pairs))
    counted = texts.mapInArrow(_count_exactly(pairs, triples, bits), "slice int, lang array<string>, phrase array<string>, "
                               "size array<int>, n array<long>")
    return counted.groupBy("slice").applyInArrow(_frequent(least), "lang string, phrase string, size int, n long")


def score_phrases(counts: DataFrame) -> DataFrame:
    """``lang, phrase, size, a, l, r, n, score`` of every phrase of two words or more.

    A phrase cut in two is compared with what its parts' frequencies ``l`` and
    ``r`` would give by chance: ``floor(1000 a n / (l r))``. The lowest score
    counts, of equal ones that with the shortest first part. Products are exact.
    """
    totals = counts.where("size = 0").select("lang", F.col("n").alias("words"))
    parts = counts.where("size > 0").select("lang", "phrase", "n")
    words = F.split("phrase", " ")
    cuts = (counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"),
                                            F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
            .withColumns({"first": F.array_join(F.slice(words, 1, F.col("cut")), " "),
                          "rest": F.array_join(F.slice(words, F.col("cut") + 1, F.col("size")), " ")}))
    # One row for each language, of which a corpus has a few hundred at most; the planner checks the size.
    halves = (cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
              .join(parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
              .join(totals, "lang"))
    wide = "cast({} as decimal(19,0))".format
    score = F.expr(f"(cast(1000 * {wide('a')} as decimal(23,0)) * cast(words as decimal(14,0))) div ({wide('l')} * {wide('r')})")
    best = F.min(F.struct(score.alias("score"), "cut", "l", "r", F.col("words").alias("n")))
    return (halves.groupBy("lang", "phrase", "size", "a").agg(best.alias("best"))
            .select("lang", "phrase", "size", "a", "best.l", "best.r", "best.n", "best.score"))


def drop_contained(phrases: DataFrame) -> DataFrame:
    """Phrases that do not always occur as part of one longer phrase."""
    words = F.split("phrase", " ")
    spans = F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("size") - 1), lambda n: F.transform(
            F.sequence(F.lit(1), F.col("size") - n + 1), lambda at: F.array_join(F.slice(words, at, n), " ")))))
    around = (phrases.where("size > 2").select("lang", spans.alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    return phrases.join(around, ["lang", "phrase"], "left").where("longer is null or longer < a").drop("longer")


def mine_collocations(docs: DataFrame, least: int = 100, most: int = 2000, lang_col: str = "lang",
                      text_col: str = "text") -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's ``most`` best phrases of two to five words.

    Words are runs of characters other than space and tab, A-Z as a-z; no
    phrase goes beyond a line end or one of ``.,;:!?``. ``a`` is the phrase's
    frequency, at least ``least``; for the rest see :func:`score_phrases` and
    :func:`drop_contained`. Ranks go by score, then frequency, then the phrase.
    A null text is empty; a null language is ``und``. Other columns are ignored.
    """
    counts = stage(count_phrases(docs, least, lang_col, text_col), "phrases")
    ranked = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (drop_contained(stage(score_phrases(counts), "scored")).withColumn("rank", F.row_number().over(ranked))
            .where(F.col("rank") <= most)
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))
