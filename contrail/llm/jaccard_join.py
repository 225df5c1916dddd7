"""Exact join of texts whose sets of word shingles have a high Jaccard similarity.

Sets are compared through the tokens (hashed shingles) they share, in order
from rare to frequent. Two similar sets must share a token among the first few
of each, their prefixes. Where a prefix reaches into frequent tokens, a single
one would bring together many sets that have little else in common; such
prefixes are extended until similar sets must share several frequent tokens
there, and pairs of them are indexed instead.

Three steps keep this small, and none of them loses a link:

* Most sets share too little with all others to have a partner. Counting the
  shared tokens in a part of the hash range already rules them out.
* Groups of near copies are joined early, by verified links to one set that has
  the same smallest hash. Only links between different groups are looked for
  afterwards, so tokens that occur in one group only need no index.
* Equal sets are one set throughout.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import pairwise
from operator import add

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.graph import connected_components
from contrail.llm.slices import (BY_TEXT, TOKEN_BITS, add_found, count_shared, deal_slices, gather_slice, per_slice,
                                 rows_batch, slice_bits)
from contrail.llm.textwords import SPACES, TextHashes, find_words, mix, text_blocks
from contrail.llm.work import free_name, stage

# Larger sets are first compared by this many of 256 parts of their tokens; the share must exceed 1 - similarity.
SMALL_SET, PART = 96, 96
LEADER_HASHES = 4
# Each set has a sketch of so many 64-bit words: a bit is 1 if an odd number of tokens fall on it.
SKETCH_WORDS = 8
# Sets that a task takes out of their packed form at a time.
SETS_AT_ONCE = 1_000
# A slice's tokens are counted in 2 ** RANGE_BITS parts.
RANGE_BITS = 4
# Tokens in up to so many groups of sets are rare.
RARE = 8
LIMIT_NUMERATOR, LIMIT_DENOMINATOR = 75, 100


def most_missing(size):
    """Tokens that a set of this size may have beyond those shared with a similar set."""
    return size * (LIMIT_DENOMINATOR - LIMIT_NUMERATOR) // LIMIT_DENOMINATOR


def token_sets(column, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first_row, tokens, sizes)`` for blocks of an Arrow column of texts.

    ``tokens`` are the sorted, distinct 48-bit hashes of each text's shingles
    of ``words`` words, text after text. A text with fewer words has one token.
    """
    for first, data, offsets in text_blocks(column):
        n = len(offsets) - 1
        starts, ends, rows = find_words(data, offsets, SPACES == 0)
        hashes = TextHashes(data).of(starts, ends)
        count = np.bincount(rows, minlength=n)
        tokens = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for k in range(words):
            tokens = mix(tokens + hashes[k:k + len(tokens)])
        whole = rows[:len(tokens)] == rows[words - 1:] if len(tokens) else np.zeros(0, bool)
        owners, tokens = rows[:len(tokens)][whole], tokens[whole]
        short = np.flatnonzero((count > 0) & (count < words))
        begin = np.cumsum(count) - count
        single = np.zeros(len(short), np.uint64)
        for k in range(words - 1):
            here = count[short] > k
            single[here] = mix(single[here] + hashes[(begin[short] + k)[here]])
        owners, tokens = np.r_[owners, short], np.r_[tokens, mix(single + count[short].astype(np.uint64))]
        keyed = np.unique((owners.astype(np.uint64) << np.uint64(TOKEN_BITS)) | (tokens >> np.uint64(64 - TOKEN_BITS)))
        sizes = np.bincount((keyed >> np.uint64(TOKEN_BITS)).astype(np.int64), minlength=n)
        yield first, keyed & np.uint64((1 << TOKEN_BITS) - 1), sizes


def set_keys(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit key per set, the same for equal sets."""
    sums = np.r_[np.uint64(0), np.cumsum(mix(tokens), dtype=np.uint64)]
    ends = np.cumsum(sizes)
    return mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def pack(tokens: np.ndarray) -> bytes:
    return tokens.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :TOKEN_BITS // 8].tobytes()


def unpack(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) * 8 // TOKEN_BITS, 8), np.uint8)
    wide[:, :TOKEN_BITS // 8] = np.frombuffer(packed, np.uint8).reshape(-1, TOKEN_BITS // 8)
    return wide.reshape(-1).view("<u8")


MEASURED = "doc_id long, key long, size int, checked int, slice int, keys binary, counts binary, tokens binary"


def _measure(words: int, bits: int):
    """Task body: one row per document, and its block's tokens dealt to slices."""
    def measure(batches: Iterable) -> Iterator:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for first, tokens, sizes in token_sets(batch.column(1), words):
                keys = set_keys(tokens, sizes)
                owner = np.repeat(np.arange(len(sizes)), sizes)
                in_part = (tokens & np.uint64(255)) < PART
                sent = in_part | (sizes[owner] <= SMALL_SET)
                # Partners may be larger and send the part only, so only that part is judged then.
                judged = in_part | (sizes[owner] <= most_judged_whole())
                checked = np.bincount(owner[judged], minlength=len(sizes))
                rows = [(ids[first + i], key, size, check, None, None, None, None) for i, (key, size, check)
                        in enumerate(zip(keys.tolist(), sizes.tolist(), checked.tolist(), strict=True))]
                rows += [(None, None, None, None, *piece) for piece in
                         deal_slices(tokens[sent], np.bincount(owner[sent], minlength=len(sizes)), keys, bits)]
                yield rows_batch(rows, MEASURED)
    return measure


def most_judged_whole() -> int:
    """Sets up to this size have only partners that send all their tokens."""
    return SMALL_SET * LIMIT_NUMERATOR // LIMIT_DENOMINATOR


SETS = ", ".join(["key long, size int, tokens binary, least binary", *(f"odd{k} long" for k in range(SKETCH_WORDS))])


def sketches(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Per set, the parities of its tokens; two sets differ in at least as many tokens as bits."""
    bits = 64 * SKETCH_WORDS
    place = np.repeat(np.arange(len(sizes)), sizes) * bits + (mix(tokens) % np.uint64(bits)).astype(np.int64)
    odd = (np.bincount(place, minlength=len(sizes) * bits) & 1).astype(np.uint8)
    return np.packbits(odd.reshape(-1, bits), axis=1).view(np.int64)


def _sets_of(words: int):
    """Task body: each text's set as one row, with its smallest hashes under several orders."""
    def sets(batches: Iterable) -> Iterator:
        for batch in batches:
            for _, tokens, sizes in token_sets(batch.column(0), words):
                filled = np.flatnonzero(sizes)
                ends = np.cumsum(sizes)
                starts = (ends - sizes)[filled]
                if not len(filled):
                    continue
                least = [np.minimum.reduceat(mix(tokens + np.uint64(k << 50)), starts).tolist()
                         for k in range(1, LEADER_HASHES + 1)]
                packed, odd = pack(tokens), sketches(tokens, sizes)
                width = TOKEN_BITS // 8
                rows = [(key, int(sizes[i]), packed[width * (ends[i] - sizes[i]):width * ends[i]],
                         np.array(hashes, "<u8").tobytes(), *odd[i].tolist())
                        for i, key, *hashes in zip(filled, set_keys(tokens, sizes)[filled].tolist(), *least, strict=True)]
                yield rows_batch(rows, SETS)
    return sets


def _verify(batches: Iterable) -> Iterator:
    """Of pairs with both sets, those that reach the limit."""
    for batch in (whole.slice(at, SETS_AT_ONCE) for whole in batches for at in range(0, whole.num_rows, SETS_AT_ONCE)):
        a, b, first, second = (batch.column(i).to_pylist() for i in range(4))
        rows = []
        for i in range(len(a)):
            x, y = unpack(first[i]), unpack(second[i])
            both = np.sort(np.r_[x, y])
            common = int((both[1:] == both[:-1]).sum())
            if LIMIT_DENOMINATOR * common >= LIMIT_NUMERATOR * (len(both) - common):
                rows.append((a[i], b[i]))
        if rows:
            yield rows_batch(rows, "a long, b long")


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` of set keys whose Jaccard similarity reaches the limit."""
    first = sets.select(F.col("key").alias("a"), F.col("tokens").alias("first"))
    second = sets.select(F.col("key").alias("b"), F.col("tokens").alias("second"))
    return (pairs.join(first, "a").join(second, "b").select("a", "b", "first", "second")
            .mapInArrow(_verify, "a long, b long"))


def _close(a: str, b: str):
    """Sizes near enough for the limit."""
    return ((LIMIT_DENOMINATOR * F.least(a, b) >= LIMIT_NUMERATOR * F.greatest(a, b)))


def leader_links(sets: DataFrame) -> DataFrame:
    """Verified links from each set to one other that has the same smallest hash, for each kind of hash."""
    width = 8
    least = F.array(*(F.xxhash64(F.lit(k), F.substring("least", 1 + width * k, width)) for k in range(LEADER_HASHES)))
    marked = sets.select("key", "size", F.explode(least).alias("mark"))
    leaders = marked.groupBy("mark").agg(
        F.min(F.struct(F.xxhash64("mark", "key").alias("draw"), "key", "size")).alias("leader"), F.count("*").alias("n"))
    pairs = (marked.join(leaders.where("n > 1"), "mark").where(F.col("key") != F.col("leader.key"))
             .where(_close("size", "leader.size"))
             .select(F.least("leader.key", "key").alias("a"), F.greatest("leader.key", "key").alias("b")).distinct())
    return verified(pairs, sets)


def _deal_sets(bits: int):
    """Task body: the tokens of stored sets, dealt to slices, with each set's group."""
    def deal(batches: Iterable) -> Iterator:
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            groups = dict(zip(keys.tolist(), batch.column(1).to_pylist(), strict=True))
            for at in range(0, len(keys), SETS_AT_ONCE):
                sets = [unpack(x) for x in batch.column(2)[at:at + SETS_AT_ONCE].to_pylist()]
                rows = [(number, own, np.array([groups[k] for k in np.frombuffer(own, "<i8").tolist()], "<i8").tobytes(),
                         counts, tokens) for number, own, counts, tokens in
                        deal_slices(np.concatenate(sets), np.array([len(x) for x in sets]), keys[at:at + SETS_AT_ONCE], bits)]
                yield rows_batch(rows, "slice int, keys binary, groups binary, counts binary, tokens binary")
    return deal


CROSSING = "key long, tokens binary, spread binary"


def groups_with(tokens: np.ndarray, owners: np.ndarray, group: np.ndarray) -> np.ndarray:
    """For each 32-bit token of a slice, the number of groups that have it.

    Tokens are sorted one part of their range after another, which takes a fraction of the memory.
    """
    number = np.zeros(len(tokens), np.int32)
    for part in range(1 << RANGE_BITS):
        here = np.flatnonzero(tokens >> np.uint32(32 - RANGE_BITS) == part)
        wide = tokens[here].astype(np.uint64)
        pairs = np.unique((wide << np.uint64(32)) | group[owners[here]].astype(np.uint64))
        distinct, groups = np.unique(pairs >> np.uint64(32), return_counts=True)
        number[here] = groups[np.searchsorted(distinct, wide)]
    return number


def _find_crossing(batches: Iterable) -> Iterator:
    """Per set, its tokens in this slice that other groups have too, with the number of groups."""
    batches = list(batches)
    slice_number = int(batches[0].column("slice")[0].as_py())
    keys, owners, tokens = gather_slice(batches)
    raw_keys = np.concatenate([np.frombuffer(x, "<i8") for b in batches for x in b.column("keys").to_pylist()])
    raw_groups = np.concatenate([np.frombuffer(x, "<i8") for b in batches for x in b.column("groups").to_pylist()])
    group = np.zeros(len(keys), np.int64)
    group[np.searchsorted(keys, raw_keys)] = np.unique(raw_groups, return_inverse=True)[1]
    number = groups_with(tokens, owners, group)
    crossing = number > 1
    # The tokens of a set lie together.
    own, tokens, number = owners[crossing], tokens[crossing], number[crossing]
    cuts = np.flatnonzero(np.r_[True, own[1:] != own[:-1], True]) if len(own) else np.zeros(1, int)
    for at in range(0, len(cuts) - 1, SETS_AT_ONCE):
        ends = cuts[at:at + SETS_AT_ONCE + 1].tolist()
        yield rows_batch([(int(keys[own[a]]), ((np.uint64(slice_number) << np.uint64(32)) | tokens[a:b].astype("<u8")).tobytes(),
                           number[a:b].astype("<i4").tobytes()) for a, b in pairwise(ends)], CROSSING)


def size_class(size: int) -> int:
    return size.bit_length()


def index_marks(size: int, tokens: np.ndarray, spread: np.ndarray) -> list[int]:
    """Index entries of a set, given its crossing tokens and the number of groups that have each.

    Tokens found in one group only come first in the order and need no entry.
    """
    alone = size - len(tokens)
    order = np.lexsort((tokens, spread))
    tokens, spread = tokens[order], spread[order]
    prefix = most_missing(size) + 1 - alone
    if prefix <= 0:
        return []
    rare = spread <= RARE
    marks = mix(tokens[:prefix][rare[:prefix]]).view(np.int64).tolist()
    if not rare[:prefix].all():
        largest = size * LIMIT_DENOMINATOR // LIMIT_NUMERATOR
        for kind in range(size_class(size), size_class(largest) + 1):
            # One more shared token than there are drawers: two of them lie in one drawer.
            drawers = max(1, (1 << kind) // 16)
            frequent = tokens[:prefix + drawers][~rare[:prefix + drawers]]
            if len(frequent) < 2:
                continue
            drawer = mix(frequent + np.uint64(kind)) % np.uint64(drawers)
            for number in np.unique(drawer):
                inside = np.sort(frequent[drawer == number])
                a, b = np.triu_indices(len(inside), 1)
                marks += mix(mix(inside[a] + np.uint64(kind)) + inside[b]).view(np.int64).tolist()
    return marks


MARKS = "mark long, key long, crossing int"


def _mark(batches: Iterable) -> Iterator:
    """Task body: index entries of each set, with the number of its crossing tokens."""
    for batch in batches:
        for key, size, tokens, spread in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
            tokens = np.frombuffer(b"".join(tokens), "<u8")
            crossing, marks = len(tokens), index_marks(size, tokens, np.frombuffer(b"".join(spread), "<i4"))
            for at in range(0, len(marks), 100_000):
                yield rows_batch([(mark, key, crossing) for mark in marks[at:at + 100_000]], MARKS)


def _promising(a: str, b: str):
    """Whether the sets in two columns, of different groups, can be similar by size, crossing tokens and sketch."""
    sizes = F.col(f"{a}.size").cast("long") + F.col(f"{b}.size")
    # Sets of different groups have only crossing tokens in common.
    most_common = F.least(f"{a}.crossing", f"{b}.crossing").cast("long")
    apart = reduce(add, (F.bit_count(F.col(f"{a}.odd{k}").bitwiseXOR(F.col(f"{b}.odd{k}"))) for k in range(SKETCH_WORDS)))
    return (_close(f"{a}.size", f"{b}.size")
            & ((LIMIT_DENOMINATOR + LIMIT_NUMERATOR) * most_common >= LIMIT_NUMERATOR * sizes)
            & ((LIMIT_DENOMINATOR + LIMIT_NUMERATOR) * apart <= (LIMIT_DENOMINATOR - LIMIT_NUMERATOR) * sizes))


def crossing_links(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Verified links between sets of different groups (``node, component``); sets in none are their own.

    Each index entry is first compared with one set that has the same mark.
    The links found join more groups, and only then are all pairs listed that
    share a mark and are still apart.
    """
    odd = [f"odd{k}" for k in range(SKETCH_WORDS)]
    grouped = stage(sets.select("key", "size", *odd).join(groups.select(F.col("node").alias("key"), "component"), "key", "left")
                    .withColumn("component", F.coalesce("component", "key")), "grouped")
    bits = slice_bits(grouped.count())
    crossing = (sets.select("key", "tokens").join(grouped.select("key", "component"), "key").select("key", "component", "tokens")
                .mapInArrow(_deal_sets(bits), "slice int, keys binary, groups binary, counts binary, tokens binary")
                .groupBy("slice").applyInArrow(per_slice(_find_crossing, CROSSING), CROSSING))
    gathered = crossing.groupBy("key").agg(F.collect_list(F.struct("tokens", "spread")).alias("found"))
    marks = (gathered.join(grouped.select("key", "size"), "key").select("key", "size", "found.tokens", "found.spread")
             .select("key", "size", "tokens", "spread").mapInArrow(_mark, MARKS))
    entries = stage(marks.distinct().join(grouped, "key"), "marks")

    one = F.struct("key", "component", "size", "crossing", *odd)
    leaders = (entries.groupBy("mark").agg(F.min(F.struct(F.xxhash64("mark", "key").alias("draw"), one.alias("set"))).alias("first"),
                                           F.count("*").alias("n")).where("n > 1").select("mark", F.col("first.set").alias("b")))
    led = (entries.select("mark", one.alias("a")).join(leaders, "mark").where("a.component != b.component")
           .where(_promising("a", "b")).select(F.least("a.key", "b.key").alias("a"), F.greatest("a.key", "b.key").alias("b")))
    more = stage(verified(led.distinct(), sets), "led")
    group = grouped.select("key", "component")
    joined = connected_components(more.join(group.toDF("a", "group_a"), "a").join(group.toDF("b", "group_b"), "b")
                                  .select(F.col("group_a").alias("a"), F.col("group_b").alias("b")).distinct())
    left = entries.join(joined.toDF("component", "wider"), "component", "left").withColumn("component", F.coalesce("wider", "component"))
    pairs = (left.select("mark", one.alias("a")).join(left.select("mark", one.alias("b")), "mark")
             .where("a.component < b.component").where(_promising("a", "b"))
             .select(F.col("a.key").alias("a"), F.col("b.key").alias("b")).distinct())
    return more.union(verified(pairs, sets))


def join_near_copies(docs: DataFrame, words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Words are runs of characters other than ASCII white space, A-Z as a-z. A
    text's set holds its distinct shingles of ``words`` words; with fewer
    words, the whole text is one. Texts are linked when the Jaccard similarity
    of their sets is 0.75 or more, and a component is all that links reach; its
    id is its smallest document id. Null and empty texts have no shingle and
    are linked with nothing. Null ids never name a component with other ids in
    it. Other columns are ignored.
    """
    named = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    bits = slice_bits(named.count())
    measured = stage(named.mapInArrow(_measure(words, bits), MEASURED), "measured")
    each = measured.where("slice is null").select("doc_id", "key", "size", "checked")
    shared = (measured.where("slice is not null").select("slice", "keys", "counts", "tokens")
              .groupBy("slice").applyInArrow(per_slice(count_shared(bits), BY_TEXT), BY_TEXT)
              .groupBy("part").applyInArrow(per_slice(add_found, "key long, shared long"), "key long, shared long"))
    distinct = each.where("size > 0").groupBy("key").agg(F.first("size").alias("size"), F.first("checked").alias("checked"),
                                                        F.min("doc_id").alias("doc_id"))
    allowed = F.floor(F.col("size") * (LIMIT_DENOMINATOR - LIMIT_NUMERATOR) / LIMIT_DENOMINATOR)
    open_ = stage(distinct.join(shared, "key", "left")
                  .where(F.coalesce("shared", F.lit(0)) >= F.col("checked") - allowed).select("key", "doc_id"), "open")
    texts = named.join(open_.select(F.col("doc_id").alias("open_id")).distinct(),
                       F.col("doc_id").eqNullSafe(F.col("open_id")), "left_semi")
    sets = stage(texts.select("text").mapInArrow(_sets_of(words), SETS)
                 .join(open_.select("key"), "key", "left_semi").dropDuplicates(["key"]), "sets")
    near = stage(leader_links(sets), "near")
    across = crossing_links(sets, connected_components(near))
    roots = connected_components(near.union(across)).select(F.col("node").alias("key"), "component")
    rooted = (each.join(roots, "key", "left")
              .withColumn("root", F.when(F.col("size") > 0, F.coalesce("component", "key"))))
    smallest = rooted.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    return (rooted.join(smallest, "root", "left")
            .select("doc_id", F.col("size").cast("long").alias("n_shingles"),
                    F.coalesce("smallest", "doc_id").alias("component_id")))


def drop_near_copies(docs: DataFrame, words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each component, that with the smallest id; same columns.

    Rows that share an id stay or go together.
    """
    name = free_name(docs.columns, "dropped_id")
    dropped = (join_near_copies(docs, words, id_col, text_col).where("doc_id != component_id")
               .select(F.col("doc_id").alias(name)).distinct())
    return docs.join(dropped, F.col(id_col) == F.col(name), "left_anti")
