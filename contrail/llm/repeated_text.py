"""Removing text that repeats: every byte of a 100-byte string that occurred before.

This finds equal strings as a suffix array would, but only sorts a sparse cover
of the suffixes, one bucket at a time. The cover is chosen by content: of each
100-byte string, the place where its 32 bytes hash lowest. Equal strings so have
their cover place at the same distance. Places whose 32 bytes occur once in the
corpus are dropped. The others are sorted, bucket by bucket, by the bytes that
follow and by those before. The ranks of a cover place settle all strings
around it: two are equal if the ranks agree to the depth each side needs. A
bucket holds what surrounds its places, never whole texts.

The places of a very common line would all fall into one bucket. The strings
around them are told apart by a 128-bit digest instead: each batch sends the
first of its equal strings to a slice chosen by the digest, so no slice gets a
string more than once a batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.slices import (BY_TEXT, TOKEN_BITS, deal_by_text, deal_slices, gather_slice, join_found, per_slice,
                                 rows_batch, slice_bits)
from contrail.llm.textwords import TextHashes, mix, text_blocks
from contrail.llm.work import stage

LENGTH, GRAM = 100, 32
# Places in a string where a whole gram fits.
WIDTH = LENGTH - GRAM + 1
NEVER = np.uint64((1 << 64) - 1)
# Equal cover places that a bucket sorts, at most.
MOST_SORTED = 2_000
# Common places whose strings make up about one slice.
PLACES_A_SLICE = 8_000
STRING = np.dtype([("high", "<u8"), ("low", "<u8"), ("known", "?"), ("order", "<i8"), ("key", "<i8"), ("start", "<i4")])
RANGES = "key long, starts binary, ends binary"


def _sliding(values: np.ndarray, pick, ahead: bool) -> np.ndarray:
    """``pick`` (minimum or maximum) of ``WIDTH`` values from each place on, or up to it."""
    if not ahead:
        return _sliding(values[::-1], pick, True)[::-1]
    rows = -(-len(values) // WIDTH) + 1
    padded = np.full(rows * WIDTH, NEVER if pick is np.minimum else np.uint64(0), np.uint64)
    padded[:len(values)] = values
    grid = padded.reshape(rows, WIDTH)
    fore = pick.accumulate(grid, axis=1).reshape(-1)
    back = pick.accumulate(grid[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return pick(back[:len(values)], fore[WIDTH - 1:WIDTH - 1 + len(values)])


def cover_places(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """``(places, tokens, first, last)`` of a block of texts.

    The strings that start from ``first`` to ``last`` have their cover place,
    the first of their lowest hashes, at ``places``.
    """
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    grams = np.arange(len(data) - GRAM + 1)
    hashes = TextHashes(data, fold=False).of(grams, grams + GRAM)
    strings = len(data) - LENGTH + 1
    lowest = _sliding(hashes, np.minimum, True)[:strings]
    usable = np.zeros(len(data) + 1, np.int32)
    long_enough = np.diff(offsets) >= LENGTH
    np.add.at(usable, offsets[:-1][long_enough], 1)
    np.add.at(usable, offsets[1:][long_enough] - LENGTH + 1, -1)
    usable = np.cumsum(usable)[:strings] > 0
    reached = np.zeros(len(hashes), np.uint64)
    reached[:strings] = np.where(usable, lowest, np.uint64(0))
    chosen = np.flatnonzero(_sliding(reached, np.maximum, False) == hashes)
    # Of several lowest hashes in a string the first counts, so a place serves strings from behind the
    # one before that hashes as low.
    starts = np.flatnonzero(usable)
    at = np.searchsorted(chosen, starts)
    owner = np.full(len(starts), -1)
    open_ = np.arange(len(starts))
    while len(open_):
        hit = hashes[chosen[at[open_]]] == lowest[starts[open_]]
        owner[open_[hit]] = at[open_[hit]]
        open_ = open_[~hit]
        at[open_] += 1
    if not len(starts):
        return chosen[:0], hashes[:0], starts, starts
    # A place may serve two runs of strings, in periodic text.
    begin = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (np.diff(starts) > 1)])
    end = np.r_[begin[1:], len(starts)] - 1
    places = chosen[owner[begin]]
    # Chosen hashes are low ones; mixed again, they spread evenly over the slices.
    return places, mix(hashes[places]) >> np.uint64(64 - TOKEN_BITS), starts[begin], starts[end]


def _send_tokens(bits: int):
    """Task body: the cover tokens of each text, dealt to slices."""
    def send(batches: Iterable) -> Iterator:
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            for row, data, offsets in text_blocks(batch.column(1)):
                places, tokens, _, _ = cover_places(data, offsets)
                owner = np.searchsorted(offsets, places, "right") - 1
                own = keys[row:row + len(offsets) - 1]
                rows = list(deal_slices(tokens, np.bincount(owner, minlength=len(own)), own, bits))
                if rows:
                    yield rows_batch(rows, "slice int, keys binary, counts binary, tokens binary")
    return send


def _find_repeated(bits: int):
    """Task body: per text, the tokens of this slice that occur more than once."""
    def find(batches: Iterable) -> Iterator:
        batches = list(batches)
        number = int(batches[0].column("slice")[0].as_py())
        keys, owners, tokens = gather_slice(batches)
        ordered = np.sort(tokens)
        repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if not len(repeated):
            return
        found = np.flatnonzero(repeated[np.minimum(np.searchsorted(repeated, tokens), len(repeated) - 1)] == tokens)
        found = found[np.argsort(owners[found], kind="stable")]
        own, sizes = np.unique(owners[found], return_counts=True)
        yield deal_by_text(keys[own], sizes, (np.uint64(number) << np.uint64(32)) | tokens[found].astype(np.uint64), bits)
    return find


AROUND = ("key long, order long, slice int, token long, place int, first int, last int, around binary, "
          "starts binary, ends binary")


def _surroundings(bits: int):
    """Task body: what surrounds the repeated cover places of each text.

    Where a batch has the same surroundings twice, the later ones are settled
    at once, as ranges of starts, and not sent.
    """
    def surround(batches: Iterable) -> Iterator:
        for batch in batches:
            keys, orders, repeated = (batch.column(i).to_pylist() for i in (0, 1, 3))
            seen: dict[tuple, tuple] = {}
            settled: dict[int, list] = {}
            for row, data, offsets in text_blocks(batch.column(2)):
                raw = data.tobytes()
                places, tokens, first, last = cover_places(data, offsets)
                short = tokens >> np.uint64(16 - bits) & np.uint64((1 << 32 + bits) - 1)
                owner = np.searchsorted(offsets, places, "right") - 1
                cuts = np.searchsorted(owner, np.arange(len(offsets)))
                for i in range(len(offsets) - 1):
                    a, b = cuts[i], cuts[i + 1]
                    wanted = np.frombuffer(b"".join(repeated[row + i]), "<u8")
                    for k in (np.flatnonzero(np.isin(short[a:b], wanted)) + a).tolist():
                        text = raw[first[k]:last[k] + LENGTH]
                        start = int(offsets[i])
                        place, begin, end = int(places[k]) - start, int(first[k]) - start, int(last[k]) - start
                        now = ((orders[row + i] is not None, orders[row + i] or 0), keys[row + i], begin, end, place, int(short[k]))
                        kind = (place - begin, text)
                        before = seen.get(kind)
                        if before is None or now[:3] < before[:3]:
                            seen[kind], now = now, before
                        if now is not None:
                            settled.setdefault(now[1], []).append((now[2], now[3]))
            rows = [(now[1], now[0][1] if now[0][0] else None, now[5] >> 32, now[5], now[4], now[2], now[3], kind[1], None, None)
                    for kind, now in seen.items()]
            for key, ranges in settled.items():
                begin, end = np.array(ranges, "<i4").T
                rows.append((key, *[None] * 7, begin.tobytes(), end.tobytes()))
            for at in range(0, len(rows), 20_000):
                yield rows_batch(rows[at:at + 20_000], AROUND)
    return surround


def _depths(order: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """For each row in sorted order, how many leading bytes it shares with the row before."""
    here = sides[order]
    differ = here[1:] != here[:-1]
    return np.r_[0, np.where(differ.any(1), differ.argmax(1), sides.shape[1])]


def later_strings(tokens: np.ndarray, reach: np.ndarray, count: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """For surroundings in corpus order: which strings equal one of an earlier row, as rows x distance.

    Row ``r`` has strings that start from ``reach[r]`` bytes before its cover
    place on, ``count[r]`` of them. Column ``d`` is the string that starts
    ``d`` bytes before the place.
    """
    n = len(texts)
    # Bytes from the place on, and backwards from it. The first bytes of each are the bucket's token.
    after, before = np.zeros((n, 8 + LENGTH), np.uint8), np.zeros((n, 8 + WIDTH), np.uint8)
    after[:, :8] = before[:, :8] = tokens.astype(">u8").view(np.uint8).reshape(-1, 8)
    for i, text in enumerate(texts):
        right = np.frombuffer(text, np.uint8, offset=reach[i])[:LENGTH]
        after[i, 8:8 + len(right)] = right
        left = np.frombuffer(text, np.uint8, count=reach[i])[::-1]
        before[i, 8:8 + len(left)] = left
    sides = []
    for side in (after, before):
        order = np.argsort(side.view(f"V{side.shape[1]}").reshape(-1), kind="stable")
        sides.append((order, _depths(order, side)))
    (by_after, shared_after), (by_before, shared_before) = sides
    found = np.zeros((n, WIDTH), bool)
    rank_after, rank_before = np.empty(n, np.int64), np.empty(n, np.int64)
    for distance in range(WIDTH):
        own = np.flatnonzero((reach >= distance) & (reach - count < distance))
        if len(own) < 2:
            continue
        rank_after[by_after] = np.cumsum(shared_after < 8 + LENGTH - distance)
        rank_before[by_before] = np.cumsum(shared_before < 8 + distance)
        _, first = np.unique(rank_after[own] * (n + 1) + rank_before[own], return_index=True)
        later = np.ones(len(own), bool)
        later[first] = False
        found[own[later], distance] = True
    return found


def start_ranges(keys: np.ndarray, starts: np.ndarray) -> list[tuple[int, bytes, bytes]]:
    """Per text, the first and last of each run of consecutive starts."""
    if not len(keys):
        return []
    order = np.lexsort((starts, keys))
    keys, starts = keys[order], starts[order].astype("<i4")
    begin = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (np.diff(starts) > 1)])
    end = np.r_[begin[1:], len(starts)] - 1
    own = keys[begin]
    cuts = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
    return [(int(own[a]), starts[begin[a:b]].tobytes(), starts[end[a:b]].tobytes())
            for a, b in zip(cuts, np.r_[cuts[1:], len(own)], strict=True)]


def _sort_buckets(batches: Iterable) -> Iterator:
    """Per text, ranges of starts whose string occurred before, for the buckets of one slice."""
    import pyarrow as pa

    table = pa.Table.from_batches(batches)
    order = np.lexsort((table["first"].to_numpy(), table["key"].to_numpy(),
                        table["order"].fill_null(0).to_numpy(), table["order"].is_valid().to_numpy()))
    table = table.take(pa.array(order))
    keys, tokens, place, first, last = (table[c].to_numpy() for c in ("key", "token", "place", "first", "last"))
    # A text that was read twice is one text.
    once = np.sort(np.unique(np.stack([keys, first], 1), axis=0, return_index=True)[1])
    keys, tokens, place, first, last = (x[once] for x in (keys, tokens, place, first, last))
    texts = table["around"].take(pa.array(once)).to_pylist()
    reach = place - first
    found = later_strings(tokens, reach, last - first + 1, texts)
    rows, distance = np.nonzero(found)
    if len(rows):
        yield rows_batch(start_ranges(keys[rows], place[rows] - distance), RANGES)


def split_strings(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first of each group of equal strings in corpus order, and those that come later."""
    strings = strings[np.lexsort([strings[name] for name in reversed(STRING.names)])]
    high, low = strings["high"], strings["low"]
    new = np.ones(len(strings), bool)
    new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
    first = strings[new]
    mine = first[np.cumsum(new) - 1]
    # A text that was read twice is one text.
    return first, strings[(strings["key"] != mine["key"]) | (strings["start"] != mine["start"])]


def _deal_strings(slices: int):
    """Task body: the strings around common places, dealt by digest; those that come later in a batch are settled."""
    def deal(batches: Iterable) -> Iterator:
        for batch in batches:
            order, first, last, around = (batch.column(name) for name in ("order", "first", "last", "around"))
            first = first.to_numpy()
            counts = last.to_numpy() - first + 1
            digests = b"".join([hashlib.blake2b(text[i:i + LENGTH], digest_size=16).digest()
                                for text, n in zip(around.to_pylist(), counts.tolist(), strict=True) for i in range(n)])
            strings = np.zeros(counts.sum(), STRING)
            strings["high"], strings["low"] = np.frombuffer(digests, "<u8").reshape(-1, 2).T
            strings["known"] = np.repeat(order.is_valid().to_numpy(zero_copy_only=False), counts)
            strings["order"] = np.repeat(order.fill_null(0).to_numpy(), counts)
            strings["key"] = np.repeat(batch.column("key").to_numpy(), counts)
            strings["start"] = np.arange(len(strings)) - np.repeat(np.cumsum(counts) - counts - first, counts)
            sent, later = split_strings(strings)
            part = (sent["high"] % np.uint64(slices)).astype(int)
            sent = sent[np.argsort(part, kind="stable")]
            cuts = np.cumsum(np.bincount(part, minlength=slices))
            rows = [(number, piece.tobytes(), None, None, None)
                    for number, piece in enumerate(np.split(sent, cuts[:-1])) if len(piece)]
            rows += [(key % slices, None, key, starts, ends) for key, starts, ends in start_ranges(later["key"], later["start"])]
            if rows:
                yield rows_batch(rows, f"slice int, strings binary, {RANGES}")
    return deal


def _match_strings(batches: Iterable) -> Iterator:
    """Per text, ranges of starts whose string occurred before, for the strings of one slice."""
    import pyarrow as pa

    table = pa.Table.from_batches(batches)
    later = split_strings(np.frombuffer(b"".join(table["strings"].drop_null().to_pylist()), STRING))[1]
    settled = table.select(["key", "starts", "ends"]).filter(table["key"].is_valid())
    yield from settled.to_batches()
    yield rows_batch(start_ranges(later["key"], later["start"]), RANGES)


def _remove(batches: Iterable) -> Iterator:
    """Task body: cut the strings that start in the given ranges out of each text."""
    import pyarrow as pa

    for batch in batches:
        rows = []
        for key, text, starts, ends in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
            begin = np.frombuffer(b"".join(starts), "<i4")
            end = np.frombuffer(b"".join(ends), "<i4") + LENGTH
            order = np.argsort(begin, kind="stable")
            begin, reached = begin[order], np.maximum.accumulate(end[order])
            fresh = np.r_[True, begin[1:] > reached[:-1]]
            begin, end = begin[fresh].tolist(), reached[np.r_[np.flatnonzero(fresh)[1:], len(reached)] - 1].tolist()
            raw, kept, at = text.encode(), hashlib.sha256(), 0
            for a, b in zip(begin, end, strict=True):
                kept.update(raw[at:a])
                at = b
            kept.update(raw[at:])
            rows.append((key, kept.hexdigest(), [{"start": a, "end": b} for a, b in zip(begin, end, strict=True)]))
        if rows:
            spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), (pa.int64(), pa.string(), spans), strict=True)],
                names=["key", "kept_sha256", "removed"])


def find_repeated_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, removed, kept_sha256`` for every row of ``docs``.

    ``removed`` has the byte ranges of the UTF-8 text covered by a 100-byte
    string that starts earlier too: in a document with a smaller id, or further
    ahead in the same one. Strings are judged on the texts as they are, and
    never cross documents. Null texts count as empty; null ids come first. A
    text that another document has from its first byte to its last is removed
    whole if it is long enough. Rows that repeat an id with the same text all
    keep what the first one keeps. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = F.sha2(text, 256)
    named = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(digest).alias("key"))
    each = stage(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"),
                             digest.alias("sha256"), F.xxhash64(digest).alias("key")), "texts")
    bits = slice_bits(each.count())
    # In order, a missing id comes before all others.
    firsts = each.groupBy("key").agg(F.min(F.struct(F.col("doc_id").isNotNull().alias("known"), "doc_id")).alias("f")
                                     ).select("key", F.col("f.doc_id").alias("first_id"))
    repeated = (named.where(F.octet_length("text") >= LENGTH).select("key", "text")
                .mapInArrow(_send_tokens(bits), "slice int, keys binary, counts binary, tokens binary")
                .groupBy("slice").applyInArrow(per_slice(_find_repeated(bits), BY_TEXT), BY_TEXT)
                .groupBy("part").applyInArrow(per_slice(join_found, "key long, found binary"), "key long, found binary")
                .select("key", F.array("found").alias("repeated")))
    texts = stage(named.join(repeated.join(firsts, "key"), "key").where(F.col("doc_id").eqNullSafe(F.col("first_id")))
                  .select("key", "first_id", "text", "repeated"), "repeating")
    around = stage(texts.mapInArrow(_surroundings(bits), AROUND), "surroundings")
    placed = around.where("slice is not null")
    common = stage(placed.groupBy("token").count().where(F.col("count") > MOST_SORTED), "common-places")
    found = around.where("slice is null").select("key", "starts", "ends")
    places = common.agg(F.sum("count")).first()[0]
    if places:
        # One row for every MOST_SORTED places at most, so small enough for every task.
        common = F.broadcast(common.select("token"))
        dealt = (placed.join(common, "token", "left_semi").select("key", "order", "first", "last", "around")
                 .mapInArrow(_deal_strings(-(-places // PLACES_A_SLICE)), f"slice int, strings binary, {RANGES}"))
        found = found.unionByName(dealt.groupBy("slice").applyInArrow(per_slice(_match_strings, RANGES), RANGES))
        placed = placed.join(common, "token", "left_anti")
    found = (found.unionByName(placed.groupBy("slice").applyInArrow(per_slice(_sort_buckets, RANGES), RANGES))
             .groupBy("key").agg(F.collect_list("starts").alias("starts"), F.collect_list("ends").alias("ends")))
    removed = (texts.select("key", "text").join(found, "key").select("key", "text", "starts", "ends")
               .mapInArrow(_remove, "key long, kept_sha256 string, removed array<struct<start:int,end:int>>")
               .dropDuplicates(["key"]))
    spans = "array<struct<start:int,end:int>>"
    whole = F.array(F.struct(F.lit(0).alias("start"), F.col("n_bytes").cast("int").alias("end"))).cast(spans)
    copy = ~F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("n_bytes") >= LENGTH)
    return (each.join(firsts, "key").join(removed, "key", "left")
            .select("doc_id", "n_bytes",
                    F.when(copy, whole).otherwise(F.coalesce("removed", F.array().cast(spans))).alias("removed"),
                    F.when(copy, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "sha256")).alias("kept_sha256")))
