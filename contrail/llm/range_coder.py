"""A context-mixing range coder for blocks of token ids.

A block is coded on its own: its model starts empty. Its ids are laid out as
many equally long lanes, which are coded in step, so each step is a few numpy
operations over all lanes. All lanes share one model. For the next id it mixes
three predictions: the id that followed the last two ids before (order 2), the
id that followed the last one (order 1), and the counts of all ids (order 0).
The first two add weight to one id each. That weight follows from how often
guesses as certain as this one were right so far in the block.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK_IDS = 1 << 21
MAX_LANES = 4096
LEAST_STEPS = 256
PAIR_BITS = 20
SURE = 7
COUNT_STEP = 16
# The weight of a guess, as a multiple of that of all order-0 counts, ends here.
MOST_ODDS = 63
TOP, BOTTOM = np.uint64(1 << 48), np.uint64(1 << 40)
WORD, TOP_SHIFT = np.uint64(16), np.uint64(48)
HEADER, HEADER_BYTES = "<IIIIII", 24


class _Model:
    """Order-0 to order-2 predictions; coder and decoder update it alike."""

    def __init__(self, symbols: int, lanes: int):
        self.counts = np.ones(symbols, np.int64)
        self.upto = np.arange(symbols + 1, dtype=np.int64)
        self.next1, self.sure1 = np.zeros(symbols, np.int32), np.zeros(symbols, np.int8)
        self.next2, self.sure2 = np.zeros(1 << PAIR_BITS, np.int32), np.zeros(1 << PAIR_BITS, np.int8)
        contexts = 2 * (SURE + 1) ** 2
        self.right2, self.right1 = np.ones(contexts, np.int64), np.ones(contexts, np.int64)
        self.wrong = np.full(contexts, 2, np.int64)
        self.last1, self.last2 = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        self.seen: list[np.ndarray] = []
        self.steps = 0

    def guess(self) -> None:
        """Fix the guesses and their weights for the next id of each lane."""
        self.pair = ((self.last2 * 0x9E3779B1 + self.last1 * 0x85EBCA6B) >> 7) & ((1 << PAIR_BITS) - 1)
        self.guess1, self.guess2 = self.next1[self.last1], self.next2[self.pair]
        self.now1, self.now2 = self.sure1[self.last1], self.sure2[self.pair]
        same = self.guess1 == self.guess2
        self.context = (self.now2.astype(np.int64) * (SURE + 1) + self.now1) * 2 + same
        total = self.upto[-1]
        most = total * MOST_ODDS
        self.weight2 = np.minimum(total * self.right2 // self.wrong, most)[self.context]
        self.weight1 = np.minimum(total * self.right1 // self.wrong, most)[self.context]
        self.total = total + self.weight1 + self.weight2

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of each id in the mixed distribution."""
        start = self.upto[ids]
        width = self.upto[ids + 1] - start
        for guess, weight in ((self.guess1, self.weight1), (self.guess2, self.weight2)):
            start = start + weight * (guess < ids)
            width = width + weight * (guess == ids)
        return start, width

    def find(self, at: np.ndarray) -> np.ndarray:
        """The ids whose intervals hold these points."""
        swap = self.guess1 > self.guess2
        low, high = np.where(swap, self.guess2, self.guess1), np.where(swap, self.guess1, self.guess2)
        low_weight = np.where(swap, self.weight2, self.weight1)
        high_weight = self.total - self.upto[-1] - low_weight
        equal = low == high
        low_weight, high_weight = low_weight + high_weight * equal, high_weight * ~equal
        for guess, weight in ((low, low_weight), (high, high_weight)):
            start = self.upto[guess]
            end = self.upto[guess + 1] + weight
            at = np.where(at < start, at, np.where(at < end, start, at - weight))
        return np.searchsorted(self.upto, at, "right") - 1

    def learn(self, ids: np.ndarray) -> None:
        hit2 = self.guess2 == ids
        hit1 = (self.guess1 == ids) & ~hit2
        n = len(self.wrong)
        self.right2 += np.bincount(self.context[hit2], minlength=n)
        self.right1 += np.bincount(self.context[hit1], minlength=n)
        self.wrong += np.bincount(self.context[~(hit1 | hit2)], minlength=n)
        for key, following, sure, guess, now in ((self.last1, self.next1, self.sure1, self.guess1, self.now1),
                                                 (self.pair, self.next2, self.sure2, self.guess2, self.now2)):
            hit = guess == ids
            following[key] = np.where(hit | (now > 0), guess, ids)
            sure[key] = np.where(hit, np.minimum(now + 1, SURE), now >> 1)
        self.last2, self.last1 = self.last1, ids
        self.seen.append(ids)
        self.steps += 1
        if self.steps % 16 == 0 or self.steps & (self.steps - 1) == 0:
            self.counts += COUNT_STEP * np.bincount(np.concatenate(self.seen), minlength=len(self.counts))
            np.cumsum(self.counts, out=self.upto[1:])
            self.seen = []


def _settle(low: np.ndarray, width: np.ndarray, move) -> None:
    """Shift out the leading 16 bits of lanes where they are fixed, or the range is small.

    A small range that still straddles a boundary is cut at it, so no carry ever
    reaches bits already written. ``move`` writes or reads a word for the lanes.
    """
    while True:
        fixed = (low ^ (low + width)) < TOP
        lanes = np.flatnonzero(fixed | (width < BOTTOM))
        if not len(lanes):
            return
        straddles = lanes[~fixed[lanes]]
        width[straddles] = (~low[straddles] + np.uint64(1)) & (BOTTOM - np.uint64(1))
        move(lanes)
        low[lanes] <<= WORD
        width[lanes] <<= WORD


def encode_block(ids: np.ndarray) -> bytes:
    """One self-contained block; ``ids`` are below 2**24."""
    n = len(ids)
    lanes = min(MAX_LANES, max(1, n // LEAST_STEPS))
    steps = -(-n // lanes)
    grid = np.zeros(lanes * steps, np.int64)
    grid[:n] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, steps).T)
    symbols = int(grid.max(initial=0)) + 1
    model = _Model(symbols, lanes)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, (1 << 64) - 1, np.uint64)
    words, used = np.zeros((lanes, 3 * steps + 8), np.uint16), np.zeros(lanes, np.int64)

    def write(at: np.ndarray) -> None:
        words[at, used[at]] = (low[at] >> TOP_SHIFT).astype(np.uint16)
        used[at] += 1

    for row in grid:
        model.guess()
        start, size = model.interval(row)
        unit = width // model.total.astype(np.uint64)
        low += unit * start.astype(np.uint64)
        width = unit * size.astype(np.uint64)
        _settle(low, width, write)
        model.learn(row)
    everywhere = np.arange(lanes)
    for _ in range(4):
        write(everywhere)
        low <<= WORD
    body = used.astype("<u4").tobytes() + words[np.arange(words.shape[1]) < used[:, None]].astype("<u2").tobytes()
    return struct.pack(HEADER, n, lanes, symbols, len(body), zlib.crc32(body), zlib.crc32(ids.astype("<u4").tobytes())) + body


def decode_block(header: bytes, body: bytes) -> np.ndarray:
    """The ids of a block as little-endian unsigned 32-bit numbers; ValueError if damaged."""
    n, lanes, symbols, length, body_crc, ids_crc = struct.unpack(HEADER, header)
    if len(body) != length or zlib.crc32(body) != body_crc:
        raise ValueError("damaged block of token ids")
    steps = -(-n // lanes)
    used = np.frombuffer(body, "<u4", lanes).astype(np.int64)
    words = np.concatenate([np.frombuffer(body, "<u2", offset=4 * lanes), np.zeros(4, np.uint16)]).astype(np.uint64)
    at = np.cumsum(used) - used
    model = _Model(symbols, lanes)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, (1 << 64) - 1, np.uint64)
    code = np.zeros(lanes, np.uint64)

    def read(to: np.ndarray) -> None:
        code[to] = (code[to] << WORD) | words[at[to]]
        at[to] += 1

    everywhere = np.arange(lanes)
    for _ in range(4):
        read(everywhere)
    grid = np.zeros((steps, lanes), np.int64)
    for row in grid:
        model.guess()
        unit = width // model.total.astype(np.uint64)
        point = np.minimum(((code - low) // unit).astype(np.int64), model.total - 1)
        row[:] = model.find(point)
        start, size = model.interval(row)
        low += unit * start.astype(np.uint64)
        width = unit * size.astype(np.uint64)
        _settle(low, width, read)
        model.learn(row.copy())
    ids = np.ascontiguousarray(grid.T).reshape(-1)[:n].astype("<u4")
    if zlib.crc32(ids.tobytes()) != ids_crc:
        raise ValueError("a block of token ids does not decode to what was written")
    return ids
