"""Words of many texts at once: where they are and 64-bit hashes of them, in numpy.

The hash of any part of a text comes from running sums over the bytes, so a
block of texts costs a few passes over its bytes whatever the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
BLOCK_BYTES, BLOCK_ROWS = 1 << 19, 1 << 16
_POWERS: dict[int, np.ndarray] = {}
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LETTERS = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)])


def _powers(base: int, n: int) -> np.ndarray:
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, BLOCK_BYTES), base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        _POWERS[base] = have
    return have[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole number."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def text_blocks(column, most_bytes: int = BLOCK_BYTES, most_rows: int = BLOCK_ROWS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first_row, bytes, offsets)`` of consecutive texts of an Arrow column; null is empty.

    A block has at most ``most_rows`` texts and ``most_bytes``, or one text that is longer.
    """
    import pyarrow as pa

    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most_bytes, "right")) - 1)
        end = min(end, row + most_rows)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


class TextHashes:
    """Hashes of parts of a block of texts, by default with A-Z as a-z."""

    def __init__(self, data: np.ndarray, fold: bool = True):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((_CODES[LOWER] if fold else _CODES)[data] * _powers(BASE, len(data)), out=self.sums[1:])
        self.shift = _powers(INVERSE, len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.shift[starts])


def find_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, ...]:
    """``starts, ends, rows`` of the runs of bytes in ``inside``; runs end with their text."""
    member = inside[data]
    begins, stops = member.copy(), member.copy()
    begins[1:] &= ~member[:-1]
    stops[:-1] &= ~member[1:]
    filled = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[filled] = member[filled]
    last = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    stops[last] = member[last]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(offsets, starts, "right") - 1
