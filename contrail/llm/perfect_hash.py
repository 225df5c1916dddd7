"""Minimal perfect hashing of 64-bit keys in numpy.

``n`` distinct keys get the numbers 0 to ``n - 1`` by about four bits a key.
Each level is a row of bits; a key that has a place there to itself is settled,
the others go on to the next level. A key's number is the count of set bits
before its own. Unknown keys get any number or none, so callers keep a
fingerprint of each key under its number and compare.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from contrail.llm.textwords import mix

# Bits per key on each level.
ROOM = 2
ABSENT = -1


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)


@dataclass
class PerfectHash:
    """Levels of a minimal perfect hash: their sizes in bits, and all bits packed."""

    sizes: np.ndarray
    packed: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Settle distinct ``keys``; equal keys would never end."""
        sizes, levels = [], []
        while len(keys):
            size = -(-ROOM * len(keys) // 64) * 64
            place = _places(keys, len(sizes), size)
            alone = np.bincount(place, minlength=size) == 1
            levels.append(np.packbits(alone))
            sizes.append(size)
            keys = keys[~alone[place]]
        return cls(np.array(sizes, np.int64), np.concatenate(levels) if levels else np.zeros(0, np.uint8))

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Number of each key, or ``ABSENT`` where no level has it."""
        bits = np.unpackbits(self.packed)
        before = np.cumsum(bits, dtype=np.int64) - bits
        found, open_ = np.full(len(keys), ABSENT), np.arange(len(keys))
        first = 0
        for level, size in enumerate(self.sizes.tolist()):
            at = first + _places(keys[open_], level, size)
            settled = bits[at] == 1
            found[open_[settled]] = before[at[settled]]
            open_, first = open_[~settled], first + size
        return found
