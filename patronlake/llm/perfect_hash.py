"""Minimal perfect hashing of integer keys, whole arrays at a time.

Every level hashes the keys that are left into a bit array twice their number
and settles those that are alone in their cell; the others go on to the next
level. A key's slot is the number of settled cells before its own, so the
slots are exactly 0..n-1, and a lookup touches a few cells whatever n is.
"""

from __future__ import annotations

import numpy as np

_CELLS_PER_KEY = 2


def mix64(keys: np.ndarray, seed: int) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit integers."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


class PerfectHash:
    """``levels`` holds one boolean cell array per level."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self._ranks, before = [], 0
        for cells in levels:
            self._ranks.append(before + np.cumsum(cells) - cells)
            before += int(cells.sum())

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys`` must be distinct."""
        left, levels = keys, []
        while len(left):
            size = _CELLS_PER_KEY * len(left)
            at = (mix64(left, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            left = left[~alone[at]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1, or any slot, for keys that were not built in."""
        out = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        for level, (cells, ranks) in enumerate(zip(self.levels, self._ranks)):
            if not len(left):
                break
            at = (mix64(keys[left], level) % np.uint64(len(cells))).astype(np.int64)
            hit = cells[at]
            out[left[hit]] = ranks[at[hit]]
            left = left[~hit]
        return out
