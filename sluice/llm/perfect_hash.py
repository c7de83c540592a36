"""Minimal perfect hash over distinct keys of one or more 64-bit words, built and searched in numpy."""

from __future__ import annotations

import numpy as np

from sluice.llm.textarrays import mix


class PerfectHash:
    """Gives each of ``n`` distinct keys its own slot from 0 to ``n - 1``.

    Keys are thrown into a table of cells; a key alone in its cell takes the next slot, the others go on to a
    further, smaller table. Every table hashes another word of the key, so keys that share one word part later.
    A key that was not built in may be given any slot: compare what the slot holds with the key.
    """

    def __init__(self, keys: np.ndarray, spread: float = 2.0):
        keys = keys if keys.ndim == 2 else keys[:, None]
        self.slots = np.empty(len(keys), np.int64)  # slot of each key, in the order given
        self.tables: list[np.ndarray] = []
        left, taken = np.arange(len(keys)), 0
        while len(left):
            cells = int(len(left) * spread) + 1
            at = self._cells(keys[left], len(self.tables), cells)
            alone = np.bincount(at, minlength=cells)[at] == 1
            table = np.full(cells, -1, np.int32)
            table[at[alone]] = self.slots[left[alone]] = np.arange(taken, taken + alone.sum())
            self.tables.append(table)
            taken, left = taken + int(alone.sum()), left[~alone]

    @staticmethod
    def _cells(keys: np.ndarray, level: int, cells: int) -> np.ndarray:
        seed = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
        return (mix(keys[:, level % keys.shape[1]] ^ seed) % np.uint64(cells)).astype(np.int64)

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key, or -1 where no table has one."""
        keys = keys if keys.ndim == 2 else keys[:, None]
        found, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, table in enumerate(self.tables):
            if not len(left):
                break
            slot = table[self._cells(keys[left], level, len(table))]
            found[left] = slot
            left = left[slot < 0]
        return found
