"""A read-only map from 64-bit keys to their positions, for vectorised look-ups."""

from __future__ import annotations

import numpy as np

from placetrends.llm.words import mix


class Lookup:
    """Finds keys with open addressing; two to four slots per distinct key."""

    def __init__(self, keys: np.ndarray):
        size = 1 << max(4, int(2 * len(keys)).bit_length())
        self.mask = np.uint64(size - 1)
        self.keys = np.zeros(size, np.uint64)
        self.index = np.full(size, -1, np.int32)
        left = np.arange(len(keys), dtype=np.int32)
        slot = mix(keys) & self.mask
        while len(left):
            free = self.index[slot] < 0
            self.index[slot[free]] = left[free]
            placed = self.index[slot] == left
            left, slot = left[~placed], (slot[~placed] + np.uint64(1)) & self.mask
        used = self.index >= 0
        self.keys[used] = keys[self.index[used]]

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The position of each key, or -1."""
        slot = mix(wanted) & self.mask
        out = self.index[slot]
        open_ = np.flatnonzero((out >= 0) & (self.keys[slot] != wanted))
        while len(open_):
            slot_open = (slot[open_] + np.uint64(1)) & self.mask
            slot[open_] = slot_open
            out[open_] = self.index[slot_open]
            open_ = open_[(out[open_] >= 0) & (self.keys[slot_open] != wanted[open_])]
        return out
