"""Vectorised hashing of words and word shingles over UTF-8 bytes.

A word's 64-bit hash is a polynomial over its bytes, taken from one running sum
over the whole text, so that no Python object is made for a word. Bytes above
0x7F always belong to words, hence multi-byte characters are never cut.
"""

from __future__ import annotations

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)

#: True for the bytes that separate words: white space, or all ASCII but digits and letters.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse, at least ``n`` of each."""
    if len(_powers[0]) < n:
        for k, factor in enumerate((BASE, INVERSE)):
            steps = np.full(2 * n, factor, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return h ^ (h >> np.uint64(29))


def word_hashes(text: bytes | None, separators: np.ndarray = WHITE_SPACE) -> np.ndarray:
    """One hash per word of a text, in order; A-Z count as a-z. Null is empty."""
    data = np.frombuffer((text or b"").lower(), np.uint8)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    powers, inverses = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, in order. A text of fewer words has
    one shingle, its whole sequence; one without words has none."""
    size = min(size, len(words))
    if not size:
        return words
    out = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        out = out * BASE + words[k : len(words) - size + 1 + k]
    return mix(out + np.uint64(size))
