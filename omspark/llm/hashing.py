"""Vectorised hashes of the words in UTF-8 text and of runs of words.

A word hash is a polynomial over the word's bytes, so all words of a text come
from one prefix sum. A run of words hashes to a polynomial over its word
hashes. Two texts with equal runs always get equal hashes, on any machine.
"""

from __future__ import annotations

import numpy as np

#: Bytes hashed at once; longer texts are taken in parts that end between words.
PART_BYTES = 1 << 20

_ODD = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

#: The six ASCII white-space bytes, as a table over all byte values.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that every output bit depends on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHasher:
    """Hashes words given as byte ranges; hashers with different seeds are independent."""

    def __init__(self, seed: int):
        self._table = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD) + np.uint64(seed))
        self._base = (int(self._table[0]) << 3 | 5) & _MASK
        self._powers(PART_BYTES)

    def _powers(self, size: int) -> None:
        inverse = pow(self._base, -1, 1 << 64)
        self._up = np.cumprod(np.full(size, self._base, np.uint64))
        self._down = np.cumprod(np.full(size + 1, inverse, np.uint64))

    def words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash per word ``data[start:end]``; starts ascend and words do not overlap."""
        out = np.empty(len(starts), np.uint64)
        first = 0
        while first < len(starts):
            begin = int(starts[first])
            last = max(first + 1, int(np.searchsorted(ends, begin + PART_BYTES, "right")))
            part = data[begin : int(ends[last - 1])]
            if len(part) > len(self._up):
                self._powers(len(part))
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(self._table[part] * self._up[: len(part)], out=sums[1:])
            s, e = starts[first:last] - begin, ends[first:last] - begin
            out[first:last] = (sums[e] - sums[s]) * self._down[s]
            first = last
        return mix(out)


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words between ASCII white space."""
    inside = np.concatenate(([False], ~IS_SPACE[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One hash for every run of ``length`` consecutive word hashes."""
    count = max(0, len(words) - length + 1)
    total = np.zeros(count, np.uint64)
    for k in range(length):
        total = total * np.uint64(_ODD) + words[k : k + count]
    return mix(total)
