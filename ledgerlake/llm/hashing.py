"""Hashes of the words of many texts at once, as numpy arrays.

All functions read the bytes of an Arrow string column directly. A hash of the
bytes from ``a`` to ``b`` is a difference of two running sums, so hashing whole
words, word beginnings and word groups costs a few array operations per byte.
Values are the same in every process.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = 2**64 - 1


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mixed(np.arange(1, 257, dtype="uint64") * np.uint64(_BASE))
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, *range(9, 14)]] = True


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    base, inverse = np.full(size, _BASE, "uint64"), np.full(size, pow(_BASE, -1, 2**64), "uint64")
    base[0] = inverse[0] = 1
    return np.cumprod(base, dtype="uint64"), np.cumprod(inverse, dtype="uint64")


class HashedWords:
    """The words of a text column: ``hashes`` of all words in order, ``first`` word of each text (and the total).

    Words are runs of bytes other than ASCII white space; A-Z count as a-z if ``lower``.
    """

    def __init__(self, texts: pa.Array, lower: bool):
        offsets = np.frombuffer(texts.buffers()[1], "int32")[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", "uint8")[offsets[0] : offsets[-1]]
        self.text_starts = (offsets - offsets[0]).astype("int64")
        self.data = data
        dark = ~_IS_SPACE[data]
        before = np.empty(len(data) + 1, bool)
        before[0], before[1:] = False, dark
        before[self.text_starts] = False  # a text's first byte starts a word
        self.starts = np.flatnonzero(dark & ~before[:-1])
        after = np.ones(len(data) + 1, bool)
        after[:-1] = ~dark
        after[self.text_starts] = True
        self.ends = np.flatnonzero(dark & after[1:]) + 1
        size = 1 << max(20, int(len(data)).bit_length())
        powers, self._inverse = _powers(size)
        self._sums = np.zeros(len(data) + 1, "uint64")
        np.cumsum((_LOWER_VALUES if lower else _BYTE_VALUES)[data] * powers[: len(data)], out=self._sums[1:])
        self.first = np.searchsorted(self.starts, self.text_starts)

    def hashed(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    @property
    def hashes(self) -> np.ndarray:
        return self.hashed(self.starts, self.ends)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def shingles(words: HashedWords, size: int = 5) -> list[np.ndarray]:
    """Per text the sorted hashes of its distinct ``size``-word shingles; a shorter text is one shingle."""
    hashes, count = words.hashes, len(words.starts)
    joint = np.zeros(count, "uint64")
    last = np.repeat(words.first[1:], np.diff(words.first))
    at = np.arange(count)
    factor = 1
    for k in range(size):
        factor = factor * _BASE & _MASK
        inside = at + k < last
        joint[inside] += hashes[at[inside] + k] * np.uint64(factor)
    joint = mixed(joint)
    found = []
    for start, end in zip(words.first, words.first[1:], strict=False):
        found.append(np.unique(joint[start : max(end - size + 1, min(start + 1, end))]))
    return found
