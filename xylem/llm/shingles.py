"""Hashes of words and five-word shingles over whole Arrow batches.

Words are runs of anything but ASCII white space, with A-Z in lower case.
Every step works on the bytes of many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Words in a shingle.
SHINGLE_WORDS = 5
#: Texts hashed together hold about so many bytes.
GROUP_BYTES = 1_000_000

_random = np.random.default_rng(20240229)
_CODE = _random.integers(1, 2**63, 256, dtype=np.uint64)
_CODE[65:91] = _CODE[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 9, 10, 11, 12, 13]] = True
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_STEPS = _random.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse, as many as the longest group needs."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def first(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 2 * GROUP_BYTES)
            cls.up, cls.down = _powers(_BASE, size), _powers(pow(_BASE, -1, 2**64), size)
        return cls.up[:n], cls.down


def _word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, and the number of words before each of ``bounds``."""
    n = len(data)
    space, edge = _SPACE[data], np.zeros(n + 1, bool)
    edge[bounds] = True
    before = np.r_[True, space] | edge
    after = np.r_[space, True] | edge
    starts = np.flatnonzero(before[:-1] & ~space)
    ends = np.flatnonzero(after[1:] & ~space) + 1
    up, down = _Powers.first(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_CODE[data] * up, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(starts, bounds)


def shingle_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """The shingle hashes of each text in order, repeated shingles included.

    A text of fewer than five words is one shingle; one without words, or
    NULL, has none.
    """
    packed = [(t.as_buffer() if t.is_valid else b"") for t in texts]
    start = 0
    while start < len(packed):
        end, size = start, 0
        while end < len(packed) and (end == start or size + len(packed[end]) <= GROUP_BYTES):
            size += len(packed[end])
            end += 1
        data = np.frombuffer(b"".join(packed[start:end]), np.uint8)
        bounds = np.cumsum([0, *map(len, packed[start:end])])
        words, at = _word_hashes(data, bounds)
        k = SHINGLE_WORDS
        rows = np.zeros(max(len(words) - k + 1, 0), np.uint64)
        for i in range(k):
            rows += words[i:i + len(rows)] * _STEPS[i]
        rows = mix(rows)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
            if b - a >= k:
                yield rows[a:b - k + 1]
            elif b > a:
                whole = (words[a:b] * _STEPS[:b - a]).sum(dtype=np.uint64, keepdims=True)
                yield mix(whole + np.uint64(b - a))
            else:
                yield rows[:0]
        start = end
