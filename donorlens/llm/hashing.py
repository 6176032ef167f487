"""Hashes of substrings and word sequences, computed for a whole text at once.

A text's running polynomial hash (modulo 2**64) gives the hash of any of its
substrings in constant time, so windows and shingles of every length cost a
few array operations per byte.  Equal bytes have equal hashes wherever they
stand.
"""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 1 << 16)
        tables = []
        for base in (_BASE, _BASE_INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        _powers = tuple(tables)
    return _powers


class RunningHash:
    """Hashes of substrings of ``data``."""

    def __init__(self, data: bytes):
        codes = np.frombuffer(data, np.uint8)
        power, self._inverse = _powers_up_to(len(codes) + 1)
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[codes] * power[: len(codes)], out=self._sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of ``data[start:end]`` for each pair."""
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def windows(self, length: int, first: int = 0, last: int | None = None) -> np.ndarray:
        """Hash of the ``length`` bytes from each start in ``[first, last)``."""
        if last is None:
            last = len(self._sums) - length
        if last <= first:
            return np.empty(0, np.uint64)
        sums = self._sums
        return mix((sums[first + length : last + length] - sums[first:last]) * self._inverse[first:last])


def word_shingles(text: bytes | None, words: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``words`` words.

    Words are separated by ASCII white space and A-Z count as a-z.  A text
    with fewer words gives one hash of all of them; one without words, none.
    """
    pieces = (text or b"").lower().split()
    if not pieces:
        return np.empty(0, np.uint64)
    joined = b" ".join(pieces)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = np.concatenate(([0], gaps + 1))
    ends = np.concatenate((gaps, [len(joined)]))
    n = min(words, len(pieces))
    return np.unique(RunningHash(joined).spans(starts[: len(starts) - n + 1], ends[n - 1 :]))
