"""Vectorized 64-bit hashing of byte strings, words and word shingles."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20250101).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def _word_bytes() -> np.ndarray:
    """Lower-cased byte for every byte that can stand in a word, 0 for the others.

    Words are runs of ASCII letters and digits and of all non-ASCII characters.
    """
    table = np.zeros(256, np.uint8)
    for b in range(256):
        if b >= 128 or chr(b).isalnum():
            table[b] = b + 32 if 65 <= b <= 90 else b
    return table


_WORD_BYTES = _word_bytes()


@lru_cache(maxsize=4)
def _powers(base: int, log_size: int) -> np.ndarray:
    powers = np.full(1 << log_size, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the finalizer of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class SubstringHasher:
    """Hashes of any substrings of one byte array, from prefix sums of a polynomial."""

    def __init__(self, data: np.ndarray):
        log_size = max(20, int(len(data)).bit_length())
        self._inverse = _powers(_BASE_INVERSE, log_size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _powers(_BASE, log_size)[: len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


def fold_words(data: np.ndarray) -> np.ndarray:
    """The bytes in lower case (ASCII, and À to Þ), with 0 for those between words."""
    folded = _WORD_BYTES[data]
    after_c3 = np.flatnonzero(data[:-1] == 0xC3) + 1
    upper = after_c3[(folded[after_c3] <= 0x9E) & (folded[after_c3] != 0x97)]
    folded[upper] += 32
    return folded


def word_spans(folded: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of bytes other than 0 starts and ends; runs end with their text."""
    inside = np.concatenate([[False], folded != 0, [False]])
    border = np.zeros(len(folded) + 1, bool)
    border[bounds] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | border[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | border[1:])) + 1
    return starts, ends


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of the texts, and the offset of each text's first word (plus the end)."""
    folded = fold_words(data)
    starts, ends = word_spans(folded, bounds)
    return SubstringHasher(folded)(starts, ends), np.searchsorted(starts, bounds)


def shingles(data: np.ndarray, bounds: np.ndarray, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``width`` words in the texts, and each text's first offset (plus the end).

    A text of one to ``width - 1`` words has one shingle, of all its words; a
    text without words has none.
    """
    hashes, first = words(data, bounds)
    n_words = np.diff(first)
    n_shingles = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    offsets = np.concatenate([[0], np.cumsum(n_shingles)])
    at = np.arange(offsets[-1]) + np.repeat(first[:-1] - offsets[:-1], n_shingles)
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    short = np.repeat(n_words < width, n_shingles)
    last = np.repeat(first[1:], n_shingles)
    total = np.zeros(len(at), np.uint64)
    for k in range(width):
        word = padded[at + k]
        if short.any():
            word[short & (at + k >= last)] = 0
        total = total * np.uint64(_BASE) + word
    return mix(total), offsets
