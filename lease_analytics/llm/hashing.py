"""Vectorised hashing of the words of a text, shared by the jobs that compare word sequences."""

from __future__ import annotations

import numpy as np

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


#: A value for each byte; A-Z share theirs with a-z.
_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, kept for the next text."""
    if len(_powers[0]) < n:
        size = max(1 << 16, 1 << (n - 1).bit_length())
        for k, base in enumerate((_MULTIPLIER, _INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0], _powers[1]


def placed_words(text: bytes, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of a UTF-8 text, A-Z read as a-z, and the byte where it starts.

    ``separators`` tells for each byte value whether it ends a word.  One
    running sum over the bytes gives every word's polynomial hash as a
    difference of two sums, so no word is touched one by one.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~separators[data]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), starts
    powers, inverses = _powers_up_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64)), starts


def word_hashes(text: bytes) -> np.ndarray:
    """The hashes of the white-space separated words of a text."""
    return placed_words(text, _IS_SPACE)[0]


def shingle_hashes(text: bytes, size: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``size`` words; of a shorter text, of all its words."""
    words = word_hashes(text)
    if not len(words):
        return words
    n = max(1, len(words) - size + 1)
    total = np.full(n, min(size, len(words)), dtype=np.uint64)
    for k in range(min(size, len(words))):
        total = mixed(total * _MULTIPLIER + words[k : k + n])
    return np.unique(total)
