"""Hashes of word shingles, computed on whole arrays of a text's bytes."""

from __future__ import annotations

import string

import numpy as np

WORDS = 5
LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
# An odd base has an inverse modulo 2^64, so a word's hash doesn't depend on its place.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0..n-1 modulo 2^64; kept for the next call."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 15), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 (the finalizer of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash per word; words end at ASCII white space, A-Z count as a-z."""
    data = np.frombuffer(b" " + (text or "").encode("utf-8", "surrogatepass").translate(LOWER) + b" ", dtype=np.uint8)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    sums = np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)))
    return mix((sums[ends - 1] - sums[starts - 1]) * powers(INVERSE, len(data))[starts])


def shingle_set(text: str | None, words: int = WORDS) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``words`` words.

    A text of fewer words is one shingle as a whole; one without words has none.
    """
    h = word_hashes(text)
    if not len(h):
        return h
    size = min(words, len(h))
    out = np.full(len(h) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        out = out * np.uint64(BASE) + h[i:len(h) - size + 1 + i]
    return np.unique(mix(out))
