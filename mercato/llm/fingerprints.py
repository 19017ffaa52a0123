"""Short fingerprints that tell how alike two texts are.

One-permutation MinHash: every shingle is hashed once, the hash picks a bin
and the smallest value per bin is kept. Empty bins borrow from bins chosen by
a second hash that only depends on the bin (optimal densification), so equal
sets still agree everywhere. Four low-order bits per bin are stored, one
hexadecimal digit each; two unlike bins agree by chance once in sixteen
times, and the likeness is corrected for that.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from mercato.llm.shingles import mix, shingle_set

LG_BINS = 9
CHANCE = 1 / 16
REMEMBERED = 50_000
DIGITS = np.frombuffer(b"0123456789abcdef", dtype=np.uint8)


@lru_cache(maxsize=None)
def lender(attempt: int) -> np.ndarray:
    """For each bin, the bin it borrows from at this attempt."""
    bins = np.arange(1 << LG_BINS, dtype=np.uint64)
    return (mix(bins + np.uint64(attempt << 32)) >> np.uint64(64 - LG_BINS)).astype(np.int64)


def fingerprint(text: str | None) -> str:
    """512 hexadecimal digits; empty for a text without words."""
    hashes = shingle_set(text)
    if not len(hashes):
        return ""
    bins = (hashes >> np.uint64(64 - LG_BINS)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, bins[1:] != bins[:-1]])  # sorted: the smallest of each bin
    values, filled = np.zeros(1 << LG_BINS, dtype=np.uint64), np.zeros(1 << LG_BINS, dtype=bool)
    values[bins[first]], filled[bins[first]] = mix(hashes[first]), True
    empty, attempt = np.flatnonzero(~filled), 1
    while len(empty):
        source = lender(attempt)[empty]
        found = filled[source]
        values[empty[found]] = values[source[found]]
        empty, attempt = empty[~found], attempt + 1
    # A borrowed value must not repeat its lender's digit, or few shingles would mean few digits.
    values = mix(values + np.arange(1 << LG_BINS, dtype=np.uint64))
    return DIGITS[(values & np.uint64(15)).astype(np.int64)].tobytes().decode()


_known: dict[int, str] = {}


def fingerprint_once(text: str) -> str:
    """``fingerprint``, remembering recent texts by a 128-bit hash, since texts often come in copies."""
    key = xxhash.xxh3_128_intdigest(text.encode("utf-8", "surrogatepass"))
    if key not in _known:
        if len(_known) >= REMEMBERED:
            _known.clear()
        _known[key] = fingerprint(text)
    return _known[key]


def likeness(a: str | None, b: str | None) -> float:
    """Estimated Jaccard similarity of the shingle sets behind two fingerprints.

    Two texts without words are alike; a text with words is unlike one without.
    """
    if not a or not b:
        return float(not a and not b)
    same = np.mean(np.frombuffer(a.encode(), np.uint8) == np.frombuffer(b.encode(), np.uint8))
    return float(max(0.0, (same - CHANCE) / (1 - CHANCE)))


def fingerprint_of(text: Column) -> Column:
    """The fingerprint of a text column; NULL counts as empty."""
    @F.pandas_udf("string")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_once(t or "") for t in texts], dtype=object)
    return prints(text)


def likeness_of(a: Column, b: Column) -> Column:
    """The likeness (0 to 1) of two fingerprint columns."""
    @F.pandas_udf("double")
    def alike(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([likeness(p, q) for p, q in zip(x, y)], dtype=float)
    return alike(a, b)
