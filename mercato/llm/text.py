"""Text helpers shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Everything but digits, a-z and characters beyond ASCII separates words.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Characters beyond ASCII that the general lower() may change.
OTHER_UPPER = r"[\p{Lu}\p{Lt}\p{Nl}\p{So}&&[^A-Z]]"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. ``lower`` is used where it does just that."""
    return (F.when(text.rlike(OTHER_UPPER), F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
            .otherwise(F.lower(text)))


def split_words(text: Column) -> Column:
    """The words of a text as an array; its first and last entry may be empty."""
    return F.split(ascii_lower(F.coalesce(text, F.lit(""))), NOT_WORD)


def row_key(*columns: str) -> Column:
    """A 64-bit key of a row's values: equal rows share it, NULLs are values."""
    return F.xxhash64(*[F.col(c) for c in columns])
