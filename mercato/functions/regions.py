"""State to macro-region lookup as a literal map (no join, no UDF)."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from mercato.contracts import REGION_BY_STATE


def _region_map() -> Column:
    return F.create_map(*chain.from_iterable((F.lit(s), F.lit(r)) for s, r in REGION_BY_STATE.items()))


def state_region(state: str | Column, default: str | None = None) -> Column:
    """Exact, case-sensitive region of a two-letter state.

    An unlisted, lower-case or NULL state gives ``default`` (NULL when None).
    """
    c = F.col(state) if isinstance(state, str) else state
    region = F.try_element_at(_region_map(), c)
    return region if default is None else F.coalesce(region, F.lit(default))
