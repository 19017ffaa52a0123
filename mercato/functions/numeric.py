"""Casts that lose nothing unseen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def cast_or_fail(col: Column, kind: str | T.DataType, label: str, through: str | None = None) -> Column:
    """``col`` as ``kind``; the job fails, naming ``label``, at a value that does not fit.

    NULL and NaN become NULL. ``through`` is a type to cast to on the way.
    """
    cast = (col.try_cast(through) if through else col).try_cast(kind)
    message = F.concat(F.lit(f"{label}: value does not fit its type: "), col.cast("string"))
    lost = cast.isNull() & col.isNotNull() & (col.cast("string") != "NaN")
    return F.when(lost, F.raise_error(message).cast(kind)).otherwise(cast)
