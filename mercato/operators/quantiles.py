"""Exact and approximate quantiles with linear interpolation.

Exact quantiles interpolate between the sorted values at position
p * (n - 1), counted from 0. Each of these values is found by repeated
histograms: the range that must hold it is cut into bins, the bin with its
rank becomes the next range, until a single value is left. One pass serves
all columns and ranks, and nothing is ever sorted.
"""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.session import work_dir

BINS = 4096
APPROX_ACCURACY = 10_000


@dataclass(frozen=True)
class Range:
    """Values of a column between two bounds, and how many lie below."""

    column: int
    low: float
    high: float
    below: int


def _number(column: str) -> Column:
    """The column as a double, NaN as NULL."""
    value = F.col(column).cast("double")
    return F.when(~F.isnan(value), value)


def _bin_of(value: Column, r: Range) -> Column:
    """A bin from 0 to BINS, never falling with the value; infinite values lie beyond both ends."""
    low, high = max(r.low, -sys.float_info.max), min(r.high, sys.float_info.max)
    scale = 1.0 if math.isfinite(high - low) else 0.25
    width = (high * scale - low * scale) / BINS or 5e-324  # the smallest double, where nothing fits between
    steps = (value * scale - F.lit(low * scale)) / F.lit(width)
    return F.floor(F.least(F.greatest(steps, F.lit(-1.0)), F.lit(BINS + 1.0)))


def exact_quantiles_by_column(df: DataFrame, columns: Sequence[str],
                              probs: Sequence[float]) -> dict[str, tuple[list[float | None], int]]:
    """Exact linear-interpolation quantiles and the number of values, per column.

    NULL and NaN are ignored; a column without values has None as quantiles.
    """
    # Written once, so that each pass reads these columns alone instead of computing them again.
    path = work_dir(df.sparkSession, "numbers")
    df.select(*[_number(c).alias(f"v{i}") for i, c in enumerate(columns)]).write.parquet(path)
    values = df.sparkSession.read.schema(", ".join(f"v{i} double" for i in range(len(columns)))).parquet(path)
    ends = values.agg(*[f(f"v{i}").alias(f"{name}{i}") for i in range(len(columns))
                        for name, f in (("n", F.count), ("low", F.min), ("high", F.max))]).first()
    n = [int(ends[f"n{i}"]) for i in range(len(columns))]
    # For every rank that is asked for, the range that holds its value.
    asked = {(i, rank): Range(i, ends[f"low{i}"], ends[f"high{i}"], 0) for i in range(len(columns)) if n[i]
             for p in probs for rank in (math.floor(p * (n[i] - 1)), math.ceil(p * (n[i] - 1)))}
    while open_ranges := sorted({r for r in asked.values() if r.low < r.high}, key=lambda r: (r.column, r.low)):
        inside = [F.when(F.col(f"v{r.column}").between(r.low, r.high), F.struct(
            F.lit(at).alias("at"), _bin_of(F.col(f"v{r.column}"), r).alias("bin"), F.col(f"v{r.column}").alias("v")))
            for at, r in enumerate(open_ranges)]
        # A row per range and bin comes back.
        found = (values.select(F.explode(F.filter(F.array(*inside), lambda x: x.isNotNull())).alias("x"))
                 .groupBy("x.at", "x.bin").agg(F.count(F.lit(1)).alias("n"), F.min("x.v").alias("low"),
                                               F.max("x.v").alias("high")).collect())
        bins = defaultdict(list)
        for row in sorted(found, key=lambda row: (row["at"], row["low"])):
            r = open_ranges[row["at"]]
            below = bins[r][-1][1] if bins[r] else r.below
            bins[r].append((Range(r.column, row["low"], row["high"], below), below + row["n"]))
        for (column, rank), r in asked.items():
            if r in bins:
                part, end = next(b for b in bins[r] if rank < b[1])
                # The first and the last value of a bin are known already.
                one = part.low if rank == part.below else part.high if rank == end - 1 else None
                asked[column, rank] = part if one is None else Range(column, one, one, rank)
    out = {}
    for i, c in enumerate(columns):
        quantiles: list[float | None] = []
        for p in probs:
            at = p * (n[i] - 1)
            low, high = ((asked[i, rank].low for rank in (math.floor(at), math.ceil(at))) if n[i] else (None, None))
            quantiles.append(low if low == high else low + (at - math.floor(at)) * (high - low))
        out[c] = quantiles, n[i]
    return out


def exact_quantiles(df: DataFrame, column: str, probs: Sequence[float]) -> tuple[list[float | None], int]:
    """``exact_quantiles_by_column`` for one column."""
    return exact_quantiles_by_column(df, [column], probs)[column]


def approx_quantiles(df: DataFrame, column: str, probs: Sequence[float],
                     accuracy: int = APPROX_ACCURACY) -> tuple[list[float | None], int]:
    """Quantiles whose rank is within n / ``accuracy`` of the exact position."""
    row = df.select(_number(column).alias("v")).agg(
        F.count("v").alias("n"), F.percentile_approx("v", list(probs), accuracy).alias("q")).first()
    if row["n"] == 0:
        return [None] * len(probs), 0
    return [float(x) for x in row["q"]], int(row["n"])
