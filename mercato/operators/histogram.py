"""Equal-width histograms as tables of counts (or densities)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _long_form(df: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """(measure, x) over non-NULL values of every measure, in one scan."""
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), c.cast("double").alias("x"))
                      for m, c in measures.items()])
    return df.select(F.inline(pairs)).where(F.col("x").isNotNull() & ~F.isnan("x"))


def _edges(lo: float, hi: float, bins: int) -> tuple[float, float, float]:
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    return lo, hi, (hi - lo) / bins


def _bin_of(x: Column, lo: float, hi: float, width: float, bins: int) -> Column:
    """Bin b with e_(b-1) <= x < e_b, the last bin holding the maximum.

    Edges are e_k = lo + k * width in double (e_bins = hi). The arithmetic
    guess is corrected by one step against those exact edges.
    """
    def edge(k: Column) -> Column:
        return F.when(k >= bins, F.lit(hi)).otherwise(F.lit(lo) + k.cast("double") * F.lit(width))

    guess = F.least(F.greatest(F.floor((x - F.lit(lo)) / F.lit(width)) + 1, F.lit(1)), F.lit(bins))
    return (F.when(x < edge(guess - 1), guess - 1)
             .when((guess < bins) & (x >= edge(guess)), guess + 1)
             .otherwise(guess)).cast("int")


def equal_width_histogram(df: DataFrame, measures: dict[str, Column], bins: int = 60,
                          density: bool = False) -> DataFrame:
    """Histogram of each measure over its own [min, max] range.

    One row per (measure, bin) for bins 1..``bins``, empty bins included, with
    ``bin_start``, ``bin_end`` and ``rows``; ``density`` adds
    rows / (n * width), which integrates to 1. A constant measure spans
    [v - 0.5, v + 0.5]; a measure without values has no rows.

    Two jobs: a one-row-per-measure min/max/count, then one aggregation of
    (measure, bin) counts; only the few range numbers reach the Spark driver.
    """
    spark = df.sparkSession
    values = _long_form(df, measures)
    stats = {r["measure"]: r for r in values.groupBy("measure").agg(
        F.min("x").alias("lo"), F.max("x").alias("hi"), F.count("x").alias("n")).collect()}
    spine_rows, bin_expr = [], None
    for m in measures:
        if m not in stats:
            continue
        lo, hi, width = _edges(float(stats[m]["lo"]), float(stats[m]["hi"]), bins)
        for b in range(1, bins + 1):
            start = lo + (b - 1) * width
            end = hi if b == bins else lo + b * width
            spine_rows.append((m, b, start, end, int(stats[m]["n"])))
        this = _bin_of(F.col("x"), lo, hi, width, bins)
        bin_expr = (F.when(F.col("measure") == m, this) if bin_expr is None
                    else bin_expr.when(F.col("measure") == m, this))
    schema = T.StructType([
        T.StructField("measure", T.StringType()), T.StructField("bin", T.IntegerType()),
        T.StructField("bin_start", T.DoubleType()), T.StructField("bin_end", T.DoubleType()),
        T.StructField("__n", T.LongType()),
    ])
    spine = spark.createDataFrame(spine_rows, schema)
    if not spine_rows:
        counts = spine.select("measure", "bin", F.lit(0).cast("long").alias("rows"))
    else:
        counts = values.select("measure", bin_expr.alias("bin")).groupBy("measure", "bin").agg(
            F.count(F.lit(1)).alias("rows"))
    out = (spine.join(counts, ["measure", "bin"], "left")
           .withColumn("rows", F.coalesce("rows", F.lit(0)).cast("long")))
    cols = ["measure", "bin", "bin_start", "bin_end", "rows"]
    if density:
        out = out.withColumn(
            "density", F.col("rows") / (F.col("__n") * (F.col("bin_end") - F.col("bin_start"))))
        cols.append("density")
    return out.select(*cols)
