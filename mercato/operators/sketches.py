"""Column profiles that add up over loads.

Each load stores one row per column: exact counts, a HyperLogLog sketch of the
distinct values and, for numbers, a KLL sketch of their quantiles. Merging rows
profiles any set of loads without reading their data again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# 2^14 registers: a standard error of about 0.8% of the distinct count.
LG_REGISTERS = 14
# Size of the quantile sketches: ranks are off by less than 0.7% with 99% confidence.
QUANTILE_SIZE = 400


def column_sketches(df: DataFrame, table: str, load: str) -> DataFrame:
    """One row per column of ``df``: table_name, column_name, load, rows,
    null_count, ``distinct`` and ``quantiles`` (sketches; NULL without values).

    NaN counts as NULL. One pass over the table; no value is turned into text.
    """
    rows = []
    for field in df.schema.fields:
        value, number = F.col(f"`{field.name}`"), isinstance(field.dataType, T.NumericType)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            value = F.when(~F.isnan(value), value + F.lit(0.0))  # -0.0 is 0.0
        distinct = F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), F.lit(LG_REGISTERS))
        quantiles = F.kll_sketch_agg_double(value.cast("double"), F.lit(QUANTILE_SIZE)) if number else F.lit(None)
        held = F.count(value) > 0
        rows.append(F.struct(F.lit(table).alias("table_name"), F.lit(field.name).alias("column_name"),
                             F.lit(load).alias("load"), F.count(F.lit(1)).alias("rows"),
                             (F.count(F.lit(1)) - F.count(value)).alias("null_count"),
                             F.when(held, distinct).alias("distinct"), F.when(held, quantiles).cast("binary").alias("quantiles")))
    return df.agg(F.array(*rows).alias("columns")).select(F.inline("columns"))


def all_column_sketches(tables: dict[str, DataFrame], load: str) -> DataFrame:
    """``column_sketches`` of several tables together."""
    return reduce(DataFrame.unionByName, [column_sketches(df, name, load) for name, df in tables.items()])


def merged_profile(sketches: DataFrame) -> DataFrame:
    """Per table and column over all given loads: rows, null_count, null_pct,
    approximate distinct values and, for numbers, approximate quartiles."""
    merged = sketches.groupBy("table_name", "column_name").agg(
        F.count_distinct("load").alias("loads"), F.sum("rows").alias("rows"), F.sum("null_count").alias("null_count"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct")).alias("approx_distinct"),
        F.count("quantiles").alias("__numbers"), F.kll_merge_agg_double("quantiles").alias("__q"))
    quartiles = [F.when(F.col("__numbers") > 0, F.kll_sketch_get_quantile_double("__q", F.lit(p))).alias(name)
                 for name, p in (("approx_q1", 0.25), ("approx_median", 0.5), ("approx_q3", 0.75))]
    return merged.select("table_name", "column_name", "loads", "rows", "null_count",
                         F.try_divide(F.col("null_count") * 100.0, "rows").alias("null_pct"),
                         F.coalesce("approx_distinct", F.lit(0)).alias("approx_distinct"), *quartiles)
