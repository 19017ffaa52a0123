"""Column profiles, key checks, relationship cardinality and duplicates.

Profiles unpivot every table into (table, column, value) pairs so that all
columns of all tables are profiled by one aggregation; the other reports
are one aggregation per table, unioned into a single result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Distinct counts at or below this are recounted exactly by approx profiles.
EXACT_BELOW = 150


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _pairs(df: DataFrame, table: str) -> DataFrame:
    """(table_name, column_name, v) with every value as text, one pair per
    row and column, in one scan. Text of a double is unique per value
    (-0.0 is folded into 0.0 first, as grouping does)."""
    items = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.nanvl(c, F.lit(None).cast(f.dataType)) + F.lit(0.0)
        items.append(F.struct(F.lit(f.name).alias("column_name"), c.cast("string").alias("v")))
    return df.select(F.lit(table).alias("table_name"), F.inline(F.array(*items)))


def _spine(tables: dict[str, DataFrame]) -> tuple[DataFrame, F.Column]:
    """Every (table, column, dtype) from the schemas, and a value-width map."""
    spark = next(iter(tables.values())).sparkSession
    rows, widths = [], {}
    for name, df in tables.items():
        for i, f in enumerate(df.schema.fields):
            rows.append((name, f.name, f.dataType.simpleString(), i))
            widths[f"{name}.{f.name}"] = -1 if isinstance(f.dataType, T.StringType) else _width(f.dataType)
    spine = spark.createDataFrame(rows, "table_name string, column_name string, dtype string, position int")
    width_map = F.create_map(*[x for k, w in widths.items() for x in (F.lit(k), F.lit(w))])
    return spine, width_map


def _width(dtype: T.DataType) -> int:
    if isinstance(dtype, (T.IntegerType, T.FloatType, T.DateType)):
        return 4
    if isinstance(dtype, T.ShortType):
        return 2
    if isinstance(dtype, (T.ByteType, T.BooleanType)):
        return 1
    return 8


def profile_tables(tables: dict[str, DataFrame], approx: bool = False, lg_k: int = 14) -> DataFrame:
    """Per column of every table: dtype, rows, null_count, null_pct, distinct
    values (NULL counting as one) and logical size_bytes.

    All tables are unpivoted into (table, column, value) pairs and profiled
    by one aggregation: exact profiles group by the value first (partial
    aggregation collapses repeats before the shuffle), approximate ones keep
    one HyperLogLog sketch (2^lg_k buckets) per column instead.
    NaN counts as NULL; size is UTF-8 bytes for text, fixed widths otherwise.
    """
    spine, width_map = _spine(tables)
    pairs = _union([_pairs(df, name) for name, df in tables.items()])
    width = width_map[F.concat_ws(".", "table_name", "column_name")]
    value_bytes = F.when(F.col("v").isNotNull(),
                         F.when(width < 0, F.octet_length("v")).otherwise(width)).cast("long")
    if approx:
        per_col = pairs.groupBy("table_name", "column_name").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.col("v").isNull()).alias("null_count"),
            F.coalesce(F.sum(value_bytes), F.lit(0)).alias("size_bytes"),
            (F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("v", lg_k)), F.lit(0))
             + F.max(F.col("v").isNull().cast("int"))).alias("unique"))
    else:
        per_value = pairs.groupBy("table_name", "column_name", "v").agg(F.count(F.lit(1)).alias("n"))
        per_col = per_value.groupBy("table_name", "column_name").agg(
            F.sum("n").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
            F.coalesce(F.sum(F.col("n") * value_bytes), F.lit(0)).alias("size_bytes"),
            F.count(F.lit(1)).alias("unique"))
    rows_per_table = per_col.groupBy("table_name").agg(F.max("rows").alias("table_rows"))
    out = (spine.join(per_col, ["table_name", "column_name"], "left")
           .join(F.broadcast(rows_per_table), "table_name", "left"))
    unique_name = "approx_unique_count" if approx else "unique_count"
    rows = F.coalesce("table_rows", F.lit(0)).cast("long")
    return out.select(
        "table_name", "column_name", "dtype", rows.alias("rows"),
        F.coalesce("null_count", F.lit(0)).cast("long").alias("null_count"),
        F.try_divide(F.coalesce("null_count", F.lit(0)) * 100.0, rows.cast("double")).alias("null_pct"),
        F.coalesce("unique", F.lit(0)).cast("long").alias(unique_name),
        F.coalesce("size_bytes", F.lit(0)).cast("long").alias("size_bytes"),
    )


def profile_columns(df: DataFrame, table: str, approx: bool = False) -> DataFrame:
    """``profile_tables`` for one table."""
    return profile_tables({table: df}, approx)


def exact_small_distincts(tables: dict[str, DataFrame], profile: DataFrame,
                          below: int = EXACT_BELOW) -> DataFrame:
    """Replace approximate distinct counts at or below ``below`` by exact ones.

    Low-cardinality columns cost little to count exactly: partial
    aggregation leaves at most a few hundred values per task to shuffle.
    """
    small = {(r["table_name"], r["column_name"]) for r in profile.where(
        F.col("approx_unique_count") <= below).select("table_name", "column_name").collect()}
    if not small:
        return profile
    parts = []
    for name, df in tables.items():
        cols = [c for c in df.columns if (name, c) in small]
        if cols:
            parts.append(_pairs(df.select(*[F.col(f"`{c}`") for c in cols]), name))
    exact = (_union(parts).groupBy("table_name", "column_name", "v").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("table_name", "column_name").agg(F.count(F.lit(1)).alias("exact_unique")))
    return (profile.join(F.broadcast(exact), ["table_name", "column_name"], "left")
            .withColumn("approx_unique_count",
                        F.coalesce(F.col("exact_unique").cast("long"), F.col("approx_unique_count")))
            .drop("exact_unique"))


def key_check(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """duplicate_key_rows (rows beyond the first per key tuple, NULL equal NULL),
    null_key_rows (any key part NULL) and is_unique, as one row."""
    keys = list(keys)
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                    F.max(any_null.cast("int")).alias("has_null"))
    summary = per_key.agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("duplicate_key_rows"),
        F.coalesce(F.sum(F.when(F.col("has_null") == 1, F.col("n"))), F.lit(0)).cast("long")
        .alias("null_key_rows"))
    return summary.select(
        F.lit(table).alias("table_name"), F.lit(", ".join(keys)).alias("key_columns"),
        "duplicate_key_rows", "null_key_rows",
        ((F.col("duplicate_key_rows") == 0) & (F.col("null_key_rows") == 0)).alias("is_unique"))


def relationship_cardinality(left: DataFrame, right: DataFrame, key: str,
                             left_name: str, right_name: str) -> DataFrame:
    """Observed cardinality over key values present on both sides (NULL is a value)."""
    lc = left.groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("ln"))
    rc = right.groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("rn"))
    shared = lc.join(rc, lc["k"].eqNullSafe(rc["k"]), "inner")
    s = shared.agg(F.count(F.lit(1)).alias("shared_keys"),
                   F.count_if(F.col("ln") > 1).alias("l_dup"),
                   F.count_if(F.col("rn") > 1).alias("r_dup"))
    card = (F.when((F.col("l_dup") > 0) & (F.col("r_dup") > 0), "N:M")
             .when(F.col("l_dup") > 0, "N:1").when(F.col("r_dup") > 0, "1:N").otherwise("1:1"))
    return s.select(
        F.lit(left_name).alias("left_table"), F.lit(right_name).alias("right_table"),
        F.lit(key).alias("key_column"), F.col("shared_keys").cast("long").alias("shared_keys"),
        card.alias("cardinality"), F.col("l_dup").cast("long").alias("left_keys_with_duplicates"),
        F.col("r_dup").cast("long").alias("right_keys_with_duplicates"))


def exact_duplicates(df: DataFrame, table: str) -> DataFrame:
    """Rows equal in every column to an earlier row (rows minus distinct rows)."""
    per_row = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("n"))
    s = per_row.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
                    F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("dups"))
    return s.select(F.lit(table).alias("table_name"),
                    F.col("dups").cast("long").alias("exact_duplicate_rows"),
                    F.try_divide(F.col("dups") * 100.0, F.col("rows").cast("double"))
                    .alias("exact_duplicate_pct"))
