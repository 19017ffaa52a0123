"""Joins that keep the left side's grain, and small join-shaped reports."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class CardinalityError(ValueError):
    """A key that must be unique repeats."""


def guard_unique(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Pass ``df`` through unchanged, failing the job if a key value repeats.

    The check is part of the plan, not a separate job: a window count over
    the key, and a filter that raises on a repeat and keeps the count from
    being pruned. Two NULL keys count as a repeat.
    """
    keys = list(keys)
    label = F.concat_ws(", ", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in keys])
    msg = F.concat(F.lit(f"{name}: key ({', '.join(keys)}) repeats for value "), label)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    return (df.withColumn("__key_rows", n)
              .where(F.when(F.col("__key_rows") > 1, F.raise_error(msg)).otherwise(F.lit(True)))
              .drop("__key_rows"))


def assert_unique(df: DataFrame, keys: Sequence[str], name: str) -> None:
    """Eager variant of ``guard_unique``: raises ``CardinalityError`` now."""
    dup = df.groupBy(*keys).count().where("count > 1").limit(1).collect()
    if dup:
        raise CardinalityError(f"{name}: key ({', '.join(keys)}) repeats for {tuple(dup[0])[:-1]}")


def join_many_to_one(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left",
                     right_name: str = "right") -> DataFrame:
    """Join ``left`` to a ``right`` side whose key must be unique.

    Keeps one output row per left row (for ``left``/``inner`` joins); the job
    fails if the key repeats anywhere in ``right``, matched or not. NULL keys
    match each other and repeat like any value.
    """
    renamed = guard_unique(right, on, right_name).withColumnsRenamed({k: f"__right_{k}" for k in on})
    same = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"__right_{k}"]) for k in on])
    return left.join(renamed, same, how).drop(*[f"__right_{k}" for k in on])


def join_null_safe(left: DataFrame, right: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join on ``key`` with NULL matching NULL, keeping one key column.

    Unlike ``=``, a null-safe condition lets no ``key IS NOT NULL`` filter be
    inferred into ``right``, so a uniqueness guard on ``right`` still sees
    repeated NULL keys.
    """
    r = right.withColumnRenamed(key, "__right_key")
    return left.join(r, left[key].eqNullSafe(r["__right_key"]), how).drop("__right_key")


def join_one_to_one(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left",
                    left_name: str = "left", right_name: str = "right") -> DataFrame:
    """As ``join_many_to_one``, also requiring a unique key on the left."""
    return join_many_to_one(guard_unique(left, on, left_name), right, on, how, right_name)


def align_counts(a: DataFrame, b: DataFrame, key: str, a_col: str, b_col: str) -> DataFrame:
    """Full outer join of two per-key counts; a side without the key counts 0."""
    return (a.join(b, on=key, how="full")
             .select(key, F.coalesce(a_col, F.lit(0)).alias(a_col),
                     F.coalesce(b_col, F.lit(0)).alias(b_col)))


def orphan_rows(rows: DataFrame, ref: DataFrame, column: str, ref_column: str) -> DataFrame:
    """Rows whose ``column`` has no equal ``ref_column`` value (NULL never matches)."""
    keys = ref.select(F.col(ref_column).alias("__ref")).where(F.col("__ref").isNotNull())
    return rows.join(keys, rows[column] == keys["__ref"], "left_anti")
