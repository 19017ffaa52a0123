"""Warehouse constraints checked before a load, driven by the table contracts.

Parquet tables accept NULL in NOT NULL columns and have no CHECK, PRIMARY
KEY or FOREIGN KEY enforcement, so every constraint is an explicit count.
Each check is one aggregation pass per table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.contracts import INTEGER_LIMITS, WarehouseTable, decimal_limit, widest_type


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _stacked(wide: DataFrame, table: str, names: list[str], value: str) -> DataFrame:
    args = ", ".join(f"'{c}', `v_{i}`" for i, c in enumerate(names))
    return wide.select(F.lit(table).alias("table_name"),
                       F.expr(f"stack({len(names)}, {args}) as (column_name, {value})"))


def null_counts(df: DataFrame, table: WarehouseTable, columns: list[str] | None = None) -> DataFrame:
    """(table_name, column_name, null_rows) for required columns; NaN counts as NULL."""
    names = columns or [c.name for c in table.columns if c.required]
    aggs = []
    for i, c in enumerate(names):
        col = F.col(c)
        miss = col.isNull()
        if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
            miss = miss | F.isnan(col)
        aggs.append(F.count_if(miss).cast("long").alias(f"v_{i}"))
    return _stacked(df.agg(*aggs), table.name, names, "null_rows")


def rule_violations(df: DataFrame, table: WarehouseTable) -> DataFrame | None:
    """(table_name, column_name, violations): rows where a rule is false; NULL passes."""
    ruled = [c for c in table.columns if c.rule]
    if not ruled:
        return None
    aggs = [F.count_if(~F.coalesce(F.expr(c.rule), F.lit(True))).cast("long").alias(f"v_{i}")
            for i, c in enumerate(ruled)]
    return _stacked(df.agg(*aggs), table.name, [c.name for c in ruled], "violations")


def _type_violation(df: DataFrame, name: str, type_name: str, max_chars: int | None):
    col = F.col(name)
    if max_chars is not None:
        return F.char_length(col) > max_chars
    if type_name in INTEGER_LIMITS:
        v = F.round(col.cast("double"), 0) if isinstance(
            df.schema[name].dataType, (T.DoubleType, T.FloatType, T.DecimalType)) else col.cast("long")
        return F.abs(v) > INTEGER_LIMITS[type_name]
    dec = decimal_limit(type_name)
    if dec is not None:
        p, s = dec
        v = col if isinstance(df.schema[name].dataType, T.DecimalType) else col.cast("double")
        return F.abs(F.round(v, s)) >= F.lit(10.0 ** (p - s))
    return None


def type_violations(df: DataFrame, table: WarehouseTable) -> DataFrame:
    """(table_name, column_name, violations) for text-limited and numeric columns.

    ``df`` holds values before they are conformed to the stored types. Text
    longer than its limit in characters, or numbers outside the stored
    type's range after rounding half away from zero, are violations; NULL
    never is.
    """
    names, aggs = [], []
    for c in table.columns:
        bad = _type_violation(df, c.name, c.type, c.max_chars)
        if bad is None:
            continue
        aggs.append(F.count_if(F.coalesce(bad, F.lit(False))).cast("long").alias(f"v_{len(names)}"))
        names.append(c.name)
    return _stacked(df.agg(*aggs), table.name, names, "violations")


def key_duplicates(df: DataFrame, table: WarehouseTable) -> DataFrame:
    """(table_name, key_columns, duplicate_rows) per declared unique key.

    Rows beyond the first per key value, NULL equal to NULL.
    """
    parts = []
    for key in table.unique_keys:
        per = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
        parts.append(per.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long")
                             .alias("duplicate_rows"))
                     .select(F.lit(table.name).alias("table_name"),
                             F.lit(", ".join(key)).alias("key_columns"), "duplicate_rows"))
    return _union(parts)


def foreign_key_orphans(fact: DataFrame, table: WarehouseTable,
                        refs: dict[str, DataFrame]) -> DataFrame:
    """(fk_column, ref_table, orphan_rows): non-NULL references with no equal
    value in the referenced column; NULLs are left to the NOT NULL check.

    Fact rows are first counted per referenced value (combined map-side, so
    a hot product or seller becomes one row) and only those value counts
    meet the dimension keys.
    """
    parts = []
    for col, ref_table, ref_col in table.foreign_keys:
        keys = refs[ref_table].select(F.col(ref_col).alias("__ref")).where("__ref IS NOT NULL").distinct()
        per_value = (fact.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("__value"))
                     .agg(F.count(F.lit(1)).alias("__rows")))
        orphans = per_value.join(keys, F.col("__value") == F.col("__ref"), "left_anti")
        parts.append(orphans.agg(F.coalesce(F.sum("__rows"), F.lit(0)).cast("long").alias("orphan_rows"))
                     .select(F.lit(col).alias("fk_column"), F.lit(ref_table).alias("ref_table"),
                             "orphan_rows"))
    return _union(parts)


def row_violations(wide: DataFrame, table: WarehouseTable) -> DataFrame:
    """All row-level constraint counts of one table in a single pass.

    (kind, table_name, columns, violating_rows) for NOT NULL and type limits
    on the computed values, and rules on values rounded as they are stored,
    whether or not these fit their type.
    """
    stored = {c.name: F.col(c.name).try_cast(widest_type(c.type)) for c in table.columns}
    checks = []
    for c in table.columns:
        col = F.col(c.name)
        if c.required:
            miss = col.isNull()
            if isinstance(wide.schema[c.name].dataType, (T.DoubleType, T.FloatType)):
                miss = miss | F.isnan(col)
            checks.append(("not_null", c.name, miss))
        if c.rule:
            rule = F.expr(c.rule.replace(c.name, f"__stored_{c.name}", 1))
            checks.append(("rule", c.name, ~F.coalesce(rule, F.lit(True))))
        bad = _type_violation(wide, c.name, c.type, c.max_chars)
        if bad is not None:
            checks.append(("type", c.name, F.coalesce(bad, F.lit(False))))
    prepared = wide.select("*", *[stored[c.name].alias(f"__stored_{c.name}") for c in table.columns if c.rule])
    wide_row = prepared.agg(*[F.count_if(cond).cast("long").alias(f"v_{i}") for i, (_, _, cond) in enumerate(checks)])
    args = ", ".join(f"'{k}', '{n}', `v_{i}`" for i, (k, n, _) in enumerate(checks))
    return wide_row.select(F.lit(table.name).alias("table_name"),
                           F.expr(f"stack({len(checks)}, {args}) as (kind, columns, violating_rows)"))
