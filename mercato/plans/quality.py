"""Data-quality audit of the raw sources.

Profiles, declared keys, relationship cardinality, join fan-out, NULLs,
exact duplicates, lifecycle date order and IQR outliers. Every report is a
DataFrame; only quantile and range scalars pass through the Spark driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.contracts import SOURCE_KEYS, SOURCE_RELATIONSHIPS
from mercato.operators import profile as P
from mercato.operators.joins import align_counts
from mercato.operators.quantiles import approx_quantiles, exact_quantiles_by_column
from mercato.plans.model import parse_order_dates


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def profile_table(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of every source: type, rows, NULLs, distinct values, bytes."""
    return P.profile_tables(tables)


def approx_profile_table(tables: dict[str, DataFrame]) -> DataFrame:
    """As ``profile_table`` with HyperLogLog++ distinct counts (1% standard
    error), recounted exactly where the estimate is small."""
    approx = P.profile_tables(tables, approx=True)
    return P.exact_small_distincts(tables, approx)


def key_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeats and NULL parts of each source's declared key."""
    return _union([P.key_check(tables[t], t, k) for t, k in SOURCE_KEYS.items() if t in tables])


def relationship_cardinality(tables: dict[str, DataFrame]) -> DataFrame:
    """Observed cardinality of the declared relationships, over shared keys."""
    return _union([P.relationship_cardinality(tables[l], tables[r], k, l, r)
                   for l, r, k in SOURCE_RELATIONSHIPS])


def exact_duplicates(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows repeating an earlier row exactly, per source."""
    return _union([P.exact_duplicates(df, name) for name, df in tables.items()])


def fanout_risk_detail(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order: rows a direct lines x payments join would make, and the extra ones.

    Computed from two per-order counts; the product itself is never built.
    """
    def rows(df: DataFrame, name: str) -> DataFrame:
        return df.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.count(F.lit(1)).alias(name))
    both = align_counts(rows(items, "item_rows"), rows(payments, "payment_rows"),
                        "order_id", "item_rows", "payment_rows")
    cart = F.col("item_rows") * F.col("payment_rows")
    return both.select(
        "order_id", F.col("item_rows").cast("long"), F.col("payment_rows").cast("long"),
        cart.cast("long").alias("cartesian_rows"),
        F.greatest(cart - F.col("item_rows"), F.lit(0)).cast("long").alias("duplication_introduced"))


def fanout_risk_summary(detail: DataFrame) -> DataFrame:
    """Orders with several lines and several payments, and the rows they would add."""
    risky = detail.where((F.col("item_rows") > 1) & (F.col("payment_rows") > 1))
    return risky.agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum(F.col("cartesian_rows") - F.col("item_rows")), F.lit(0)).cast("long").alias("extra_rows"),
        F.coalesce(F.sum("cartesian_rows"), F.lit(0)).cast("long").alias("resulting_rows"))


def null_decision(column: F.Column, null_pct: F.Column) -> F.Column:
    """Suggested action for a column holding NULLs.

    ``keep`` at 0%; ``investigate`` when the lower-cased name contains
    ``id``, ``timestamp`` or ``date`` (a substring test); else ``impute``.
    """
    name = F.lower(column)
    keyish = name.contains("id") | name.contains("timestamp") | name.contains("date")
    return F.when(null_pct == 0, "keep").when(keyish, "investigate").otherwise("impute")


def null_report(profile: DataFrame) -> DataFrame:
    """Profiled columns with NULLs and a suggested action, by table then share."""
    return (profile.where(F.col("null_count") > 0)
            .select("table_name", "column_name", "null_count", "null_pct",
                    null_decision(F.col("column_name"), F.col("null_pct")).alias("suggested_decision"))
            .orderBy(F.asc("table_name"), F.desc("null_pct"), F.asc("column_name")))


DATE_CHECKS = (
    ("purchase_after_approved", "order_purchase_timestamp", "order_approved_at"),
    ("carrier_after_customer", "order_delivered_carrier_date", "order_delivered_customer_date"),
    ("purchase_after_carrier", "order_purchase_timestamp", "order_delivered_carrier_date"),
)


def date_order_checks(orders: DataFrame) -> DataFrame:
    """Strict lifecycle-order violations, three checks in one pass.

    ``rows_compared`` is the full row count, as the audit has always
    reported it; ``rows_comparable`` counts rows with both dates present.
    """
    o = parse_order_dates(orders)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, (_, a, b) in enumerate(DATE_CHECKS):
        aggs += [F.count_if(F.col(a).isNotNull() & F.col(b).isNotNull()).alias(f"c_{i}"),
                 F.count_if(F.coalesce(F.col(a) > F.col(b), F.lit(False))).alias(f"v_{i}")]
    wide = o.agg(*aggs)
    args = ", ".join(f"'{name}', `c_{i}`, `v_{i}`" for i, (name, _, _) in enumerate(DATE_CHECKS))
    return wide.select(F.expr(f"stack({len(DATE_CHECKS)}, {args}) as (check_name, rows_comparable, violations)"),
                       F.col("n").alias("rows_compared")).select(
        "check_name", F.col("rows_compared").cast("long"), F.col("rows_comparable").cast("long"),
        F.col("violations").cast("long"))


def iqr_outliers(items: DataFrame, columns: tuple[str, ...] = ("price", "freight_value"),
                 approx: bool = False) -> DataFrame:
    """Quartiles, 1.5-IQR fences and the values strictly outside them.

    Quartiles interpolate linearly (exact), or are rank-approximate within
    1/10,000 of the count with ``approx``; counts are exact for the fences.
    """
    if approx:
        quartiles = {c: approx_quantiles(items, c, [0.25, 0.75]) for c in columns}
    else:
        quartiles = exact_quantiles_by_column(items, columns, [0.25, 0.75])
    parts = []
    for c in columns:
        (q1, q3), _ = quartiles[c]
        if q1 is None:
            lo = hi = None
            out = F.lit(0)
        else:
            lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
            v = F.col(c)
            out = F.count_if(v.isNotNull() & ((v < lo) | (v > hi)))
        stats = items.agg(out.cast("long").alias("outlier_count"), F.count(c).alias("n"))
        parts.append(stats.select(
            F.lit(c).alias("column_name"), F.lit(q1).cast("double").alias("q1"),
            F.lit(q3).cast("double").alias("q3"), F.lit(lo).cast("double").alias("lower_fence"),
            F.lit(hi).cast("double").alias("upper_fence"), "outlier_count",
            F.try_divide(F.col("outlier_count") * 100.0, F.col("n").cast("double")).alias("outlier_pct")))
    return _union(parts)
