"""Constraint reports over the five star tables, before a load.

All reports take the tables with their computed values (``wide``, see
``plans.model.StarSchema``). NOT NULL and type limits are checked on these;
rules, keys and references on values rounded as they would be stored. A value
too large for its stored type is reported, never a reason to fail.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.contracts import FACT_SALES, STAR_TABLES
from mercato.operators import constraints as C
from mercato.operators.joins import orphan_rows
from mercato.plans.model import conform_loosely


class GrainError(ValueError):
    """The fact table does not keep one row per order line."""


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _rounded(wide: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {t: conform_loosely(wide[t], STAR_TABLES[t]) for t in STAR_TABLES}


def check_not_null(wide: dict[str, DataFrame]) -> DataFrame:
    """NULLs (NaN included) in every required column."""
    out = _union([C.null_counts(wide[t], STAR_TABLES[t]) for t in STAR_TABLES])
    return out.withColumn("passed", F.col("null_rows") == 0)


def check_rules(wide: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking a domain, range or sign rule; a NULL value passes."""
    tables = _rounded(wide)
    parts = [p for t in STAR_TABLES if (p := C.rule_violations(tables[t], STAR_TABLES[t])) is not None]
    return _union(parts).withColumn("passed", F.col("violations") == 0)


def check_types(wide: dict[str, DataFrame]) -> DataFrame:
    """Values that do not fit their stored type (text length, number range)."""
    out = _union([C.type_violations(wide[t], STAR_TABLES[t]) for t in STAR_TABLES])
    return out.withColumn("passed", F.col("violations") == 0)


def check_unique(wide: dict[str, DataFrame]) -> DataFrame:
    """Repeated values of each primary or unique key (skipped at load, not rejected)."""
    tables = _rounded(wide)
    return _union([C.key_duplicates(tables[t], STAR_TABLES[t]) for t in STAR_TABLES])


def check_foreign_keys(wide: dict[str, DataFrame]) -> DataFrame:
    """Fact references without a dimension row."""
    tables = _rounded(wide)
    out = C.foreign_key_orphans(tables["fact_sales"], FACT_SALES, tables)
    return out.withColumn("passed", F.col("orphan_rows") == 0)


def orphan_fact_rows(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Fact rows whose product is not in the product dimension (NULL included)."""
    return orphan_rows(fact, dim_product, "product_id", "product_id").select(
        "order_id", "order_item_id", "product_id")


def load_violation_summary(wide: dict[str, DataFrame]) -> DataFrame:
    """Every constraint the star tables break, with a nonzero count.

    A load is rejected exactly when a row of a kind other than ``unique``
    is present; ``unique`` rows only cause skipped rows. NOT NULL, rule and
    type counts come from one pass per table.
    """
    rows = _union([C.row_violations(wide[t], STAR_TABLES[t]) for t in STAR_TABLES]).select(
        F.col("kind").alias("check_kind"), "table_name", "columns", "violating_rows")
    unique = check_unique(wide).select(F.lit("unique").alias("check_kind"), "table_name",
                                         F.col("key_columns").alias("columns"),
                                         F.col("duplicate_rows").alias("violating_rows"))
    refs = check_foreign_keys(wide).select(F.lit("foreign_key").alias("check_kind"),
                                             F.lit("fact_sales").alias("table_name"),
                                             F.col("fk_column").alias("columns"),
                                             F.col("orphan_rows").alias("violating_rows"))
    return rows.unionByName(unique).unionByName(refs).where(F.col("violating_rows") > 0)


def grain_check(items: DataFrame, fact: DataFrame) -> DataFrame:
    """item_rows, fact_rows and ok, as one row; the job fails when the counts differ."""
    a = items.select(F.lit(1).alias("i"), F.lit(0).alias("f"))
    b = fact.select(F.lit(0).alias("i"), F.lit(1).alias("f"))
    counts = a.unionByName(b).agg(F.coalesce(F.sum("i"), F.lit(0)).cast("long").alias("item_rows"),
                                  F.coalesce(F.sum("f"), F.lit(0)).cast("long").alias("fact_rows"))
    message = F.concat(F.lit("fact_sales has "), "fact_rows", F.lit(" rows for "), "item_rows", F.lit(" order lines"))
    return counts.withColumn("ok", F.when(F.col("item_rows") == F.col("fact_rows"), True)
                             .otherwise(F.raise_error(message).cast("boolean")))


def assert_grain(item_rows: int, fact_rows: int) -> None:
    """Raise ``GrainError`` unless the fact keeps one row per order line."""
    if item_rows != fact_rows:
        raise GrainError(f"fact_sales has {fact_rows} rows for {item_rows} order lines")
