"""Sales per month, stored so that any period and any set of categories can be added up.

Orders and buyers can't be summed: an order with two categories, or a person who
buys in two months, would count twice. The stored parts therefore hold bitmaps of
numbered orders and buyers. Merged bitmaps count each one once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.operators.joins import guard_unique, join_null_safe
from mercato.operators.keys import dense_keys

PERIODS = ("year", "quarter", "month")
MEASURES = {"item_lines": "sum(item_lines)", "sales_value": "sum(sales_value)", "freight_value": "sum(freight_value)"}


def sold_lines(fact: DataFrame, dim_date: DataFrame, dim_product: DataFrame, customers: DataFrame) -> DataFrame:
    """The lines of ``sales_by_date_category`` with their month, category, order and buyer."""
    days = dim_date.select(F.col("date_key").alias("purchase_date_key"), F.trunc("date", "month").alias("month"))
    names = dim_product.select("product_id", F.col("product_category_name_english").alias("product_category"))
    people = guard_unique(customers.select("customer_id", F.col("customer_unique_id").alias("buyer")),
                          ["customer_id"], "customers")
    lines = fact.join(days, "purchase_date_key").join(names, "product_id")
    return join_null_safe(lines, people, "customer_id").select(
        "month", "product_category", "order_id", "buyer", "order_purchase_timestamp", "sales_value", "freight_total")


def numbered(lines: DataFrame, id_col: str) -> DataFrame:
    """(id, number) for every id, by first purchase: ids of one period share few bitmaps."""
    first = F.date_format(F.min("order_purchase_timestamp"), "yyyyMMddHHmmss")
    ids = lines.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(first.alias("first"))
    by_time = ids.select(F.concat("first", F.col(id_col)).alias("by_time"))
    return dense_keys(by_time, "by_time", "number").select(F.substr("by_time", F.lit(15)).alias(id_col), "number")


def monthly_parts(lines: DataFrame, order_numbers: DataFrame, buyer_numbers: DataFrame) -> DataFrame:
    """Rows to store per month and category: sums, and bitmaps of orders and buyers.

    ``order_numbers`` and ``buyer_numbers`` (id, number) number ids from 1. A
    bitmap covers one ``bucket`` of numbers; ``kind`` is ``sums``, ``orders`` or
    ``buyers``. Parts of several loads can be stored in one table, as long as
    known ids keep their numbers.
    """
    keys = ["month", "product_category"]
    sums = lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("item_lines"), F.sum("sales_value").alias("sales_value"),
                                    F.sum("freight_total").alias("freight_value"))

    def bitmaps(kind: str, id_col: str, numbers: DataFrame) -> DataFrame:
        pairs = lines.select(*keys, id_col).distinct().join(numbers, id_col)
        return pairs.groupBy(*keys, F.bitmap_bucket_number("number").alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits")).withColumn("kind", F.lit(kind))

    return (sums.withColumn("kind", F.lit("sums"))
            .unionByName(bitmaps("orders", "order_id", order_numbers), allowMissingColumns=True)
            .unionByName(bitmaps("buyers", "buyer", buyer_numbers), allowMissingColumns=True))


def merge_parts(parts: DataFrame, *keys: Column | str) -> DataFrame:
    """Orders, buyers, lines and sums per combination of ``keys``, from stored parts alone."""
    named = parts.select("kind", "bucket", "bits", "item_lines", "sales_value", "freight_value", *keys)
    names = named.columns[6:]
    merged = named.groupBy("kind", "bucket", *names).agg(
        F.bitmap_count(F.bitmap_or_agg("bits")).alias("n"), *[F.expr(e).alias(m) for m, e in MEASURES.items()])
    return merged.groupBy(*names).agg(
        *[F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0)).cast("long").alias(kind)
          for kind in ("orders", "buyers")],
        F.sum("item_lines").alias("item_lines"), F.sum("sales_value").cast("decimal(24,2)").alias("sales_value"),
        F.sum("freight_value").cast("decimal(24,2)").alias("freight_value"))


def sales_rollup(parts: DataFrame) -> DataFrame:
    """Per year, quarter and month: a row for each category sold and one over all, whose category is NULL."""
    periods = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("month", p).alias("period_start"))
                                  for p in PERIODS]))
    levels = F.explode(F.array(F.col("product_category"), F.lit(None))).alias("level")
    spread = parts.withColumn("at", periods).select("*", levels)
    return merge_parts(spread, F.col("at.period").alias("period"), F.col("at.period_start").alias("period_start"),
                       F.col("level").alias("product_category"))
