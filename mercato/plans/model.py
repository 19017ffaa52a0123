"""The star schema: four dimensions and a line-grain sales fact.

Governing rule: never multiply order lines. Payments and reviews are reduced
to one row per order before they meet the lines, and every lookup join
checks that its right side is unique on the key.

Builders return values in their computed ("wide") types; ``conform`` casts a
table to its stored warehouse types, rounding half away from zero. The
constraint checks read the wide values, so an out-of-range number is
reported as such instead of silently becoming NULL.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.contracts import (
    DIM_CUSTOMER, DIM_PRODUCT, DIM_SELLER, FACT_SALES, ORDER_DATE_COLUMNS, STAR_TABLES, UNKNOWN,
    WarehouseTable, widest_type,
)
from mercato.functions import calendar_columns, cast_or_fail, date_key, late_flag, parse_timestamp, span_days, state_region
from mercato.operators.joins import guard_unique, join_null_safe
from mercato.operators.keys import with_dense_key
from mercato.session import run_concurrently


def conform(df: DataFrame, table: WarehouseTable) -> DataFrame:
    """Select the table's columns in warehouse order, cast to stored types.

    Decimal casts round half away from zero. The job fails at a value that
    does not fit, naming table and column; ``type_violations`` counts such
    values on the wide table.
    """
    return df.select(*[cast_or_fail(F.col(c.name), c.type, f"{table.name}.{c.name}").alias(c.name)
                       for c in table.columns])


def conform_loosely(df: DataFrame, table: WarehouseTable) -> DataFrame:
    """As ``conform``, but numbers too large for their stored type are kept.

    They are rounded as stored, in the widest type of their kind, so that
    rules and keys can be checked on every value.
    """
    return df.select(*[F.col(c.name).try_cast(widest_type(c.type)).alias(c.name) for c in table.columns])


def parse_order_dates(orders: DataFrame) -> DataFrame:
    """shop_orders with its five lifecycle dates parsed; junk text is NULL."""
    return orders.withColumns({c: parse_timestamp(c) for c in ORDER_DATE_COLUMNS})


# ---------------------------------------------------------------- per order


def aggregate_payments(payments: DataFrame) -> DataFrame:
    """One row per non-NULL order_id: payment total (0 if all values are NULL),
    payment count (non-NULL sequentials), largest instalment count and the
    sorted distinct non-NULL payment types joined by ``|`` (NULL if none).

    One aggregation, partial on the map side. The type set per order is
    bounded by the small domain of payment types.
    """
    types = F.array_sort(F.collect_set("payment_type"))
    return (payments.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.coalesce(F.sum("payment_value"), F.lit(0.0)).alias("payment_value_total"),
        F.count("payment_sequential").alias("payment_count"),
        F.max("payment_installments").alias("payment_installments_max"),
        types.alias("__types"))
        .withColumn("payment_types",
                    F.when(F.size("__types") > 0, F.array_join("__types", "|")))
        .drop("__types"))


def aggregate_reviews(reviews: DataFrame) -> DataFrame:
    """One row per non-NULL order_id: unrounded mean score over its rows
    (repeats count again) and the number of distinct non-NULL review ids.

    Reviews are dealt by order first, so that counting distinct ids moves nothing again."""
    dealt = reviews.where(F.col("order_id").isNotNull()).select("order_id", "review_id", "review_score").repartition("order_id")
    return dealt.groupBy("order_id").agg(
        F.avg(F.col("review_score").cast("double")).alias("review_score_average"),
        F.count_distinct("review_id").alias("review_count"))


def order_attributes(orders: DataFrame) -> DataFrame:
    """Per order: customer, status, parsed dates, date keys, spans and lateness.

    Computed once per order before any join, so a line without an order row
    gets a NULL ``is_late`` rather than false.
    """
    o = parse_order_dates(orders)
    return o.select(
        "order_id", "customer_id", "order_status", *ORDER_DATE_COLUMNS,
        date_key("order_purchase_timestamp").alias("purchase_date_key"),
        date_key("order_estimated_delivery_date").alias("estimated_delivery_date_key"),
        span_days("order_purchase_timestamp", "order_delivered_customer_date").alias("delivery_days"),
        span_days("order_purchase_timestamp", "order_estimated_delivery_date").alias("estimated_days"),
        late_flag("order_delivered_customer_date", "order_estimated_delivery_date").alias("is_late"),
    )


# --------------------------------------------------------------- dimensions


def _with_key(df: DataFrame, id_col: str, key_col: str, numbered: bool) -> DataFrame:
    return with_dense_key(df, id_col, key_col) if numbered else df.withColumn(key_col, F.lit(None).cast("int"))


def build_dim_customer(customers: DataFrame, numbered: bool = True) -> DataFrame:
    """One row per customers row with its region (``unknown`` if unlisted)
    and the dense rank of customer_id as ``customer_key``."""
    keyed = _with_key(customers, "customer_id", "customer_key", numbered)
    return keyed.withColumn("customer_region", state_region("customer_state", UNKNOWN)).select(
        *DIM_CUSTOMER.column_names)


def build_dim_seller(sellers: DataFrame, numbered: bool = True) -> DataFrame:
    """One row per sellers row with its region and the dense ``seller_key``."""
    keyed = _with_key(sellers, "seller_id", "seller_key", numbered)
    return keyed.withColumn("seller_region", state_region("seller_state", UNKNOWN)).select(
        *DIM_SELLER.column_names)


def build_dim_product(products: DataFrame, translation: DataFrame, numbered: bool = True) -> DataFrame:
    """Products with their English category name and the dense ``product_key``.

    The translation must be unique on the category name (two NULLs repeat),
    even where no product uses it; names match exactly, NULL matching NULL. Each category column is filled with
    ``unknown`` separately, so an untranslated name keeps itself.
    """
    names = guard_unique(translation, ["product_category_name"], "category_translation")
    joined = join_null_safe(products, names, "product_category_name")
    keyed = _with_key(joined, "product_id", "product_key", numbered)
    return keyed.withColumns({
        "product_category_name": F.coalesce("product_category_name", F.lit(UNKNOWN)),
        "product_category_name_english": F.coalesce("product_category_name_english", F.lit(UNKNOWN)),
    }).select(*DIM_PRODUCT.column_names)


def build_dim_date(orders: DataFrame) -> DataFrame:
    """A gap-free daily calendar from the earliest to the latest parsed
    lifecycle date (shipping limits excluded); empty if no date parses.

    The range is one aggregate row; the days are generated from it, so the
    calendar's size is bounded by the date range, not by the data.
    """
    o = parse_order_dates(orders)
    bounds = o.agg(F.min(F.least(*ORDER_DATE_COLUMNS)).alias("lo"),
                   F.max(F.greatest(*ORDER_DATE_COLUMNS)).alias("hi"))
    days = bounds.select(F.explode(F.sequence(F.to_date("lo"), F.to_date("hi"))).alias("date"))
    cal = calendar_columns("date")
    return days.select(cal["date_key"].alias("date_key"), "date",
                       *[v.alias(k) for k, v in cal.items() if k != "date_key"])


# --------------------------------------------------------------------- fact


def build_fact_sales(orders: DataFrame, items: DataFrame, payments: DataFrame,
                     reviews: DataFrame) -> DataFrame:
    """One row per order_items row (repeats kept, no status filter).

    Lines are moved once, by order_id, and counted where they meet; order
    attributes, payment and review aggregates come to them there. The fact so
    lies by order_id, and grouping it by line moves nothing again. The job fails
    if order_id repeats in shop_orders.
    """
    in_order = F.count(F.lit(1)).over(Window.partitionBy("order_id"))
    lines = items.withColumns({"shipping_limit_date": parse_timestamp("shipping_limit_date"),
                               "item_count": F.when(F.col("order_id").isNotNull(), in_order)})
    fact = (lines.join(guard_unique(order_attributes(orders), ["order_id"], "shop_orders"), "order_id", "left")
            .join(aggregate_payments(payments), "order_id", "left")
            .join(aggregate_reviews(reviews), "order_id", "left"))
    return fact.withColumns({"sales_value": F.col("price"), "freight_total": F.col("freight_value")}).select(
        *FACT_SALES.column_names)


# ------------------------------------------------------------------ reports


# What the two reports compute from the stored fact. The reports below and the
# warehouse's views are both made from these expressions.
ORDER_MEASURES = {
    "customer_id": "min(customer_id)",
    "order_status": "min(order_status)",
    "order_purchase_timestamp": "min(order_purchase_timestamp)",
    "purchase_date_key": "max(purchase_date_key)",
    "sales_value": "sum(price)",
    "freight_value": "sum(freight_value)",
    "item_count": "max(item_count)",
    "payment_value_total": "max(payment_value_total)",
    "payment_count": "max(payment_count)",
    "review_score_average": "max(review_score_average)",
    "delivery_days": "max(delivery_days)",
    "estimated_days": "max(estimated_days)",
    "is_late": "bool_or(is_late)",
}
CATEGORY_KEYS = ("purchase_date_key", "date", "year", "month", "month_name", "product_category")
CATEGORY_MEASURES = {
    "orders": "count(distinct order_id)",
    "item_lines": "count(*)",
    "sales_value": "sum(sales_value)",
    "freight_value": "sum(freight_total)",
    "average_review_score": "cast(sum(review_score_average) as double) / count(review_score_average)",
}


def order_metrics(fact: DataFrame) -> DataFrame:
    """One row per order_id of the stored fact (NULL forms one group).

    Line measures are summed; order-level measures, repeated on every line,
    are taken once with MAX; ``is_late`` is true if any line is late.
    """
    return fact.groupBy("order_id").agg(*[F.expr(e).alias(name) for name, e in ORDER_MEASURES.items()])


def sales_by_date_category(fact: DataFrame, dim_date: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Daily sales per English category over the stored star tables.

    Lines without a calendar day or product drop out (inner joins).
    ``orders`` is a distinct count and cannot be added across categories; the
    review score is a line-weighted mean of the stored (2-place) order means.
    """
    f = fact.select("order_id", "product_id", "purchase_date_key", "sales_value",
                    "freight_total", "review_score_average")
    d = dim_date.select(F.col("date_key").alias("purchase_date_key"), "date", "year", "month", "month_name")
    p = dim_product.select("product_id", F.col("product_category_name_english").alias("product_category"))
    joined = f.join(d, "purchase_date_key").join(p, "product_id")
    return joined.groupBy(*CATEGORY_KEYS).agg(*[F.expr(e).alias(name) for name, e in CATEGORY_MEASURES.items()])


def payment_fact(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per payment with its order's customer and purchase day.

    Repeated payments stay; a payment without order has neither. The job
    fails if order_id repeats in shop_orders.
    """
    days = orders.select("order_id", "customer_id",
                         date_key(parse_timestamp("order_purchase_timestamp")).alias("purchase_date_key"))
    paid = join_null_safe(payments, guard_unique(days, ["order_id"], "shop_orders"), "order_id")
    known = F.col("order_id").isNotNull()  # a missing id names no order
    return paid.select(
        "order_id", "payment_sequential", F.when(known, F.col("customer_id")).alias("customer_id"),
        F.when(known, F.col("purchase_date_key")).alias("purchase_date_key"), "payment_type", "payment_installments",
        cast_or_fail(F.col("payment_value"), "decimal(14,2)", "order_payments.payment_value").alias("payment_value"))


# ------------------------------------------------------------- whole schema


@dataclass
class StarSchema:
    """The five star tables, as computed (``wide``) and as stored (``tables``);
    ``counts`` holds row counts when they are already known, and ``absent`` the
    rows to store of those tables that have met the stored ones already."""

    wide: dict[str, DataFrame]
    tables: dict[str, DataFrame]
    counts: dict[str, int] | None = None
    absent: dict[str, DataFrame] = field(default_factory=dict)


def build_star_schema(src: dict[str, DataFrame], numbered: bool = True) -> StarSchema:
    """Build the four dimensions and the fact from the raw sources.

    The builders' small planning jobs (key-range sizing) run concurrently.
    Surrogate keys stay NULL unless ``numbered``: a later load gives its own.
    """
    wide = run_concurrently({
        "dim_customer": lambda: build_dim_customer(src["customers"], numbered),
        "dim_product": lambda: build_dim_product(src["products"], src["category_translation"], numbered),
        "dim_seller": lambda: build_dim_seller(src["sellers"], numbered),
        "dim_date": lambda: build_dim_date(src["shop_orders"]),
        "fact_sales": lambda: build_fact_sales(src["shop_orders"], src["order_items"],
                                               src["order_payments"], src["order_reviews"]),
    })
    tables = {name: conform(df, STAR_TABLES[name]) for name, df in wide.items()}
    return StarSchema(wide, tables)


def build_conformed(name: str, src: dict[str, DataFrame]) -> DataFrame:
    """One conformed star table, building only what it needs."""
    builders = {
        "dim_customer": lambda: build_dim_customer(src["customers"]),
        "dim_product": lambda: build_dim_product(src["products"], src["category_translation"]),
        "dim_seller": lambda: build_dim_seller(src["sellers"]),
        "dim_date": lambda: build_dim_date(src["shop_orders"]),
        "fact_sales": lambda: build_fact_sales(src["shop_orders"], src["order_items"],
                                               src["order_payments"], src["order_reviews"]),
    }
    return conform(builders[name](), STAR_TABLES[name])


__all__ = [
    "StarSchema", "aggregate_payments", "aggregate_reviews", "build_conformed", "build_dim_customer",
    "build_dim_date", "build_dim_product", "build_dim_seller", "build_fact_sales", "build_star_schema",
    "conform", "conform_loosely", "order_attributes", "order_metrics", "parse_order_dates", "payment_fact",
    "sales_by_date_category",
]
