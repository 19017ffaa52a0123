"""Descriptive sales and logistics analysis over the raw sources.

The reports read the raw tables (not the star schema). Two shared
enrichments feed them: ``orders_analysis`` (one row per order) and
``enrich_items`` (one row per order line); both keep their grain because
every lookup side is checked to be unique on its key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.contracts import REGION_REPORT_ORDER, UNKNOWN
from mercato.functions import cast_or_fail, late_flag, span_days, state_region
from mercato.operators.histogram import equal_width_histogram
from mercato.operators.joins import align_counts, guard_unique, join_null_safe
from mercato.operators.quantiles import approx_quantiles, exact_quantiles_by_column
from mercato.plans.model import parse_order_dates

# Column names of the five region columns of the freight pivot.
REGION_COLUMNS = {"Centro-Oeste": "centro_oeste", "Nordeste": "nordeste", "Norte": "norte",
                  "Sudeste": "sudeste", "Sul": "sul"}
EARTH_RADIUS_KM = 6371.0


# ------------------------------------------------------------- enrichments


def orders_analysis(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per order with its customer's region, delivery spans and lateness.

    The region is NULL when no customer matches or the state is unlisted;
    the job fails if customer_id repeats in customers.
    """
    o = parse_order_dates(orders)
    cust = guard_unique(customers.select("customer_id", "customer_state"), ["customer_id"], "customers")
    j = join_null_safe(o, cust, "customer_id")
    return j.select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        "order_delivered_customer_date", "order_estimated_delivery_date",
        state_region("customer_state").alias("customer_region"),
        span_days("order_purchase_timestamp", "order_delivered_customer_date").alias("delivery_days"),
        span_days("order_purchase_timestamp", "order_estimated_delivery_date").alias("estimated_days"),
        late_flag("order_delivered_customer_date", "order_estimated_delivery_date").alias("is_late"),
    )


def enrich_items(items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame,
                 products: DataFrame, translation: DataFrame) -> DataFrame:
    """One row per order line, widened with order, customer region, seller,
    seller region, product and category; unmatched lines keep NULLs.

    Each lookup side must be unique on its key, two NULLs counting as a
    repeat (the job fails otherwise); keys match exactly, NULL matching NULL.
    The category is the English name, else the original, else ``unknown``.
    The lines are read once. One seller may hold a large share of them; the
    null-safe joins leave it to adaptive execution to split such a key.
    """
    oa = guard_unique(orders_analysis(orders, customers).select(
        "order_id", "customer_id", "customer_region", "order_purchase_timestamp"), ["order_id"], "shop_orders")
    sel = guard_unique(sellers.select("seller_id", "seller_state"), ["seller_id"], "sellers")
    prod = guard_unique(products.select("product_id", "product_category_name"), ["product_id"], "products")
    names = guard_unique(translation, ["product_category_name"], "category_translation")
    j = items.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
    for side, key in ((oa, "order_id"), (sel, "seller_id"), (prod, "product_id")):
        j = join_null_safe(j, side, key)
    j = join_null_safe(j, names, "product_category_name")
    return j.select(
        "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value",
        "customer_id", "customer_region", "order_purchase_timestamp", "seller_state",
        state_region("seller_state").alias("seller_region"),
        "product_category_name", "product_category_name_english",
        F.coalesce("product_category_name_english", "product_category_name", F.lit(UNKNOWN)).alias("category"),
    )


# ----------------------------------------------------------------- per order


def items_per_order(items: DataFrame) -> DataFrame:
    """Per order: real line count beside the highest line number."""
    return items.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("real_item_count"), F.max("order_item_id").alias("max_line_number"))


def items_per_order_preview(items: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` orders by id of ``items_per_order`` (a top-k, not a sort)."""
    return items_per_order(items).orderBy("order_id").limit(n)


def payment_sales_reconciliation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order: paid versus sold (line prices plus freight), in exact decimals."""
    money = "decimal(14,2)"
    sold = items.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.sum(cast_or_fail(F.col("price"), money, "order_items.price")).alias("sales_value"),
        F.sum(cast_or_fail(F.col("freight_value"), money, "order_items.freight_value")).alias("freight_value"))
    paid = payments.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.sum(cast_or_fail(F.col("payment_value"), money, "order_payments.payment_value")).alias("payment_value_total"))
    zero = F.lit(0).cast("decimal(24,2)")
    j = sold.join(paid, "order_id", "full")
    out = j.select("order_id", *[F.coalesce(c, zero).cast("decimal(24,2)").alias(c)
                                 for c in ("sales_value", "freight_value", "payment_value_total")])
    diff = (F.col("payment_value_total") - (F.col("sales_value") + F.col("freight_value"))).cast("decimal(25,2)")
    return out.withColumn("difference", diff).withColumn("matches", F.col("difference") == 0)


def shared_keys(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct non-NULL order ids present in both orders and lines."""
    a = orders.select("order_id").where(F.col("order_id").isNotNull())
    b = items.select("order_id").where(F.col("order_id").isNotNull())
    return a.intersect(b)


# ----------------------------------------------------------- distributions


def payment_distribution(payments: DataFrame) -> DataFrame:
    """Payment rows per non-NULL type, largest first (ties by type)."""
    return (payments.where(F.col("payment_type").isNotNull()).groupBy("payment_type")
            .agg(F.count(F.lit(1)).alias("payments"))
            .orderBy(F.desc("payments"), F.asc("payment_type")))


def state_counts(customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Customer rows per customer state and seller rows per seller state,
    stacked, each entity ordered by rows ascending (ties by state)."""
    def per(df: DataFrame, entity: str, col: str) -> DataFrame:
        return (df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("state"))
                .agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(entity).alias("entity"), "state", "rows"))
    return (per(customers, "customer", "customer_state").unionByName(per(sellers, "seller", "seller_state"))
            .orderBy("entity", "rows", "state"))


def region_counts(customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Customers and sellers per macro-region in the fixed report order.

    A region absent on one side counts 0 there; absent on both, NULL in both.
    """
    spark = customers.sparkSession

    def per(df: DataFrame, col: str, name: str) -> DataFrame:
        return (df.select(state_region(col).alias("region")).where(F.col("region").isNotNull())
                .groupBy("region").agg(F.count(F.lit(1)).alias(name)))
    both = align_counts(per(customers, "customer_state", "customers"),
                        per(sellers, "seller_state", "sellers"), "region", "customers", "sellers")
    order = spark.createDataFrame([(r, i) for i, r in enumerate(REGION_REPORT_ORDER)],
                                  "region string, position int")
    return (order.join(both, "region", "left").orderBy("position")
            .select("region", F.col("customers").cast("long"), F.col("sellers").cast("long")))


def freight_pivot(enriched: DataFrame) -> DataFrame:
    """Mean line freight by seller state (rows) and customer region (columns).

    One aggregation with one conditional mean per region, so the five
    columns always exist; an empty cell is NULL.
    """
    lines = enriched.where(F.col("seller_state").isNotNull() & F.col("customer_region").isNotNull())
    return lines.groupBy("seller_state").agg(*[
        F.avg(F.when(F.col("customer_region") == r, F.col("freight_value"))).alias(c)
        for r, c in REGION_COLUMNS.items()])


def review_by_basket_size(items: DataFrame, reviews: DataFrame, min_orders: int = 20) -> DataFrame:
    """Mean of per-order mean review scores by real basket size.

    Only sizes with at least ``min_orders`` orders; unreviewed orders count
    in ``orders`` but not in the mean.
    """
    per_order = items_per_order(items).select("order_id", "real_item_count")
    score = reviews.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.avg(F.col("review_score").cast("double")).alias("score"))
    j = per_order.join(score, "order_id", "left")
    return (j.groupBy("real_item_count")
            .agg(F.count(F.lit(1)).alias("orders"), F.avg("score").alias("average_review_score"))
            .where(F.col("orders") >= min_orders))


def category_metrics(enriched: DataFrame) -> DataFrame:
    """Per category: lines, mean line price and total line price."""
    return enriched.groupBy("category").agg(
        F.count(F.lit(1)).alias("sales_volume"), F.avg("price").alias("average_ticket"),
        F.sum("price").alias("sales_value"))


def top_categories(metrics: DataFrame, by: str, n: int = 10) -> DataFrame:
    """The ``n`` categories with the largest ``by``; ties to the smaller name."""
    order = [F.desc(by), F.asc("category")]
    top = metrics.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "category", "sales_volume", "average_ticket", "sales_value")


def value_histogram(items: DataFrame, bins: int = 60) -> DataFrame:
    """Equal-width bins of line price and freight."""
    return equal_width_histogram(items, {"price": F.col("price"), "freight_value": F.col("freight_value")}, bins)


def log_histogram(items: DataFrame, bins: int = 60) -> DataFrame:
    """Equal-width bins of ln(1 + price) and ln(1 + freight)."""
    return equal_width_histogram(items, {"log1p_price": F.log1p("price"),
                                         "log1p_freight_value": F.log1p("freight_value")}, bins)


# ----------------------------------------------------------------- delivery


def delivered_orders(oa: DataFrame) -> DataFrame:
    """orders_analysis rows with both delivery spans."""
    return oa.where(F.col("delivery_days").isNotNull() & F.col("estimated_days").isNotNull())


def delivery_kpis(oa: DataFrame) -> DataFrame:
    """Count, mean actual and estimated days and percent late, one row."""
    d = delivered_orders(oa)
    return d.agg(F.count(F.lit(1)).alias("orders"),
                 F.avg("delivery_days").alias("average_delivery_days"),
                 F.avg("estimated_days").alias("average_estimated_days"),
                 (F.avg(F.col("is_late").cast("double")) * 100.0).alias("late_pct"))


def _one_row(spark, values: tuple, names: tuple[str, ...]) -> DataFrame:
    schema = T.StructType([T.StructField(n, T.DoubleType()) for n in names])
    return spark.createDataFrame([values], schema)


def delivery_medians(oa: DataFrame, approx: bool = False) -> DataFrame:
    """Median actual and estimated days over delivered orders, one row.

    Exact medians interpolate the two middle values; ``approx`` returns
    values whose rank is within 1/10,000 of the count from the middle.
    """
    d = delivered_orders(oa)
    if approx:
        a, e = approx_quantiles(d, "delivery_days", [0.5])[0][0], approx_quantiles(d, "estimated_days", [0.5])[0][0]
    else:
        q = exact_quantiles_by_column(d, ["delivery_days", "estimated_days"], [0.5])
        a, e = q["delivery_days"][0][0], q["estimated_days"][0][0]
    return _one_row(oa.sparkSession, (a, e), ("median_delivery_days", "median_estimated_days"))


def delivery_density(oa: DataFrame, bins: int = 60) -> DataFrame:
    """60-bin densities of actual and estimated days on their own ranges."""
    d = delivered_orders(oa)
    return equal_width_histogram(d, {"delivery_days": F.col("delivery_days"),
                                     "estimated_days": F.col("estimated_days")}, bins, density=True)


# ------------------------------------------------------------ added reports


def seller_delivery_performance(items: DataFrame, oa: DataFrame) -> DataFrame:
    """Per seller: lines, orders, share of delivered lines that arrived late,
    mean delivery days over delivered lines and mean line freight.

    Measures are line-weighted: an order with three lines of the seller
    counts three times. A line is delivered when its order has both spans.
    The per-seller aggregation combines a hot seller's lines map-side.
    """
    lines = items.where(F.col("seller_id").isNotNull()).select("seller_id", "order_id", "freight_value")
    orders = oa.select("order_id", "delivery_days", "estimated_days", "is_late")
    j = join_null_safe(lines, guard_unique(orders, ["order_id"], "shop_orders"), "order_id")
    delivered = F.col("delivery_days").isNotNull() & F.col("estimated_days").isNotNull()
    return j.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("item_lines"),
        F.count_distinct("order_id").alias("orders"),
        F.count_if(delivered).alias("delivered_lines"),
        F.try_divide(F.count_if(delivered & F.col("is_late")).cast("double") * 100.0,
                     F.count_if(delivered).cast("double")).alias("late_pct"),
        F.avg(F.when(delivered, F.col("delivery_days"))).alias("average_delivery_days"),
        F.avg("freight_value").alias("average_freight"))


def repeat_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per person (customer_unique_id): customer ids held, orders placed and
    first and last parsed purchase time; people without orders have 0.

    Orders reach people through their customer id; a person with several
    ids is a repeat buyer when orders > 1.
    """
    people = customers.where(F.col("customer_unique_id").isNotNull()).select("customer_unique_id", "customer_id")
    placed = parse_order_dates(orders).select("order_id", "customer_id", "order_purchase_timestamp")
    ids = people.groupBy("customer_unique_id").agg(F.count_distinct("customer_id").alias("customer_ids"))
    bought = people.join(placed, "customer_id", "inner").groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"))
    return ids.join(bought, "customer_unique_id", "left").select(
        "customer_unique_id", "customer_ids", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        "first_purchase", "last_purchase")


def customer_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per month of first purchase, how many people buy again in each later month.

    A person is a customer_unique_id with all its customer ids. Orders without
    a readable purchase date or a known customer are left out. Returns
    cohort_month, months_after, cohort_customers and buyers.
    """
    people = customers.select("customer_id", "customer_unique_id").dropna().distinct()
    bought = parse_order_dates(orders).select(
        "customer_id", F.trunc("order_purchase_timestamp", "month").alias("month")).dropna().distinct()
    months = bought.join(people, "customer_id").select("customer_unique_id", "month").distinct()
    cohorts = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_unique_id")))
    after = ((F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month"))
    buyers = cohorts.groupBy("cohort_month", after.alias("months_after")).agg(F.count("*").alias("buyers"))
    size = F.max(F.when(F.col("months_after") == 0, F.col("buyers"))).over(Window.partitionBy("cohort_month"))
    return buyers.select("cohort_month", "months_after", size.alias("cohort_customers"), "buyers")


def zip_locations(geolocation: DataFrame) -> DataFrame:
    """zip_prefix with the median latitude and longitude (``lat``, ``lng``) of its distinct points."""
    lat, lng, prefix = "geolocation_lat", "geolocation_lng", "geolocation_zip_code_prefix"
    return (geolocation.select(prefix, lat, lng).dropna().distinct().groupBy(F.col(prefix).alias("zip_prefix"))
            .agg(F.median(lat).alias("lat"), F.median(lng).alias("lng")))


def great_circle_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Distance of two points given in degrees, on a sphere of the Earth's mean radius."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    half_chord = (F.pow(F.sin((b - a) / 2), 2)
                  + F.cos(a) * F.cos(b) * F.pow(F.sin((F.radians(lng_b) - F.radians(lng_a)) / 2), 2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(half_chord > 1, 1.0).otherwise(half_chord)))


def shipping_distances(items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame,
                       locations: DataFrame) -> DataFrame:
    """Each order line with the distance from its seller to its customer.

    ``locations`` is ``zip_locations``. The distance is NULL where the order,
    the customer, the seller or the location of either is missing.
    """
    def located(people: DataFrame, who: str) -> DataFrame:
        known = people.select(f"{who}_id", F.col(f"{who}_zip_code_prefix").alias("zip_prefix"))
        unique = guard_unique(known.where(F.col(f"{who}_id").isNotNull()), [f"{who}_id"], f"{who}s")
        return unique.join(locations, "zip_prefix").select(
            f"{who}_id", F.col("lat").alias(f"{who}_lat"), F.col("lng").alias(f"{who}_lng"))

    placed = parse_order_dates(orders).where("order_id is not null").select(
        "order_id", "customer_id",
        span_days("order_purchase_timestamp", "order_delivered_customer_date").alias("delivery_days"))
    per_order = guard_unique(placed, ["order_id"], "shop_orders").join(located(customers, "customer"),
                                                                        "customer_id", "left")
    lines = items.select("order_id", "order_item_id", "seller_id", "freight_value")
    return lines.join(per_order, "order_id", "left").join(located(sellers, "seller"), "seller_id", "left").select(
        "order_id", "order_item_id", "customer_id", "seller_id",
        great_circle_km("customer_lat", "customer_lng", "seller_lat", "seller_lng").alias("distance_km"),
        "freight_value", "delivery_days")
