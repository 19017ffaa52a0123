"""Runnable jobs: each takes a session and the folder holding the raw
sources (``<name>.parquet``) and returns its result as a DataFrame.

Jobs that write (the star schema, the warehouse, CSV staging, the fact
layout) put their output in a new folder below the cluster's shared
checkpoint folder (``spark.checkpoint.dir``) and return what they read
back or report.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from mercato.contracts import ALL_SOURCES, DIM_DATE, MODEL_SOURCES, STAR_TABLES
from mercato.plans import analysis as A
from mercato.plans import checks as K
from mercato.plans import insights as I
from mercato.plans import layout as L
from mercato.plans import model as M
from mercato.plans import quality as Q
from mercato.plans import rollup as R
from mercato.plans import warehouse as W
from mercato.operators.insert import written_rows_to_insert
from mercato.operators.profile import profile_tables
from mercato.operators.sketches import all_column_sketches, merged_profile
from mercato.session import run_concurrently, work_dir
from mercato.sources import read_source, read_sources, reload_staged, source_shapes, write_csv


def _src(spark: SparkSession, source_dir: str, *names: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    return read_sources(spark, source_dir, names, fmt)


def _enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir, "order_items", "shop_orders", "customers", "sellers", "products",
             "category_translation")
    return A.enrich_items(s["order_items"], s["shop_orders"], s["customers"], s["sellers"],
                          s["products"], s["category_translation"])


def _orders_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir, "shop_orders", "customers")
    return A.orders_analysis(s["shop_orders"], s["customers"])


def _star(spark: SparkSession, source_dir: str) -> M.StarSchema:
    return M.build_star_schema(_src(spark, source_dir, *MODEL_SOURCES))


def _staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` as written once to shared storage, for several readers."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# ------------------------------------------------------------------ sources


def raw_source_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the nine sources by contract and report rows and declared columns."""
    return source_shapes(read_sources(spark, source_dir, ALL_SOURCES))


# -------------------------------------------------------------------- model


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.build_conformed("dim_customer", _src(spark, source_dir, "customers"))


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.build_conformed("dim_product", _src(spark, source_dir, "products", "category_translation"))


def dim_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.build_conformed("dim_seller", _src(spark, source_dir, "sellers"))


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.build_conformed("dim_date", _src(spark, source_dir, "shop_orders"))


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.build_conformed("fact_sales", _src(spark, source_dir, "shop_orders", "order_items",
                                                "order_payments", "order_reviews"))


def payment_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir, "order_payments", "shop_orders")
    return M.payment_fact(s["order_payments"], s["shop_orders"])


def aggregate_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.aggregate_payments(read_source(spark, source_dir, "order_payments"))


def aggregate_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.aggregate_reviews(read_source(spark, source_dir, "order_reviews"))


def order_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.order_metrics(fact_sales(spark, source_dir))


def sales_by_date_category(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir, "shop_orders", "order_items", "order_payments", "order_reviews",
             "products", "category_translation")
    return M.sales_by_date_category(M.build_conformed("fact_sales", s), M.build_conformed("dim_date", s),
                                    M.build_conformed("dim_product", s))


def grain_check(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir, "shop_orders", "order_items", "order_payments", "order_reviews")
    return K.grain_check(s["order_items"], M.build_conformed("fact_sales", s))


# --------------------------------------------------------------- constraints


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return K.check_not_null(_star(spark, source_dir).wide)


def check_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    return K.check_rules(_star(spark, source_dir).wide)


def check_types(spark: SparkSession, source_dir: str) -> DataFrame:
    return K.check_types(_star(spark, source_dir).wide)


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return K.check_unique(_star(spark, source_dir).wide)


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return K.check_foreign_keys(_star(spark, source_dir).wide)


def orphan_fact_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir, "shop_orders", "order_items", "order_payments", "order_reviews",
             "products", "category_translation")
    return K.orphan_fact_rows(M.build_conformed("fact_sales", s), M.build_conformed("dim_product", s))


def load_violation_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """All five constraint reports over one staged copy of the star schema."""
    staged = W.stage_star(_star(spark, source_dir), work_dir(spark, "violations") + "/stage")
    return K.load_violation_summary(staged.wide)


# ------------------------------------------------------------------ analysis


def orders_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    return _orders_analysis(spark, source_dir)


def enrich_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return _enriched(spark, source_dir)


def items_per_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.items_per_order(read_source(spark, source_dir, "order_items"))


def items_per_order_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.items_per_order_preview(read_source(spark, source_dir, "order_items"))


def payment_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.payment_distribution(read_source(spark, source_dir, "order_payments"))


def state_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir, "customers", "sellers")
    return A.state_counts(s["customers"], s["sellers"])


def region_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir, "customers", "sellers")
    return A.region_counts(s["customers"], s["sellers"])


def freight_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.freight_pivot(_enriched(spark, source_dir))


def review_by_basket_size(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir, "order_items", "order_reviews")
    return A.review_by_basket_size(s["order_items"], s["order_reviews"])


def delivery_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.delivery_kpis(_orders_analysis(spark, source_dir))


def delivery_medians(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.delivery_medians(_orders_analysis(spark, source_dir))


def approx_delivery_medians(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.delivery_medians(_orders_analysis(spark, source_dir), approx=True)


def delivery_density(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.delivery_density(_orders_analysis(spark, source_dir))


def category_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.category_metrics(_enriched(spark, source_dir))


def top_categories_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.top_categories(A.category_metrics(_enriched(spark, source_dir)), "sales_volume")


def top_categories_ticket(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.top_categories(A.category_metrics(_enriched(spark, source_dir)), "average_ticket")


def value_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.value_histogram(read_source(spark, source_dir, "order_items"))


def log_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.log_histogram(read_source(spark, source_dir, "order_items"))


def payment_sales_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir, "order_items", "order_payments")
    return A.payment_sales_reconciliation(s["order_items"], s["order_payments"])


def shared_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir, "shop_orders", "order_items")
    return A.shared_keys(s["shop_orders"], s["order_items"])


# ------------------------------------------------------------------- quality


def profile_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.profile_table(read_sources(spark, source_dir, ALL_SOURCES))


def approx_profile_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.approx_profile_table(read_sources(spark, source_dir, ALL_SOURCES))


def key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.key_check(read_sources(spark, source_dir, ALL_SOURCES))


def relationship_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.relationship_cardinality(read_sources(spark, source_dir, MODEL_SOURCES))


def fanout_risk_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir, "order_items", "order_payments")
    return Q.fanout_risk_detail(s["order_items"], s["order_payments"])


def fanout_risk_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.fanout_risk_summary(fanout_risk_detail(spark, source_dir))


def null_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.null_report(profile_table(spark, source_dir))


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.exact_duplicates(read_sources(spark, source_dir, ALL_SOURCES))


def date_order_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.date_order_checks(read_source(spark, source_dir, "shop_orders"))


def iqr_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.iqr_outliers(read_source(spark, source_dir, "order_items"))


def approx_iqr_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.iqr_outliers(read_source(spark, source_dir, "order_items"), approx=True)


# ----------------------------------------------------------------- warehouse


def star_schema_transform(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build, grain-check and write the five tables; report their rows."""
    base = work_dir(spark, "star")
    _, report = W.publish_star(_src(spark, source_dir, *MODEL_SOURCES), f"{base}/stage", f"{base}/processed")
    return report


def create_warehouse_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create a new warehouse's model and report which objects existed."""
    return W.create_warehouse_model(spark, W.Warehouse.fresh(work_dir(spark, "warehouse")))


def warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the star schema into a new warehouse; report inserted and skipped rows."""
    base = work_dir(spark, "load")
    staged = W.stage_star(_star(spark, source_dir), f"{base}/stage")
    return W.warehouse_load(spark, W.Warehouse.fresh(base), staged)


def post_load_controls(spark: SparkSession, source_dir: str) -> DataFrame:
    base = work_dir(spark, "controls")
    wh = W.Warehouse.fresh(base)
    W.warehouse_load(spark, wh, W.stage_star(_star(spark, source_dir), f"{base}/stage"))
    return W.post_load_controls(spark, wh)


def etl_end_to_end(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw sources to a loaded warehouse: transform, ensure model, load."""
    base = work_dir(spark, "etl")
    wh = W.Warehouse.fresh(base)
    return run_etl(spark, source_dir, wh, base)


def run_etl(spark: SparkSession, source_dir: str, wh: W.Warehouse, base: str, fmt: str = "parquet") -> DataFrame:
    """Transform, create the model if missing, load; safe to rerun on ``wh``.

    ``fmt`` is the sources' format, ``parquet`` or ``csv``.

    Each stage runs only if the previous one succeeded. The transform is
    deterministic and the load inserts only absent keys, so a rerun after a
    stop at any point completes the load without duplicates.
    """
    staged, _ = W.publish_star(_src(spark, source_dir, *MODEL_SOURCES, fmt=fmt), f"{base}/stage", f"{base}/processed")
    W.create_warehouse_model(spark, wh)
    W.warehouse_load(spark, wh, staged)
    return W.warehouse_object_counts(spark, wh)


def profiled_etl(spark: SparkSession, source_dir: str, wh: W.Warehouse, base: str, fmt: str = "parquet") -> DataFrame:
    """``run_etl``, then rows, NULLs and distinct values per column of all
    sources as read and of the stored tables."""
    run_etl(spark, source_dir, wh, base, fmt)
    tables = _src(spark, source_dir, *ALL_SOURCES, fmt=fmt) | {t: spark.table(wh.table(t)) for t in STAR_TABLES}
    return profile_tables(tables).select("table_name", "column_name", "rows", "null_count", "unique_count")


def staged_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.export_csv(_star(spark, source_dir).tables, work_dir(spark, "csv") + "/processed")


def staged_table_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage dim_date as CSV, then re-read it by the warehouse column list."""
    path = work_dir(spark, "reload") + "/dim_date"
    write_csv(dim_date(spark, source_dir), path)
    return reload_staged(spark, path, DIM_DATE.schema, "dim_date")


def fact_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the sales fact for lookups and list its months."""
    fact = _staged(fact_sales(spark, source_dir), "unclustered-fact")
    return L.write_fact_layout(fact, work_dir(spark, "layout") + "/fact_sales")


def sales_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per year, quarter and month from stored monthly parts."""
    s = _src(spark, source_dir, *MODEL_SOURCES)
    lines = _staged(R.sold_lines(*[M.build_conformed(t, s) for t in ("fact_sales", "dim_date", "dim_product")],
                                 s["customers"]), "sold-lines")
    numbers = run_concurrently({c: (lambda c=c: R.numbered(lines, c)) for c in ("order_id", "buyer")})
    return R.sales_rollup(_staged(R.monthly_parts(lines, numbers["order_id"], numbers["buyer"]), "monthly-parts"))


def insert_if_absent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append order lines to a new, empty line table with insert-if-absent
    on (order_id, order_item_id); return the stored table."""
    items = read_source(spark, source_dir, "order_items")
    path = work_dir(spark, "lines") + "/order_lines"
    spark.createDataFrame([], items.schema).write.mode("overwrite").parquet(path)
    append_if_absent(spark, path, items, [["order_id", "order_item_id"]])
    return spark.read.parquet(path)


def one_to_one_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store reviews so that each order has one review and each review one order.

    Earlier reviews win; a review whose id or order is taken is skipped and
    leaves its other key free. Returns the stored reviews.
    """
    reviews = read_source(spark, source_dir, "order_reviews")
    path = work_dir(spark, "reviews") + "/one_to_one"
    spark.createDataFrame([], reviews.schema).write.parquet(path)
    append_if_absent(spark, path, reviews, [["review_id"], ["order_id"]],
                     ["review_creation_date", "review_id", "order_id"])
    return spark.read.schema(reviews.schema).parquet(path)


def append_if_absent(spark: SparkSession, path: str, batch: DataFrame, unique_keys: list[list[str]],
                     first_by: Sequence[str] = ()) -> int:
    """Append to the Parquet table at ``path`` the batch rows whose keys are
    absent; returns the number of rows inserted. Rows come in the order of the
    columns ``first_by``, then of all others."""
    stored = spark.read.parquet(path)
    order = list(dict.fromkeys([*first_by, *batch.columns]))
    obs = Observation(f"append_{uuid.uuid4().hex[:6]}")
    (written_rows_to_insert(stored, batch, unique_keys, order).observe(obs, F.count(F.lit(1)).alias("rows"))
     .write.mode("append").parquet(path))
    return int(obs.get.get("rows", 0))


# ------------------------------------------------------------ whole reports


def _write_reports(spark: SparkSession, reports: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each report as a Parquet table (concurrent jobs); return
    report_name, rows and path."""
    rows = run_concurrently({
        name: (lambda name=name, df=df: W.write_observed(
            df, lambda d: d.write.mode("overwrite").parquet(f"{out_dir}/{name}")))
        for name, df in reports.items()})
    index = [(name, int(rows[name]), f"{out_dir}/{name}") for name in reports]
    return spark.createDataFrame(index, "report_name string, rows long, path string")


def sales_logistics_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sales and logistics report in one run.

    The two enrichments (orders and order lines) are computed once and
    written; all reports then read those copies. Returns one row per
    report with its row count and location.
    """
    base = work_dir(spark, "sales-report")
    s = _src(spark, source_dir, *MODEL_SOURCES)
    run_concurrently({
        "orders": lambda: A.orders_analysis(s["shop_orders"], s["customers"]).write.parquet(
            f"{base}/stage/orders_analysis"),
        "items": lambda: A.enrich_items(s["order_items"], s["shop_orders"], s["customers"], s["sellers"],
                                        s["products"], s["category_translation"]).write.parquet(
            f"{base}/stage/items_analysis"),
    })
    oa = spark.read.parquet(f"{base}/stage/orders_analysis")
    items = spark.read.parquet(f"{base}/stage/items_analysis")
    metrics = A.category_metrics(items)
    reports = {
        "items_per_order": A.items_per_order(s["order_items"]),
        "items_per_order_preview": A.items_per_order_preview(s["order_items"]),
        "value_histogram": A.value_histogram(s["order_items"]),
        "log_histogram": A.log_histogram(s["order_items"]),
        "payment_distribution": A.payment_distribution(s["order_payments"]),
        "state_counts": A.state_counts(s["customers"], s["sellers"]),
        "region_counts": A.region_counts(s["customers"], s["sellers"]),
        "freight_pivot": A.freight_pivot(items),
        "review_by_basket_size": A.review_by_basket_size(s["order_items"], s["order_reviews"]),
        "delivery_kpis": A.delivery_kpis(oa),
        "delivery_medians": A.delivery_medians(oa),
        "delivery_density": A.delivery_density(oa),
        "category_metrics": metrics,
        "top_categories_volume": A.top_categories(metrics, "sales_volume"),
        "top_categories_ticket": A.top_categories(metrics, "average_ticket"),
        "payment_sales_reconciliation": A.payment_sales_reconciliation(s["order_items"], s["order_payments"]),
    }
    return _write_reports(spark, reports, f"{base}/reports")


def quality_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """The full data-quality audit of the nine sources in one run.

    The profile is written once and the NULL report reads it; the fan-out
    summary reads the written detail. Returns one row per report with its
    row count and location.
    """
    base = work_dir(spark, "quality-audit")
    t = read_sources(spark, source_dir, ALL_SOURCES)
    index = _write_reports(spark, {"profile_table": Q.profile_table(t),
                                   "fanout_risk_detail": Q.fanout_risk_detail(t["order_items"], t["order_payments"])},
                           f"{base}/reports")
    profile = spark.read.parquet(f"{base}/reports/profile_table")
    detail = spark.read.parquet(f"{base}/reports/fanout_risk_detail")
    reports = {
        "key_check": Q.key_check(t),
        "relationship_cardinality": Q.relationship_cardinality(t),
        "fanout_risk_summary": Q.fanout_risk_summary(detail),
        "null_report": Q.null_report(profile),
        "exact_duplicates": Q.exact_duplicates(t),
        "date_order_checks": Q.date_order_checks(t["shop_orders"]),
        "iqr_outliers": Q.iqr_outliers(t["order_items"]),
    }
    return index.unionByName(_write_reports(spark, reports, f"{base}/reports"))


def seller_delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-seller lines, orders, late share, delivery days and freight."""
    s = _src(spark, source_dir, "order_items", "shop_orders", "customers")
    return A.seller_delivery_performance(s["order_items"], A.orders_analysis(s["shop_orders"], s["customers"]))


def repeat_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-person customer ids, orders and first and last purchase."""
    s = _src(spark, source_dir, "customers", "shop_orders")
    return A.repeat_customers(s["customers"], s["shop_orders"])


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers per month of first purchase and months since then."""
    s = _src(spark, source_dir, "shop_orders", "customers")
    return A.customer_retention(s["shop_orders"], s["customers"])


def shipping_distances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with their shipping distance; the zip prefixes' locations are written as a table."""
    s = _src(spark, source_dir, "order_items", "shop_orders", "customers", "sellers", "geolocation")
    path = work_dir(spark, "zip-locations")
    A.zip_locations(s["geolocation"]).write.parquet(path)
    return A.shipping_distances(s["order_items"], s["shop_orders"], s["customers"], s["sellers"],
                                spark.read.parquet(path))


# ---------------------------------------------------------------- insights


def order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    orders = read_source(spark, source_dir, "shop_orders")
    return I.order_backlog(orders, M.build_conformed("dim_date", {"shop_orders": orders}))


def customer_address_history(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir, "customers", "shop_orders")
    return I.customer_address_history(s["customers"], s["shop_orders"])


def cross_selling(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.cross_selling(_enriched(spark, source_dir), read_source(spark, source_dir, "customers"))


def clean_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir, "customers", "sellers", "geolocation")
    return I.clean_cities(s["customers"], s["sellers"], s["geolocation"])


def review_words(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.review_words(read_source(spark, source_dir, "order_reviews"))


def stored_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store sketches of every source's columns and profile the sources from these alone."""
    return merged_profile(_staged(all_column_sketches(read_sources(spark, source_dir, ALL_SOURCES), "first"), "column-sketches"))
