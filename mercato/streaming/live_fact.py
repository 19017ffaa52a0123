"""A sales fact that stays current while all of its sources arrive as streams.

Lines are stored once each. What a line takes from its order (the order's own
data, its number of lines, payments and reviews) is kept as running totals per
order, updated by whatever arrives, in any order. A stored line shows the latest
totals of its order. Each arriving row is handled once, so the work grows with
what arrives and not with what is stored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.contracts import FACT_SALES, SOURCE_SCHEMAS
from mercato.functions import parse_timestamp
from mercato.plans import model as M
from mercato.streaming.lines import ingest_lines, latest_per_key, read_stream, run_to_end, write_update_log

SOURCES = ("shop_orders", "order_items", "order_payments", "order_reviews")


def arrivals(sources: dict[str, DataFrame]) -> DataFrame:
    """The rows of all four sources side by side: ``order_id`` and what each source says of the order."""
    attributes = M.order_attributes(sources["shop_orders"])
    parts = [
        attributes.select("order_id", F.struct(*[c for c in attributes.columns if c != "order_id"]).alias("about")),
        sources["order_items"].select("order_id", F.lit(1).alias("line")),
        sources["order_payments"].select("order_id", F.lit(1).alias("payment"), "payment_sequential", "payment_type",
                                         "payment_installments", "payment_value"),
        sources["order_reviews"].select("order_id", F.lit(1).alias("review"), "review_id", "review_score")]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).where(F.col("order_id").isNotNull())


def order_totals(rows: DataFrame) -> DataFrame:
    """One row per order with everything its lines take from it; NULL where nothing came yet."""
    paid, reviewed = F.count("payment") > 0, F.count("review") > 0
    types = F.array_join(F.array_sort(F.collect_set("payment_type")), "|")
    return rows.groupBy("order_id").agg(
        F.max("about").alias("about"), F.count("about").alias("order_rows"), F.count("line").alias("item_count"),
        F.when(paid, F.coalesce(F.sum("payment_value"), F.lit(0.0))).alias("payment_value_total"),
        F.when(paid, F.count("payment_sequential")).alias("payment_count"),
        F.max("payment_installments").alias("payment_installments_max"),
        F.when(F.count("payment_type") > 0, types).alias("payment_types"),
        F.avg(F.col("review_score").cast("double")).alias("review_score_average"),
        F.when(reviewed, F.size(F.collect_set("review_id"))).alias("review_count"))


def totals_schema(spark: SparkSession) -> T.StructType:
    empty = {name: spark.createDataFrame([], SOURCE_SCHEMAS[name]) for name in SOURCES}
    return T.StructType([*order_totals(arrivals(empty)).schema.fields, T.StructField("batch_id", T.LongType())])


def follow_sources(spark: SparkSession, sources: dict[str, str], folder: str, files_per_batch: int | None = None) -> None:
    """Take in whatever has arrived since the last run; ``sources`` names each source's files.

    Both streams go on from their checkpoints in ``folder``, so a stop at any
    point loses nothing and counts nothing twice.
    """
    ingest_lines(spark, sources["order_items"], f"{folder}/lines", f"{folder}/lines-checkpoint", files_per_batch)
    streams = {name: read_stream(spark, name, path, files_per_batch) for name, path in sources.items()}
    run_to_end(order_totals(arrivals(streams)).writeStream.outputMode("update")
               .option("checkpointLocation", f"{folder}/totals-checkpoint")
               .foreachBatch(write_update_log(f"{folder}/totals")))


def live_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The sales fact as of now: one row per line, with the latest totals of its order.

    Copies of a line are stored once and count in ``item_count``. The job fails
    if an order arrived twice in shop_orders.
    """
    totals = latest_per_key(spark, f"{folder}/totals", totals_schema(spark), ["order_id"])
    twice = F.raise_error(F.concat(F.lit("shop_orders: key (order_id) repeats for value "), "order_id"))
    totals = totals.where(F.when(F.col("order_rows") > 1, twice.cast("boolean")).otherwise(F.lit(True)))
    lines = spark.read.schema(SOURCE_SCHEMAS["order_items"]).parquet(f"{folder}/lines").withColumns({
        "shipping_limit_date": parse_timestamp("shipping_limit_date"), "sales_value": F.col("price"),
        "freight_total": F.col("freight_value")})
    return M.conform(lines.join(totals, "order_id", "left").select("*", "about.*"), FACT_SALES)
