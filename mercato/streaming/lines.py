"""Streaming line ingest, daily sales, review aggregates and fact load.

Every query keeps a checkpoint, so a stopped job restarts where it left
off. Aggregates are stateful streaming aggregations written in update mode
to an update log: one folder per micro-batch, rewritten whole if the batch
is replayed after a failure. The newest row per key of that log is the
running result, the same for any batching and across restarts.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.contracts import FACT_SALES, SOURCE_SCHEMAS
from mercato.functions import parse_timestamp
from mercato.operators.insert import rows_to_insert
from mercato.operators.joins import guard_unique
from mercato.plans import model as M

LINE_KEY = ["order_id", "order_item_id"]


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in cols])


DAILY_SALES_LOG = _struct(("purchase_date", T.DateType()), ("item_lines", T.LongType()),
                          ("sales_value", T.DoubleType()), ("freight_value", T.DoubleType()),
                          ("batch_id", T.LongType()))
REVIEW_LOG = _struct(("order_id", T.StringType()), ("review_id", T.StringType()), ("score_sum", T.LongType()),
                     ("score_n", T.LongType()), ("batch_id", T.LongType()))


def read_stream(spark: SparkSession, name: str, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A raw source as a stream of Parquet files, bound by name to its declared schema.

    ``path`` is a folder or a glob; new files arriving there are picked up
    by later micro-batches, ``files_per_batch`` at a time.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def run_to_end(writer) -> None:
    """Process everything available now, then stop (restartable from the checkpoint)."""
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet folder with a known schema; empty if nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def write_update_log(path: str):
    """A batch writer that keeps each batch's updates in a folder of its own, so a repeated batch replaces itself."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def latest_per_key(spark: SparkSession, path: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The newest row per key of an update log written by a streaming aggregate."""
    values = [f.name for f in schema.fields if f.name not in keys and f.name != "batch_id"]
    log = _read(spark, path, schema)
    return (log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("__v"))
            .select(*keys, *[F.col(f"__v.{v}").alias(v) for v in values]))


# ---------------------------------------------------------------- queries


def ingest_lines(spark: SparkSession, source: str, table: str, checkpoint: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """Append order lines to an append-only line table, each line key once.

    Streaming de-duplication keeps the seen keys in the state store; the
    file sink commits each micro-batch exactly once, so restarts from the
    checkpoint neither lose nor repeat a key. Rows with a NULL key part are
    left out. Returns the line table.
    """
    lines = read_stream(spark, "order_items", source, files_per_batch)
    keyed = lines.where(F.col("order_id").isNotNull() & F.col("order_item_id").isNotNull())
    run_to_end(keyed.dropDuplicates(LINE_KEY).writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).option("path", table))
    return _read(spark, table, SOURCE_SCHEMAS["order_items"])


def purchase_dates(orders: DataFrame) -> DataFrame:
    """order_id and the purchase calendar date of each order (unique per order)."""
    o = guard_unique(orders.select("order_id", "order_purchase_timestamp"), ["order_id"], "shop_orders")
    return o.select("order_id", F.to_date(parse_timestamp("order_purchase_timestamp")).alias("purchase_date"))


def daily_sales(spark: SparkSession, source: str, orders: DataFrame, log: str, checkpoint: str,
                files_per_batch: int | None = None) -> DataFrame:
    """Running lines, line price and freight per purchase date.

    Streamed lines join their order (a static table) for the purchase date;
    lines without an order or with an unparsable date are left out. State
    holds one row per day.
    """
    lines = read_stream(spark, "order_items", source, files_per_batch)
    dated = lines.join(purchase_dates(orders), "order_id", "inner").where(F.col("purchase_date").isNotNull())
    agg = dated.groupBy("purchase_date").agg(
        F.count(F.lit(1)).alias("item_lines"), F.sum("price").alias("sales_value"),
        F.sum("freight_value").alias("freight_value"))
    run_to_end(agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(write_update_log(log)))
    return latest_per_key(spark, log, DAILY_SALES_LOG, ["purchase_date"])


def review_aggregates(spark: SparkSession, source: str, log: str, checkpoint: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Per order: mean review score over its rows and distinct review ids.

    State is kept per (order, review id): a score sum and count. The
    per-order result adds those up, so no per-order set of ids is ever
    collected and an order with many reviews is aggregated in parts.
    """
    reviews = read_stream(spark, "order_reviews", source, files_per_batch).where(F.col("order_id").isNotNull())
    agg = reviews.groupBy("order_id", "review_id").agg(
        F.sum("review_score").cast("long").alias("score_sum"), F.count("review_score").alias("score_n"))
    run_to_end(agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(write_update_log(log)))
    per_pair = latest_per_key(spark, log, REVIEW_LOG, ["order_id", "review_id"])
    return per_pair.groupBy("order_id").agg(
        F.try_divide(F.sum("score_sum").cast("double"), F.sum("score_n").cast("double"))
        .alias("review_score_average"),
        F.count("review_id").alias("review_count"))


def fact_load(spark: SparkSession, source: str, orders: DataFrame, payments: DataFrame, reviews: DataFrame,
              lines_table: str, fact_table: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Append fact rows as order lines arrive; stored fact rows never change.

    Each micro-batch N appends its lines with new keys to the line table,
    builds their fact rows from orders, payments and reviews as they stand
    then (line counts over all lines stored so far) and appends them to the
    fact table. Both tables are partitioned by batch; a replayed batch
    rewrites only its own partition and compares against earlier batches.
    """
    line_schema = T.StructType(SOURCE_SCHEMAS["order_items"].fields + [T.StructField("batch_id", T.LongType())])
    fact_schema = T.StructType(FACT_SALES.schema.fields + [T.StructField("batch_id", T.LongType())])
    order = list(SOURCE_SCHEMAS["order_items"].names)

    def load(batch: DataFrame, batch_id: int) -> None:
        batch = batch.where(F.col("order_id").isNotNull() & F.col("order_item_id").isNotNull())
        before = _read(spark, lines_table, line_schema).where(F.col("batch_id") < batch_id).drop("batch_id")
        part = f"{lines_table}/batch_id={batch_id}"
        rows_to_insert(before, batch, [LINE_KEY], order).write.mode("overwrite").parquet(part)
        new = spark.read.schema(SOURCE_SCHEMAS["order_items"]).parquet(part)
        lines_now = before.unionByName(new)
        touched = lines_now.join(new.select("order_id").distinct(), "order_id", "left_semi")
        fact = M.conform(M.build_fact_sales(orders, touched, payments, reviews), FACT_SALES)
        fresh = fact.join(new.select(*LINE_KEY), LINE_KEY, "left_semi").select(*FACT_SALES.column_names)
        fresh.write.mode("overwrite").parquet(f"{fact_table}/batch_id={batch_id}")

    run_to_end(read_stream(spark, "order_items", source, files_per_batch).writeStream
         .option("checkpointLocation", checkpoint).foreachBatch(load))
    return _read(spark, fact_table, fact_schema).drop("batch_id")
