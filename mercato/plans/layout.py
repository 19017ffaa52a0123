"""The sales fact as files that lookups by customer, product, seller or status can skip.

Files are partitioned by purchase month. Within a month, lines follow a curve
through all four columns at once, so that each file covers a small range of
every one of them. A small index says which files hold a value at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.session import run_concurrently

CLUSTERED = ("customer_id", "product_id", "seller_id", "order_status")
# Ranges that a column's values are cut into, and values drawn to find the cuts.
BITS = 6
SAMPLE = 4096


def value_cuts(fact: DataFrame, columns: tuple[str, ...] = CLUSTERED) -> dict[str, list[str]]:
    """For each column up to 63 values that cut it into ranges of about as many lines.

    They come from a sample of lines, chosen by a hash so that it is the same
    each time. Unlucky cuts cost some skipping, never a result.
    """
    count = 1 << BITS

    def cuts(column: str) -> list[str]:
        drawn = fact.where(F.col(column).isNotNull()).orderBy(F.xxhash64("order_id", "order_item_id")).limit(SAMPLE)
        values = sorted(r[0] for r in drawn.select(column).collect())
        return sorted({values[i * len(values) // count] for i in range(1, count)}) if values else []

    return run_concurrently({c: (lambda c=c: cuts(c)) for c in columns})


def curve_position(cuts: dict[str, list[str]]) -> Column:
    """The place on the curve: the bits of the columns' range numbers taken in turns."""
    place = F.lit(0).cast("long")
    for i, (column, values) in enumerate(cuts.items()):
        at = F.size(F.filter(F.array(*map(F.lit, values)).cast("array<string>"), lambda c: c <= F.col(column)))
        for bit in range(BITS):
            place = place.bitwiseOR(F.shiftleft(F.shiftright(at.cast("long"), bit).bitwiseAND(F.lit(1).cast("long")),
                                                bit * len(cuts) + i))
    return place


def write_fact_layout(fact: DataFrame, path: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Write the fact by purchase month, clustered for lookups; content stays the same.

    Returns purchase_month, rows and the number of files written.
    """
    spark = fact.sparkSession
    month = F.date_format("order_purchase_timestamp", "yyyy-MM")
    laid = fact.withColumns({"purchase_month": month, "__place": curve_position(value_cuts(fact))})
    writer = (laid.repartitionByRange("purchase_month", "__place").sortWithinPartitions("purchase_month", "__place")
              .drop("__place").write.mode("overwrite").partitionBy("purchase_month")
              .option("maxRecordsPerFile", rows_per_file))
    for column in CLUSTERED[:3]:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
    writer.parquet(path)
    back = spark.read.parquet(path).select("purchase_month", F.col("_metadata.file_path").alias("file"))
    return back.groupBy("purchase_month").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("file").alias("files"))


def index_files(spark: SparkSession, path: str, column: str, index: str) -> DataFrame:
    """Write which files below ``path`` hold each value of ``column``: value, file."""
    (spark.read.parquet(path).select(F.col(column).alias("value"), F.col("_metadata.file_path").alias("file"))
     .distinct().repartitionByRange("value").sortWithinPartitions("value").write.parquet(index))
    return spark.read.parquet(index)


def lines_with(spark: SparkSession, path: str, index: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """The stored lines whose ``column`` is one of ``values`` (one column), reading only files that hold any.

    Repeated values change nothing. Only file names reach the driver.
    """
    wanted = values.toDF("value").distinct()
    files = [r["file"] for r in index.join(wanted, "value", "left_semi").select("file").distinct().collect()]
    whole = spark.read.parquet(path)
    found = spark.read.option("basePath", path).schema(whole.schema).parquet(*files) if files else whole.limit(0)
    return found.join(wanted, F.col(column) == F.col("value"), "left_semi")


def recalled_orders(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Per product and order among ``lines``: distinct pieces, the order's state and its buyer's place."""
    orders = lines.groupBy("product_id", "order_id").agg(
        F.count_distinct("order_item_id").alias("pieces"), F.min("customer_id").alias("customer_id"),
        F.min("order_status").alias("order_status"), F.min("order_purchase_timestamp").alias("order_purchase_timestamp"))
    return orders.join(customers, "customer_id", "left").select(
        "product_id", "order_id", "pieces", "order_status", "order_purchase_timestamp", "customer_unique_id",
        "customer_zip_code_prefix", "customer_city", "customer_state")
