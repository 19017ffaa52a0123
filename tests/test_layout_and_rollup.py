"""The clustered fact and the stored monthly parts of the sales rollup."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mercato.contracts import MODEL_SOURCES
from mercato.plans import layout as L
from mercato.plans import model as M
from mercato.plans import rollup as R
from mercato.sources import read_sources
from tests.compare import diff


@pytest.fixture(scope="module")
def star(spark, data_dir):
    src = read_sources(spark, f"{data_dir}/sf0.01", MODEL_SOURCES)
    return {t: M.build_conformed(t, src).cache() for t in ("fact_sales", "dim_date", "dim_product")} | src


def _rows(df):
    return [tuple(r) for r in df.collect()]


def files_to_read(spark, path: str, column: str, value: str) -> int:
    """Files whose range of values can hold ``value``."""
    ranges = spark.read.parquet(path).groupBy(F.col("_metadata.file_path")).agg(
        F.min(column).alias("low"), F.max(column).alias("high"))
    return ranges.where((F.col("low") <= value) & (F.col("high") >= value)).count()


def test_every_lookup_column_skips_files_and_nothing_is_lost(spark, star, scratch):
    fact = star["fact_sales"].where("order_purchase_timestamp >= '2023-11-01'")
    fact = fact.unionByName(fact.limit(5)).unionByName(fact.limit(3).withColumn("order_purchase_timestamp", F.lit(None).cast("timestamp_ntz")))
    months = L.write_fact_layout(fact, f"{scratch}/curve", rows_per_file=8).collect()
    assert sum(r["rows"] for r in months) == fact.count() and all(r["files"] >= 1 for r in months)
    back = spark.read.parquet(f"{scratch}/curve")
    assert diff(_rows(back.select(*fact.columns)), _rows(fact), fact.columns) is None
    order = ["purchase_month", "order_status", "seller_id", "customer_id", "product_id"]
    (fact.withColumn("purchase_month", F.date_format("order_purchase_timestamp", "yyyy-MM")).repartitionByRange(*order)
     .sortWithinPartitions(*order).write.partitionBy("purchase_month").option("maxRecordsPerFile", 8)
     .parquet(f"{scratch}/sorted"))
    some = fact.orderBy(F.xxhash64("order_id")).limit(12).collect()
    read = {layout: {c: sum(files_to_read(spark, f"{scratch}/{layout}", c, r[c]) for r in some) for c in ("customer_id", "product_id")}
            for layout in ("curve", "sorted")}
    # Sorting by status and seller first leaves the other columns spread over nearly all files.
    assert all(read["curve"][c] < 0.75 * read["sorted"][c] for c in read["curve"]), read


def test_lookups_read_only_files_that_hold_a_value(spark, star, scratch):
    fact = star["fact_sales"]
    L.write_fact_layout(fact, f"{scratch}/fact", rows_per_file=20)
    index = L.index_files(spark, f"{scratch}/fact", "product_id", f"{scratch}/index")
    wanted = fact.select("product_id").distinct().orderBy("product_id").limit(3)
    lines = L.lines_with(spark, f"{scratch}/fact", index, "product_id", wanted.unionByName(wanted))
    assert diff(_rows(lines.select(*fact.columns)), _rows(fact.join(wanted, "product_id", "left_semi").select(*fact.columns)),
                fact.columns) is None
    assert len(lines.inputFiles()) < len(spark.read.parquet(f"{scratch}/fact").inputFiles()) / 10
    assert L.lines_with(spark, f"{scratch}/fact", index, "product_id", wanted.limit(0)).count() == 0


def test_stored_parts_of_two_loads_count_orders_and_buyers_once(spark, star, scratch):
    lines = R.sold_lines(star["fact_sales"], star["dim_date"], star["dim_product"], star["customers"]).cache()
    numbers = [R.numbered(lines, c) for c in ("order_id", "buyer")]
    for name, load in (("first", "month < '2022-06-01'"), ("later", "month >= '2022-06-01'")):
        R.monthly_parts(lines.where(load), *numbers).write.parquet(f"{scratch}/load={name}")
    parts = spark.read.parquet(scratch).drop("load")

    chosen = ["health_beauty", "unknown", *[r[0] for r in lines.select("product_category").distinct().limit(5).collect()]]
    merged = R.merge_parts(parts.where(F.col("product_category").isin(chosen) & F.col("month").between("2022-02-01", "2022-11-01")))
    direct = lines.where(F.col("product_category").isin(chosen) & F.col("month").between("2022-02-01", "2022-11-01")).agg(
        F.count_distinct("order_id"), F.count_distinct("buyer"), F.count(F.lit(1)), F.sum("sales_value"), F.sum("freight_total"))
    assert _rows(merged) == _rows(direct) and merged.first()["orders"] > 0
