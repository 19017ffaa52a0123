"""Runnable streaming jobs: (session, source folder) -> final result.

Each run streams the source table's files from ``<source_dir>`` with a new
checkpoint and output folder below the shared checkpoint root; running the
same query again against the same checkpoint resumes instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.session import work_dir
from mercato.sources import read_source
from mercato.streaming import lines as S
from mercato.streaming import live_fact as V


def source_files(source_dir: str, name: str) -> str:
    """Glob of a source's Parquet files: ``<name>.parquet`` as a file or a folder."""
    return f"{source_dir.rstrip('/')}/{name}.parquet*"


def streaming_line_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    base = work_dir(spark, "stream-lines")
    return S.ingest_lines(spark, source_files(source_dir, "order_items"), f"{base}/order_lines", f"{base}/checkpoint")


def streaming_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    base = work_dir(spark, "stream-daily")
    return S.daily_sales(spark, source_files(source_dir, "order_items"), read_source(spark, source_dir, "shop_orders"),
                         f"{base}/daily_sales_log", f"{base}/checkpoint")


def streaming_review_aggregates(spark: SparkSession, source_dir: str) -> DataFrame:
    base = work_dir(spark, "stream-reviews")
    return S.review_aggregates(spark, source_files(source_dir, "order_reviews"), f"{base}/review_log",
                               f"{base}/checkpoint")


def streaming_fact_load(spark: SparkSession, source_dir: str) -> DataFrame:
    base = work_dir(spark, "stream-fact")
    return S.fact_load(spark, source_files(source_dir, "order_items"), read_source(spark, source_dir, "shop_orders"),
                       read_source(spark, source_dir, "order_payments"), read_source(spark, source_dir, "order_reviews"),
                       f"{base}/order_lines", f"{base}/fact_sales", f"{base}/checkpoint")


def live_sales_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Follow all four sources as streams and return the fact they make."""
    base = work_dir(spark, "live-fact")
    V.follow_sources(spark, {name: source_files(source_dir, name) for name in V.SOURCES}, base)
    return V.live_fact(spark, base)
