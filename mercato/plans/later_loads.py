"""Loads into a warehouse that already holds data.

A later export numbers its customers, products and sellers from 1 again, so
its surrogate keys are first brought in line with the stored ones. Orders that
went on since the last load are brought up to date by a refresh of the fact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.contracts import FACT_SALES, STAR_TABLES
from mercato.operators.insert import rows_to_insert
from mercato.operators.keys import extend_dense_keys
from mercato.plans.model import StarSchema, build_conformed, conform
from mercato.plans.warehouse import (
    REPLACED, Warehouse, add_load, create_warehouse_model, load_folder, new_load, publish_version, published_loads, read_back_csv,
    stage_star, warehouse_load,
)
from mercato.session import work_dir
from mercato.sources import SourceError

# Dimensions with a surrogate key: table -> (natural id, key).
NUMBERED = {"dim_customer": ("customer_id", "customer_key"), "dim_product": ("product_id", "product_key"),
            "dim_seller": ("seller_id", "seller_key")}

# The sources that the fact is computed from, and the name under which orders' digests are stored.
FACT_SOURCES = ("shop_orders", "order_items", "order_payments", "order_reviews")
DIGESTS = "order_digests"


def keep_stored_keys(spark: SparkSession, wh: Warehouse, star: StarSchema) -> StarSchema:
    """``star`` with the warehouse's surrogate keys.

    Stored ids take their stored key; new ids are numbered after the stored
    maximum, in id order among new ids only. A NULL id keeps key 0.
    """
    wide = dict(star.wide)
    for name, (natural, key) in NUMBERED.items():
        keys = extend_dense_keys(spark.table(wh.table(name)), wide[name], natural, key)
        wide[name] = (wide[name].drop(key).join(keys, natural, "left")
                      .withColumn(key, F.coalesce(key, F.lit(0))).select(*STAR_TABLES[name].column_names))
    return StarSchema(wide, {n: conform(df, STAR_TABLES[n]) for n, df in wide.items()})


def mark_stored_lines(fact: DataFrame, stored: DataFrame) -> DataFrame:
    """``fact`` with ``stored``: whether the line is among those of ``stored``.

    A fact that lies by order_id stays where it is: the stored numbers of an
    order's lines, which are small integers, come to it as one row.
    """
    numbers = stored.groupBy("order_id").agg(F.collect_set("order_item_id").alias("__numbers"))
    known = F.array_contains("__numbers", F.col("order_item_id").try_cast("smallint"))
    return fact.join(numbers, "order_id", "left").withColumn("stored", F.coalesce(known, F.lit(False))).drop("__numbers")


def load_later_export(spark: SparkSession, wh: Warehouse, star: StarSchema) -> DataFrame:
    """Load a newer export: stored rows and keys stay, everything new is added.

    The result is that of ``warehouse_load``, whose checks apply as well. The
    surrogate keys of ``star`` aren't used, so it need not be numbered. Rows meet
    the stored ones once, before they are staged: new ids then have keys above
    the stored maximum, and fact lines are marked.
    """
    create_warehouse_model(spark, wh)
    top = {name: spark.table(wh.table(name)).agg(F.max(key)).first()[0] or 0 for name, (_, key) in NUMBERED.items()}
    keyed = keep_stored_keys(spark, wh, star)
    keyed.wide["fact_sales"] = mark_stored_lines(keyed.wide["fact_sales"], spark.table(wh.table("fact_sales")))
    staged = stage_star(keyed, work_dir(spark, "later-load"))
    staged.absent = {name: staged.tables[name].where(F.col(key) > top[name]) for name, (_, key) in NUMBERED.items()}
    staged.absent["fact_sales"] = conform(staged.wide["fact_sales"].where("NOT stored"), FACT_SALES)
    return warehouse_load(spark, wh, staged)


def stored_line_keys(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Each stored order line with the surrogate keys of its customer, product and seller."""
    lines = spark.table(wh.table("fact_sales"))
    for name, (natural, key) in NUMBERED.items():
        lines = lines.join(spark.table(wh.table(name)).select(natural, key), natural, "left")
    return lines.select("order_id", "order_item_id", *[key for _, key in NUMBERED.values()])


def read_staged_star(spark: SparkSession, folder: str) -> StarSchema:
    """The star tables from the CSV folders ``<folder>/<table>``.

    Columns bind by header name. Missing tables, or missing columns of a
    table, fail the job and are named.
    """
    tables, missing = {}, []
    for name, table in STAR_TABLES.items():
        try:
            tables[name] = read_back_csv(spark, f"{folder}/{name}", table.schema, name)
        except AnalysisException as error:
            if "PATH_NOT_FOUND" not in str(error):
                raise
            missing.append(name)
    if missing:
        raise SourceError(f"missing staged tables in {folder}: {', '.join(missing)}")
    return StarSchema(tables, tables)


def load_staged_star(spark: SparkSession, wh: Warehouse, folder: str) -> DataFrame:
    """Load star tables staged as CSV, without the raw sources; reports like ``warehouse_load``."""
    staged = stage_star(read_staged_star(spark, folder), work_dir(spark, "staged-load"))
    return warehouse_load(spark, wh, staged)


def order_digests(src: dict[str, DataFrame]) -> DataFrame:
    """(order_id, digest): a number that changes with any row of any source that belongs to the order."""
    rows = [src[name].select("order_id", F.xxhash64(F.lit(name), *[F.col(c) for c in src[name].columns]).alias("row"))
            for name in FACT_SOURCES]
    # A sum tells repeated rows apart, wherever they lie.
    return reduce(DataFrame.unionByName, rows).where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.sum(F.col("row").cast("decimal(38,0)")).alias("digest"))


def stored_digests(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The latest digest of every order that a refresh has seen."""
    folders = [load_folder(wh, load, DIGESTS) for load in published_loads(spark, wh)[1].get(DIGESTS, [])]
    schema = "order_id string, digest decimal(38,0), load string"
    seen = spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
    return seen.groupBy("order_id").agg(F.max_by("digest", "load").alias("digest"))


def row_digest(columns: list[str]) -> Column:
    """128 bits that tell rows apart, also by which of their values are NULL."""
    values = [F.col(c) for c in columns] + [F.col(c).isNull() for c in columns]
    return F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b"))


def refresh_fact(spark: SparkSession, wh: Warehouse, src: dict[str, DataFrame]) -> DataFrame:
    """Bring the stored fact up to date with a newer export of its sources.

    Only orders with a changed row in any source are computed anew. Their new
    lines are inserted and those that differ in any column (two NULLs are
    equal) take the place of the stored ones; nothing else is written. Copies
    of a line count once. The changes are published as the warehouse's next
    version, so a stop leaves the old fact or the new one, and the old one stays
    readable. Returns every line stored afterwards with ``change``: inserted,
    updated, unchanged.
    """
    columns, line = FACT_SALES.column_names, ["order_id", "order_item_id"]
    load, loads = new_load(spark, wh)
    digests, changes = load_folder(wh, load, DIGESTS), load_folder(wh, load, "fact_sales")
    known = stored_digests(spark, wh).withColumnRenamed("digest", "known")
    (order_digests(src).join(known, "order_id", "left").where(~F.col("digest").eqNullSafe(F.col("known")))
     .select("order_id", "digest", F.lit(load).alias("load")).write.parquet(digests))
    touched = spark.read.schema("order_id string").parquet(digests)

    part = {name: src[name].join(touched, "order_id", "left_semi").select(*src[name].columns) for name in FACT_SOURCES}
    fresh = rows_to_insert(None, build_conformed("fact_sales", part), [line], columns)
    # Of a stored line, only its key and digest have to meet the new one.
    old = (spark.table(wh.table("fact_sales")).select(*line, row_digest(columns).alias("old"))
           .join(touched, "order_id", "left_semi"))
    (fresh.join(old, line, "left").where(~F.col("old").eqNullSafe(row_digest(columns)))
     .select(*columns, F.col("old").isNotNull().alias("replaces")).write.parquet(changes))
    changed = spark.read.schema("order_id string, order_item_id smallint, replaces boolean").parquet(changes)
    if touched.limit(1).count():
        changed.where("replaces").select(*line, F.lit(load).alias("load")).write.insertInto(wh.table(REPLACED))
        add_load(spark, wh, load, "fact_sales")
        publish_version(spark, wh, loads | {"fact_sales": [*loads["fact_sales"], load], DIGESTS: [*loads.get(DIGESTS, []), load]})
    kind = F.when(F.col("replaces"), "updated").when(~F.col("replaces"), "inserted").otherwise("unchanged")
    return spark.table(wh.table("fact_sales")).join(changed, line, "left").withColumn("change", kind).select("change", *columns)
