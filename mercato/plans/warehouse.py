"""Publishing the star schema: staged tables, the warehouse model, the load.

The warehouse is a catalog namespace of Parquet files at a shared location.
Parquet has no constraints or multi-table transactions, so a load validates
everything first and writes its rows for all tables to a folder of its own.
One small record then names the loads that make up each table in the new
version. Everyone reads the tables through that record: they see all of a
load or nothing of it, and earlier versions stay readable. A load stopped
half-way has published nothing; running it again starts afresh. One load runs
at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.contracts import DIM_CUSTOMER, FACT_SALES, STAR_TABLES, UNKNOWN, VIEW_NAMES
from mercato.functions import state_region
from mercato.operators import constraints as C
from mercato.operators.insert import written_rows_to_insert
from mercato.operators.keys import extend_dense_keys
from mercato.plans.checks import assert_grain
from mercato.plans.model import (
    CATEGORY_KEYS, CATEGORY_MEASURES, ORDER_MEASURES, StarSchema, build_star_schema, conform,
)
from mercato.session import run_concurrently, work_dir
from mercato.sources.csv import cast_by_name, read_csv, write_csv


def view_sql(namespace: str) -> dict[str, str]:
    """The reporting views over the stored tables, from the reports' own measures."""
    def chosen(measures: dict[str, str]) -> str:
        return ", ".join(f"{e} AS {name}" for name, e in measures.items())

    lines = (f"SELECT fact.*, date, year, month, month_name, product_category_name_english AS product_category "
             f"FROM {namespace}.fact_sales fact JOIN {namespace}.dim_date ON date_key = purchase_date_key "
             f"JOIN {namespace}.dim_product product ON product.product_id = fact.product_id")
    keys = ", ".join(CATEGORY_KEYS)
    return {
        "v_order_metrics": f"SELECT order_id, {chosen(ORDER_MEASURES)} FROM {namespace}.fact_sales GROUP BY order_id",
        "v_sales_by_date_category": f"SELECT {keys}, {chosen(CATEGORY_MEASURES)} FROM ({lines}) GROUP BY {keys}",
    }


# Which loads make up each table: version, table_name, load.
VERSIONS = "warehouse_versions"
# Fact lines that a load stored anew: order_id, order_item_id, load.
REPLACED = "replaced_lines"


class LoadRejected(ValueError):
    """The batch breaks a constraint; nothing was written."""


@dataclass(frozen=True)
class Warehouse:
    """A catalog namespace whose tables live below ``location``."""

    namespace: str
    location: str

    def table(self, name: str) -> str:
        """The current version of a star table, or a report."""
        return f"`{self.namespace}`.`{name}`"

    def loads(self, name: str) -> str:
        """All loads of a star table, also unpublished ones; readers don't use it."""
        return self.table(f"{name}_loads")

    def rows_of(self, name: str, loads: str) -> str:
        """A query for a star table's rows in some loads: ``loads`` is SQL that lists them.

        A fact line takes the place of the same line in earlier loads. Such lines are listed in a
        small table of their own: while it is empty or short, the fact is read without moving its rows.
        """
        rows = f"SELECT {', '.join(STAR_TABLES[name].column_names)} FROM {self.loads(name)} old WHERE load IN ({loads})"
        if name != "fact_sales":
            return rows
        return (f"{rows} AND NOT EXISTS (SELECT 1 FROM {self.table(REPLACED)} new WHERE new.load IN ({loads}) "
                "AND new.order_id = old.order_id AND new.order_item_id = old.order_item_id AND new.load > old.load)")

    @staticmethod
    def fresh(root: str, prefix: str = "warehouse") -> "Warehouse":
        ns = f"{prefix}_{uuid.uuid4().hex[:10]}"
        return Warehouse(ns, f"{root.rstrip('/')}/{ns}")


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


# ------------------------------------------------------------------- model


def create_warehouse_model(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Create the namespace, five tables and two reports unless all seven exist.

    Missing tables are created empty with their declared schemas; existing
    tables keep their rows; the reports are (re)defined over the stored tables.
    A table's rows lie in the partitions of ``<table>_loads``, and its own name
    shows those that the latest version lists. Returns one row per object:
    object_name, object_type, existed.
    """
    objects = [(t, "table") for t in STAR_TABLES] + [(v, "view") for v in VIEW_NAMES]
    ns_exists = spark.catalog.databaseExists(wh.namespace)
    existed = {name: ns_exists and spark.catalog.tableExists(f"{wh.namespace}.{name}") for name, _ in objects}
    if not all(existed.values()):
        versions = wh.table(VERSIONS)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{wh.namespace}` LOCATION '{wh.location}'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {versions} (version int, table_name string, load string) USING parquet "
                  f"LOCATION '{wh.location}/{VERSIONS}'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {wh.table(REPLACED)} (order_id string, order_item_id smallint, load string) "
                  f"USING parquet LOCATION '{wh.location}/{REPLACED}'")
        for name, table in STAR_TABLES.items():
            spark.sql(f"CREATE TABLE IF NOT EXISTS {wh.loads(name)} ({table.ddl}, load string) USING parquet "
                      f"PARTITIONED BY (load) LOCATION '{wh.location}/{name}'")
            latest = (f"SELECT load FROM {versions} WHERE table_name = '{name}' "
                      f"AND version = (SELECT max(version) FROM {versions})")
            spark.sql(f"CREATE OR REPLACE VIEW {wh.table(name)} AS {wh.rows_of(name, latest)}")
        for name, sql in view_sql(f"`{wh.namespace}`").items():
            spark.sql(f"CREATE OR REPLACE VIEW {wh.table(name)} AS {sql}")
    schema = "object_name string, object_type string, existed boolean"
    return spark.createDataFrame([(n, k, existed[n]) for n, k in objects], schema)


# ---------------------------------------------------------------- versions


def published_loads(spark: SparkSession, wh: Warehouse, version: int | None = None) -> tuple[int, dict[str, list[str]]]:
    """A version's number (by default the latest; 0 before the first load) and each table's loads."""
    records = spark.table(wh.table(VERSIONS))
    if version is None:
        version = records.agg(F.max("version")).first()[0] or 0
    loads: dict[str, list[str]] = {t: [] for t in STAR_TABLES}
    for r in records.where(F.col("version") == version).orderBy("load").collect():
        loads.setdefault(r["table_name"], []).append(r["load"])
    return version, loads


def new_load(spark: SparkSession, wh: Warehouse) -> tuple[str, dict[str, list[str]]]:
    """A name for the next load, which sorts after all earlier ones, and the loads published so far."""
    version, loads = published_loads(spark, wh)
    return f"{version + 1:08d}-{uuid.uuid4().hex}", loads


def read_version(spark: SparkSession, wh: Warehouse, version: int) -> dict[str, DataFrame]:
    """The five tables as a version left them."""
    found, loads = published_loads(spark, wh, version)
    if not any(loads.values()):
        raise ValueError(f"{wh.namespace} has no version {found}")
    return {t: spark.sql(wh.rows_of(t, ", ".join(f"'{load}'" for load in loads[t]) or "NULL")) for t in STAR_TABLES}


def load_folder(wh: Warehouse, load: str, table: str) -> str:
    return f"{wh.location}/loads/{load}/{table}"


def add_load(spark: SparkSession, wh: Warehouse, load: str, table: str) -> None:
    """Make the rows of a written load known to the catalog; readers don't see them yet."""
    spark.sql(f"ALTER TABLE {wh.loads(table)} ADD IF NOT EXISTS PARTITION (load = '{load}') "
              f"LOCATION '{load_folder(wh, load, table)}'")


def publish_version(spark: SparkSession, wh: Warehouse, loads: dict[str, list[str]]) -> int:
    """Make ``loads`` the latest version of the tables: one file, so all or nothing."""
    version = published_loads(spark, wh)[0] + 1
    rows = [(version, table, load) for table, some in loads.items() for load in some]
    spark.createDataFrame(rows, "version int, table_name string, load string").coalesce(1).write.insertInto(
        wh.table(VERSIONS))
    return version


def store_rows(spark: SparkSession, wh: Warehouse, tables: dict[str, DataFrame]) -> int:
    """Add rows to some tables, without checks, and publish them together as the next version."""
    load, loads = new_load(spark, wh)
    run_concurrently({t: (lambda t=t, df=df: df.select(*STAR_TABLES[t].column_names).write.parquet(
        load_folder(wh, load, t))) for t, df in tables.items()})
    for t in tables:
        add_load(spark, wh, load, t)
    return publish_version(spark, wh, loads | {t: [*loads[t], load] for t in tables})


# ------------------------------------------------------ staging and publish


def write_observed(df: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Run ``write`` on ``df`` and return the number of rows it wrote,
    counted while writing (no second pass)."""
    obs = Observation(f"rows_{uuid.uuid4().hex[:10]}")
    write(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return int(obs.get.get("rows", 0))


def stage_star(star: StarSchema, stage_dir: str, counts: dict[str, int] | None = None) -> StarSchema:
    """Write the computed tables once and continue from the written copy.

    Cutting the lineage here means the checks, the load and the counts read
    Parquet instead of recomputing joins, and a lost executor costs only
    its own tasks. The five writes run as concurrent jobs; ``counts``, if
    given, receives each table's row count, observed while writing.
    """
    spark = next(iter(star.wide.values())).sparkSession
    written = run_concurrently({
        name: (lambda name=name, df=df: write_observed(
            df, lambda d: d.write.mode("overwrite").option("compression", "zstd").parquet(f"{stage_dir}/{name}")))
        for name, df in star.wide.items()})
    if counts is not None:
        counts.update(written)
    wide = {name: spark.read.parquet(f"{stage_dir}/{name}") for name in star.wide}
    return StarSchema(wide, {n: conform(df, STAR_TABLES[n]) for n, df in wide.items()}, dict(written))


def publish_star(src: dict[str, DataFrame], stage_dir: str, out_dir: str) -> tuple[StarSchema, DataFrame]:
    """Build the star schema, check the grain, then write the five stored
    tables to ``out_dir/<table>``, replacing earlier output.

    Tables are computed once into ``stage_dir``; nothing reaches ``out_dir``
    unless the fact keeps exactly one row per order line. Returns the staged
    schema and a report of table_name and rows as written.
    """
    spark = src["order_items"].sparkSession
    counts: dict[str, int] = {}
    item_rows = run_concurrently({
        "items": lambda: src["order_items"].count(),
        "stage": lambda: stage_star(build_star_schema(src), stage_dir, counts),
    })
    staged = item_rows["stage"]
    assert_grain(item_rows["items"], counts["fact_sales"])
    written = run_concurrently({
        name: (lambda name=name, df=df: write_observed(
            df, lambda d: d.write.mode("overwrite").parquet(f"{out_dir}/{name}")))
        for name, df in staged.tables.items()})
    rows = [(name, int(written[name])) for name in staged.tables]
    return staged, spark.createDataFrame(rows, "table_name string, rows long")


# -------------------------------------------------------------------- load


def _total_order(df: DataFrame) -> list:
    return [F.col(f"`{c}`") for c in df.columns]


def validate_load(wh: Warehouse, star: StarSchema, load: str) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Check every row, then write the rows each table would insert as ``load``.

    NOT NULL, rules and type limits apply to every row, even one that will
    be skipped; references apply to fact rows to be inserted, against
    stored plus new dimension rows. Raises ``LoadRejected`` on a violation;
    the load's files then stay unknown to the warehouse. Returns the written
    rows and their counts.
    """
    spark = next(iter(star.wide.values())).sparkSession
    stored, loads = {t: spark.table(wh.table(t)) for t in STAR_TABLES}, published_loads(spark, wh)[1]
    row_checks = {t: (lambda t=t: C.row_violations(star.wide[t], STAR_TABLES[t])
                      .where("violating_rows > 0").collect()) for t in STAR_TABLES}
    staging = {t: (lambda t=t, df=star.absent.get(t, df): write_observed(
        written_rows_to_insert(stored[t] if loads[t] and t not in star.absent else None, df,
                               STAR_TABLES[t].unique_keys, df.columns)
        .select(*STAR_TABLES[t].column_names),
        lambda d, t=t: d.write.option("compression", "zstd").parquet(load_folder(wh, load, t)))) for t, df in star.tables.items()}
    done = run_concurrently({**{f"check:{t}": f for t, f in row_checks.items()},
                             **{f"stage:{t}": f for t, f in staging.items()}})
    counts = {t: done[f"stage:{t}"] for t in STAR_TABLES}
    deltas = {t: spark.read.schema(STAR_TABLES[t].schema).parquet(load_folder(wh, load, t)) for t in STAR_TABLES}
    refs = {t: stored[t].unionByName(deltas[t]) for t in STAR_TABLES if t != "fact_sales"}
    references = (C.foreign_key_orphans(deltas["fact_sales"], FACT_SALES, refs)
                  .select(F.lit("fact_sales").alias("table_name"), F.lit("foreign_key").alias("kind"),
                          F.col("fk_column").alias("columns"), F.col("orphan_rows").alias("violating_rows"))
                  .where("violating_rows > 0").collect())
    bad = [r for t in STAR_TABLES for r in done[f"check:{t}"]] + references
    if bad:
        detail = "; ".join(f"{r['kind']} {r['table_name']}.{r['columns']}: {r['violating_rows']}" for r in bad)
        raise LoadRejected(f"load rejected, nothing published: {detail}")
    return deltas, counts


def warehouse_load(spark: SparkSession, wh: Warehouse, star: StarSchema) -> DataFrame:
    """Load the five tables all or nothing, inserting only absent keys.

    ``star`` should be staged (``stage_star``) so that it is read, not
    recomputed, by the checks and the writes. A load that adds rows becomes the
    next version. Returns table_name, input_rows, inserted_rows and skipped_rows.
    """
    create_warehouse_model(spark, wh)
    load, loads = new_load(spark, wh)
    _, inserted = validate_load(wh, star, load)
    given = star.counts or run_concurrently({t: (lambda t=t: star.tables[t].count()) for t in STAR_TABLES})
    grown = [t for t in STAR_TABLES if inserted[t]]
    for t in grown:
        add_load(spark, wh, load, t)
    if grown:
        publish_version(spark, wh, loads | {t: [*loads[t], load] for t in grown})
    report = [(t, int(given[t]), int(inserted[t]), int(given[t]) - int(inserted[t])) for t in STAR_TABLES]
    return spark.createDataFrame(report, "table_name string, input_rows long, inserted_rows long, skipped_rows long")


def version_report(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Per version and table: version, table_name, rows and added_rows, those beyond the version before."""
    versions = range(1, published_loads(spark, wh)[0] + 1)
    counts = _union([df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(v).alias("version"), F.lit(t).alias("table_name"), "rows")
                     for v in versions for t, df in read_version(spark, wh, v).items()])
    before = F.lag("rows", 1, 0).over(Window.partitionBy("table_name").orderBy("version"))
    return counts.withColumn("added_rows", F.col("rows") - before)


def post_load_controls(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Stored fact rows, repeated line keys (counted once per key) and
    fact rows without a stored product, as one row."""
    fact = spark.table(wh.table("fact_sales"))
    products = spark.table(wh.table("dim_product")).select("product_id").distinct()
    rows = fact.agg(F.count(F.lit(1)).alias("fact_rows"))
    dups = (fact.groupBy("order_id", "order_item_id").count().where("count > 1")
            .agg(F.count(F.lit(1)).alias("duplicate_line_keys")))
    per_product = fact.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    orphans = (per_product.join(products, "product_id", "left_anti")
               .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("orphan_products")))
    parts = [rows.select(F.col("fact_rows").cast("long").alias("fact_rows"), F.lit(0).cast("long").alias("d"),
                         F.lit(0).cast("long").alias("o")),
             dups.select(F.lit(0).cast("long").alias("fact_rows"), F.col("duplicate_line_keys").cast("long")
                         .alias("d"), F.lit(0).cast("long").alias("o")),
             orphans.select(F.lit(0).cast("long").alias("fact_rows"), F.lit(0).cast("long").alias("d"),
                            F.col("orphan_products").cast("long").alias("o"))]
    return _union(parts).agg(F.sum("fact_rows").alias("fact_rows"), F.sum("d").alias("duplicate_line_keys"),
                             F.sum("o").alias("orphan_products"))


def warehouse_object_counts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Stored or viewed row count of every warehouse object."""
    names = list(STAR_TABLES) + list(VIEW_NAMES)
    return _union([spark.table(wh.table(n)).agg(F.count(F.lit(1)).alias("rows"))
                   .select(F.lit(n).alias("object_name"), F.col("rows").cast("long")) for n in names])


# ------------------------------------------------------------- CSV staging


def export_csv(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each table as a headered CSV folder (replacing it) and read it
    back by header name and declared type: table_name, rows, columns.
    Tables are written and read back as concurrent jobs."""
    spark = next(iter(tables.values())).sparkSession

    def one(name: str, df: DataFrame) -> tuple[str, int, int]:
        path = f"{out_dir}/{name}"
        write_csv(df, path)
        header = spark.read.option("header", "true").csv(path).columns
        back = read_back_csv(spark, path, STAR_TABLES[name].schema, name)
        return name, back.count(), len(header)

    done = run_concurrently({n: (lambda n=n, df=df: one(n, df)) for n, df in tables.items()})
    return spark.createDataFrame([done[n] for n in tables], "table_name string, rows long, columns int")


def read_back_csv(spark: SparkSession, path: str, schema: T.StructType, name: str) -> DataFrame:
    """Read a folder written by ``write_csv`` with the declared types,
    keeping empty texts (quoted ``""``) apart from NULL."""
    return cast_by_name(read_csv(spark, path, null_tokens=None), schema, name, blanks_to_null=False)


# -------------------------------------------------------- incremental keys


def incremental_customer_dimension(stored_dim: DataFrame, customers: DataFrame) -> DataFrame:
    """dim_customer for a later load.

    One row per distinct customer_id of the batch: stored ids keep their
    stored row and key; new ids get the stored maximum key plus their dense
    rank, in id order, among new ids only.
    """
    first = F.row_number().over(Window.partitionBy("customer_id").orderBy(*_total_order(customers)))
    batch = customers.where(F.col("customer_id").isNotNull()).withColumn("__r", first).where("__r = 1").drop("__r")
    keys = extend_dense_keys(stored_dim, batch, "customer_id", "customer_key")
    stored_ids = stored_dim.select("customer_id").distinct()
    kept = stored_dim.join(batch.select("customer_id"), "customer_id", "left_semi")
    kept = kept.withColumn("__r", F.row_number().over(
        Window.partitionBy("customer_id").orderBy("customer_key"))).where("__r = 1").drop("__r")
    new = (batch.join(stored_ids, "customer_id", "left_anti").join(keys, "customer_id", "inner")
           .withColumn("customer_region", state_region("customer_state", UNKNOWN)))
    return kept.select(*DIM_CUSTOMER.column_names).unionByName(new.select(*DIM_CUSTOMER.column_names))


__all__ = [
    "LoadRejected", "Warehouse", "create_warehouse_model", "export_csv",
    "incremental_customer_dimension", "load_folder", "new_load", "post_load_controls", "publish_star", "publish_version", "published_loads",
    "read_back_csv", "read_version", "stage_star", "store_rows", "validate_load", "version_report", "warehouse_load",
    "warehouse_object_counts",
]
