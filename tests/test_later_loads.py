"""Loads into a filled warehouse, from staged tables and from CSV exports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mercato.contracts import ALL_SOURCES, MODEL_SOURCES
from mercato.plans import jobs
from mercato.plans import later_loads as L
from mercato.plans import model as M
from mercato.plans import warehouse as W
from mercato.sources import SourceError, read_source, read_sources, write_csv
from mercato.sources.csv import DEFAULT_NULL_TOKENS
from tests.compare import diff


@pytest.fixture(scope="module")
def src(spark, data_dir):
    return read_sources(spark, f"{data_dir}/sf0.001", MODEL_SOURCES)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_later_export_keeps_stored_keys_and_stores_every_line(spark, src, scratch):
    wh = W.Warehouse.fresh(scratch)
    # Half of the customers with their orders; their ids are spread over the whole range.
    customers = src["customers"].where("pmod(hash(customer_id), 2) = 0")
    orders = src["shop_orders"].join(customers.select("customer_id"), "customer_id", "left_semi")
    items = src["order_items"].join(orders.select("order_id"), "order_id", "left_semi")
    half = src | {"customers": customers, "shop_orders": orders, "order_items": items}
    W.warehouse_load(spark, wh, W.stage_star(M.build_star_schema(half), f"{scratch}/stage"))
    before = {r["customer_id"]: r["customer_key"] for r in spark.table(wh.table("dim_customer")).collect()}

    L.load_later_export(spark, wh, M.build_star_schema(src))
    after = {r["customer_id"]: r["customer_key"] for r in spark.table(wh.table("dim_customer")).collect()}
    new = sorted(set(after) - set(before))
    assert new and {k: after[k] for k in before} == before
    assert [after[k] for k in new] == list(range(max(before.values()) + 1, max(before.values()) + 1 + len(new)))
    lines = L.stored_line_keys(spark, wh)
    assert lines.dropna().count() == src["order_items"].dropDuplicates(["order_id", "order_item_id"]).count()
    again = L.load_later_export(spark, wh, M.build_star_schema(src)).collect()
    assert all(r["inserted_rows"] == 0 for r in again)


def test_refresh_writes_only_what_changed(spark, src, scratch):
    wh = W.Warehouse.fresh(scratch)
    W.create_warehouse_model(spark, wh)
    third = F.pmod(F.hash("order_id"), F.lit(30))
    late = src["order_reviews"].where(third == 1)  # reviews that come after the first export
    older = src | {"shop_orders": src["shop_orders"].where(third > 0), "order_items": src["order_items"].where(third > 0),
                   "order_reviews": src["order_reviews"].where(third > 1)}

    def stored(sources):
        return M.build_conformed("fact_sales", sources).dropDuplicates(["order_id", "order_item_id"])
    before, full = stored(older), stored(src)
    assert {r["change"] for r in L.refresh_fact(spark, wh, older).collect()} == {"inserted"}
    assert diff(_rows(spark.table(wh.table("fact_sales"))), _rows(before), full.columns) is None

    changes = L.refresh_fact(spark, wh, src)
    found = {r["change"]: r["count"] for r in changes.groupBy("change").count().collect()}
    assert found["inserted"] == full.where(third == 0).count()
    assert found["updated"] == full.join(late.select("order_id"), "order_id", "left_semi").count()
    assert diff(_rows(spark.table(wh.table("fact_sales"))), _rows(full), full.columns) is None
    assert diff(_rows(W.read_version(spark, wh, 1)["fact_sales"]), _rows(before), full.columns) is None
    written = spark.read.parquet(W.load_folder(wh, W.published_loads(spark, wh)[1]["fact_sales"][-1], "fact_sales")).count()
    assert written == found["inserted"] + found["updated"] < full.count() / 5

    assert {r["change"] for r in L.refresh_fact(spark, wh, src).select("change").distinct().collect()} == {"unchanged"}
    assert W.published_loads(spark, wh)[0] == 2


def test_staged_tables_load_unchanged(spark, src, scratch):
    star = M.build_star_schema(src)
    W.export_csv(star.tables, f"{scratch}/processed")
    wh = W.Warehouse.fresh(scratch)
    L.load_staged_star(spark, wh, f"{scratch}/processed")
    want = star.tables["fact_sales"].dropDuplicates(["order_id", "order_item_id"])
    assert diff(_rows(spark.table(wh.table("fact_sales")).select(*want.columns)), _rows(want), want.columns) is None
    assert all(r["inserted_rows"] == 0 for r in L.load_staged_star(spark, wh, f"{scratch}/processed").collect())


def test_missing_staged_tables_and_columns_are_named(spark, src, scratch):
    tables = M.build_star_schema(src).tables
    write_csv(tables["dim_date"].drop("week", "day"), f"{scratch}/dim_date")
    with pytest.raises(SourceError, match="dim_date: missing columns day, week"):
        L.read_staged_star(spark, scratch)
    write_csv(tables["dim_date"], f"{scratch}/dim_date")
    with pytest.raises(SourceError, match="dim_customer, dim_product, dim_seller, fact_sales"):
        L.read_staged_star(spark, scratch)


def test_csv_exports_give_the_same_warehouse(spark, data_dir, scratch):
    for name, df in read_sources(spark, f"{data_dir}/sf0.001", ALL_SOURCES).items():
        write_csv(df.select(*reversed(df.columns)), f"{scratch}/csv/{name}.csv")
        # Text such as "NA" means a missing value in a CSV export only.
        df.select(*[F.when(~F.col(c).isin(*DEFAULT_NULL_TOKENS), F.col(c)).alias(c) if kind == "string" else F.col(c)
                    for c, kind in df.dtypes]).write.parquet(f"{scratch}/parquet/{name}.parquet")
    results = [jobs.profiled_etl(spark, f"{scratch}/{fmt}", W.Warehouse.fresh(scratch), f"{scratch}/{fmt}-run", fmt)
               for fmt in ("parquet", "csv")]
    assert diff(_rows(results[1]), _rows(results[0]), results[0].columns) is None


def test_csv_value_that_does_not_fit_fails(spark, scratch):
    spark.createDataFrame([("a", "1"), ("b", "many")], "order_id string, payment_sequential string").selectExpr(
        "*", "'card' payment_type", "'1' payment_installments", "'2.5' payment_value").write.option(
        "header", True).csv(f"{scratch}/order_payments.csv")
    with pytest.raises(Exception, match="order_payments.payment_sequential"):
        read_source(spark, scratch, "order_payments", fmt="csv").collect()
