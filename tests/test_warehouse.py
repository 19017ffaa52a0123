"""Warehouse model, all-or-nothing load, staging and layout, on the small sample."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mercato.contracts import MODEL_SOURCES, STAR_TABLES
from mercato.plans import model as M
from mercato.plans import warehouse as W
from mercato.plans.checks import GrainError, assert_grain
from mercato.sources import read_sources
from tests.compare import diff


@pytest.fixture(scope="module")
def src(spark, data_dir):
    return read_sources(spark, f"{data_dir}/sf0.001", MODEL_SOURCES)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_create_model_is_idempotent(spark, scratch):
    wh = W.Warehouse.fresh(scratch)
    first = {r["object_name"]: r["existed"] for r in W.create_warehouse_model(spark, wh).collect()}
    assert len(first) == 7 and not any(first.values())
    second = {r["object_name"]: r["existed"] for r in W.create_warehouse_model(spark, wh).collect()}
    assert all(second.values())
    assert spark.table(wh.table("fact_sales")).schema == STAR_TABLES["fact_sales"].schema


def test_load_twice_inserts_nothing_the_second_time(spark, src, scratch):
    wh = W.Warehouse.fresh(scratch)
    staged = W.stage_star(M.build_star_schema(src), f"{scratch}/stage")
    first = {r["table_name"]: r for r in W.warehouse_load(spark, wh, staged).collect()}
    assert first["fact_sales"]["input_rows"] == src["order_items"].count()
    assert first["fact_sales"]["inserted_rows"] == src["order_items"].dropDuplicates(["order_id", "order_item_id"]).count()
    assert first["dim_customer"]["skipped_rows"] == 0
    second = {r["table_name"]: r for r in W.warehouse_load(spark, wh, staged).collect()}
    assert all(r["inserted_rows"] == 0 for r in second.values())
    controls = W.post_load_controls(spark, wh).first()
    assert controls["duplicate_line_keys"] == 0 and controls["orphan_products"] == 0
    assert controls["fact_rows"] == first["fact_sales"]["inserted_rows"]
    # the views return the two reports over the stored tables
    fact = spark.table(wh.table("fact_sales"))
    assert diff(_rows(spark.table(wh.table("v_order_metrics"))), _rows(M.order_metrics(fact)),
                M.order_metrics(fact).columns) is None
    sbdc = M.sales_by_date_category(fact, spark.table(wh.table("dim_date")), spark.table(wh.table("dim_product")))
    assert diff(_rows(spark.table(wh.table("v_sales_by_date_category"))), _rows(sbdc), sbdc.columns) is None


def test_rejected_load_writes_nothing(spark, src, scratch):
    wh = W.Warehouse.fresh(scratch)
    bad_items = src["order_items"].withColumn(
        "price", F.when(F.col("order_item_id") == 1, F.lit(-1.0)).otherwise(F.col("price")))
    star = M.build_star_schema({**src, "order_items": bad_items})
    with pytest.raises(W.LoadRejected, match="rule fact_sales.price"):
        W.warehouse_load(spark, wh, W.stage_star(star, f"{scratch}/stage"))
    assert all(spark.table(wh.table(t)).count() == 0 for t in STAR_TABLES)


def test_foreign_key_against_stored_plus_new_dimensions(spark, src, scratch):
    wh = W.Warehouse.fresh(scratch)
    star = M.build_star_schema(src)
    no_products = M.StarSchema({**star.wide, "dim_product": star.wide["dim_product"].limit(0)},
                               {**star.tables, "dim_product": star.tables["dim_product"].limit(0)})
    with pytest.raises(W.LoadRejected, match="foreign_key fact_sales.product_id"):
        W.warehouse_load(spark, wh, no_products)


def test_publish_writes_after_the_grain_check(spark, src, scratch):
    staged, report = W.publish_star(src, f"{scratch}/stage", f"{scratch}/out")
    rows = {r["table_name"]: r["rows"] for r in report.collect()}
    assert rows["fact_sales"] == src["order_items"].count()
    assert rows["dim_customer"] == src["customers"].count()
    again = W.publish_star(src, f"{scratch}/stage2", f"{scratch}/out")[1]
    assert {r["table_name"]: r["rows"] for r in again.collect()} == rows
    fact = spark.read.parquet(f"{scratch}/out/fact_sales")
    assert diff(_rows(fact), _rows(staged.tables["fact_sales"]), fact.columns) is None
    with pytest.raises(GrainError):
        assert_grain(10, 11)


def test_csv_export_round_trip(spark, src, scratch):
    star = M.build_star_schema(src)
    report = {r["table_name"]: r for r in W.export_csv(star.tables, f"{scratch}/csv").collect()}
    assert {t: r["columns"] for t, r in report.items()} == {
        "dim_customer": 7, "dim_product": 11, "dim_seller": 6, "dim_date": 10, "fact_sales": 28}
    for name, df in star.tables.items():
        back = W.read_back_csv(spark, f"{scratch}/csv/{name}", STAR_TABLES[name].schema, name)
        assert diff(_rows(back), _rows(df), df.columns) is None, name


def test_etl_rerun_changes_no_count(spark, data_dir, scratch):
    from mercato.plans.jobs import run_etl
    source = f"{data_dir}/sf0.001"
    wh = W.Warehouse.fresh(scratch)
    first = {r["object_name"]: r["rows"] for r in run_etl(spark, source, wh, f"{scratch}/run1").collect()}
    again = {r["object_name"]: r["rows"] for r in run_etl(spark, source, wh, f"{scratch}/run2").collect()}
    assert first == again
    items = spark.read.parquet(f"{source}/order_items.parquet")
    assert first["fact_sales"] == items.select("order_id", "order_item_id").distinct().count()
    assert first["v_order_metrics"] == items.select("order_id").distinct().count()
