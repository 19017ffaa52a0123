"""Loads and reads that leave rows where they are, and files of bounded size."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from mercato.contracts import MODEL_SOURCES
from mercato.operators.insert import rows_to_insert, written_rows_to_insert
from mercato.plans import later_loads as L
from mercato.plans import model as M
from mercato.plans import warehouse as W
from mercato.sources import csv, read_sources


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("filled", [False, True])
def test_repeated_and_crossing_keys_settle_alike_in_files(spark, filled):
    pick = random.Random(7)
    rows = [(i, pick.choice([None, *range(60)]), pick.choice([None, *range(60)])) for i in range(80)]
    batch = spark.createDataFrame(rows, "seq int, a int, b int")
    stored = spark.createDataFrame([(0, 3, 4), (0, None, 5)], batch.schema) if filled else None
    for keys in ([["a"]], [["a"], ["b"]], [["seq"]]):
        for order in (["seq"], ["seq", "a", "b"]):
            expected = sorted(map(tuple, rows_to_insert(stored, batch, keys, order).collect()))
            assert sorted(map(tuple, written_rows_to_insert(stored, batch, keys, order).collect())) == expected


def test_rows_with_keys_of_their_own_are_not_moved(spark, capsys):
    batch = spark.range(50).select("id", (F.col("id") * 2).alias("other"))
    assert "Exchange" not in plan_of(written_rows_to_insert(None, batch, [["id"], ["other"]], batch.columns), capsys)


def test_stored_fact_is_read_without_moving_its_rows(spark, data_dir, scratch, capsys):
    wh = W.Warehouse.fresh(scratch)
    src = read_sources(spark, f"{data_dir}/sf0.001", MODEL_SOURCES)
    W.warehouse_load(spark, wh, W.stage_star(M.build_star_schema(src), f"{scratch}/stage"))
    assert "hashpartitioning(order_id" not in plan_of(spark.table(wh.table("fact_sales")), capsys)


def test_fact_lines_are_moved_once(spark, data_dir, capsys):
    src = read_sources(spark, f"{data_dir}/sf0.001", MODEL_SOURCES)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = M.build_fact_sales(src["shop_orders"], src["order_items"], src["order_payments"], src["order_reviews"])
        stored = spark.createDataFrame([("a", 1)], "order_id string, order_item_id smallint")
        plan = plan_of(L.mark_stored_lines(fact, stored), capsys)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Lines, orders, payments, reviews and stored lines, each by order.
    assert plan.count("Exchange hashpartitioning") == plan.count("Exchange hashpartitioning(order_id") == 5


def test_staged_and_loaded_ids_are_packed_tightly(spark, data_dir, scratch):
    orders = read_sources(spark, f"{data_dir}/sf0.001", MODEL_SOURCES)["shop_orders"]
    staged = W.stage_star(M.StarSchema({"dim_date": M.build_dim_date(orders)}, {}), scratch)
    assert all(f.endswith(".zstd.parquet") for f in staged.wide["dim_date"].inputFiles())


def test_stored_lines_are_marked(spark):
    fact = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1), ("a", 70000), (None, 1), ("a", None)], "order_id string, order_item_id int")
    stored = spark.createDataFrame([("a", 1), ("a", 3), ("c", 1)], "order_id string, order_item_id smallint")
    marked = {tuple(r)[:2] for r in L.mark_stored_lines(fact, stored).where("stored").collect()}
    assert marked == {("a", 1)} and L.mark_stored_lines(fact, stored).count() == 6


def test_row_digest_tells_moved_nulls_apart(spark):
    rows = spark.createDataFrame([("x", None), (None, "x"), ("x", None)], "a string, b string")
    one, other, again = (r[0] for r in rows.select(L.row_digest(["a", "b"])).collect())
    assert one == again != other


def test_csv_files_are_bounded(spark, scratch, monkeypatch):
    monkeypatch.setattr(csv, "ROWS_PER_FILE", 10)
    csv.write_csv(spark.range(35).coalesce(1), f"{scratch}/t")
    sizes = csv.read_csv(spark, f"{scratch}/t").groupBy(F.input_file_name()).count().collect()
    assert sorted(r["count"] for r in sizes) == [5, 10, 10, 10]
