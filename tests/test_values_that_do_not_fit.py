"""Values that cannot be stored fail the job instead of vanishing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mercato.contracts import FACT_SALES, SOURCE_SCHEMAS
from mercato.functions import parse_timestamp
from mercato.plans import checks, model
from mercato.sources.csv import read_csv, write_csv
from mercato.sources.tables import bind_to_schema


def test_an_order_with_forty_thousand_lines_is_named(spark, data_dir):
    read = lambda n: spark.read.parquet(f"{data_dir}/sf0.001/{n}.parquet")
    items = read("order_items").limit(1).withColumn("order_item_id", F.explode(F.sequence(F.lit(1), F.lit(40_000))))
    fact = model.build_fact_sales(read("shop_orders"), items, read("order_payments"), read("order_reviews"))
    assert fact.agg(F.max("item_count")).first()[0] == 40_000
    with pytest.raises(Exception, match="fact_sales.item_count: value does not fit"):
        model.conform(fact, FACT_SALES).agg(F.max("item_count")).collect()


def test_an_unreadable_source_value_is_named(spark):
    names = SOURCE_SCHEMAS["order_payments"].fieldNames()
    rows = spark.createDataFrame([("o", "1", "x", "2", "many")], names)
    with pytest.raises(Exception, match="order_payments.payment_value"):
        bind_to_schema(rows, SOURCE_SCHEMAS["order_payments"], "order_payments").collect()


def test_a_timestamp_with_a_line_break_is_no_timestamp(spark):
    rows = spark.createDataFrame([("2021-01-02 03:04:05",), ("2021-01-02 03:04:05\n",), ("2021-01-02 03:04:05\r\n",)], ["t"])
    assert [r[0] is None for r in rows.select(parse_timestamp("t")).collect()] == [False, True, True]


def test_empty_text_and_null_stay_apart_in_csv(spark, scratch):
    rows = [("a", ""), ("b", None), ("c", " x "), ("d", 'say "hi"\n')]
    write_csv(spark.createDataFrame(rows, "k string, v string"), f"{scratch}/t")
    assert sorted(tuple(r) for r in read_csv(spark, f"{scratch}/t", null_tokens=None).collect()) == rows


def test_a_changed_grain_fails(spark):
    two, one = spark.range(2), spark.range(1)
    assert tuple(checks.grain_check(two, two).first()) == (2, 2, True)
    with pytest.raises(Exception, match="1 rows for 2 order lines"):
        checks.grain_check(two, one).collect()


def test_payments_keep_their_grain_and_find_their_order(spark):
    payments = spark.createDataFrame([("o", 1, None, 2, 1.005), ("o", 1, None, 2, 1.005), ("x", 1, "card", 1, 2.0), (None, 1, "card", 1, 3.0)],
                                     SOURCE_SCHEMAS["order_payments"])
    orders = spark.createDataFrame([("o", "c", "2021-02-03 10:00:00"), (None, "d", "2021-02-03 10:00:00")],
                                   "order_id string, customer_id string, order_purchase_timestamp string")
    got = [(r.order_id, r.customer_id, r.purchase_date_key) for r in model.payment_fact(payments, orders).collect()]
    assert sorted(got, key=str) == sorted([("o", "c", 20210203)] * 2 + [("x", None, None), (None, None, None)], key=str)
