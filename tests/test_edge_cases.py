"""Edge cases: CSV dirt, junk dates, the calendar, NULL handling, regions,
profiles and suggested actions."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from mercato.contracts import DIM_DATE, SOURCE_SCHEMAS
from mercato.functions import parse_timestamp, state_region
from mercato.plans import analysis as A
from mercato.plans import model as M
from mercato.plans import quality as Q
from mercato.sources import SourceError, bind_to_schema, read_csv, read_source, reload_staged, write_csv
from mercato.sources.csv import cast_by_name


def test_csv_quotes_newlines_null_tokens_float_ints_and_shuffled_columns(spark, scratch):
    path = os.path.join(scratch, "sellers.csv")
    with open(path, "w") as f:
        f.write('seller_state,extra,seller_id,seller_zip_code_prefix,seller_city\n'
                'SP,x,s1,01234,"sao ""paulo"", centro\nnorte"\n'
                'NA,y,s2,10.0,NA\n')
    df = bind_to_schema(cast_by_name(read_csv(spark, path), SOURCE_SCHEMAS["sellers"], "sellers"),
                        SOURCE_SCHEMAS["sellers"], "sellers")
    rows = {r["seller_id"]: r for r in df.collect()}
    assert df.columns == ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"]
    assert rows["s1"]["seller_city"] == 'sao "paulo", centro\nnorte' and rows["s1"]["seller_zip_code_prefix"] == 1234
    assert rows["s2"]["seller_zip_code_prefix"] == 10 and rows["s2"]["seller_state"] is None


def test_missing_source_and_missing_columns_are_named(spark, scratch):
    with pytest.raises(SourceError, match="missing source customers"):
        read_source(spark, scratch, "customers")
    df = spark.createDataFrame([("a",)], "seller_id string")
    with pytest.raises(SourceError, match="seller_city, seller_state, seller_zip_code_prefix"):
        bind_to_schema(df, SOURCE_SCHEMAS["sellers"], "sellers")


def test_nan_becomes_null_on_read(spark):
    df = spark.createDataFrame([("p", float("nan"))], "product_id string, product_weight_g double")
    full = df.select("product_id", *[F.lit(None).cast(f.dataType).alias(f.name)
                                     for f in SOURCE_SCHEMAS["products"].fields
                                     if f.name not in ("product_id", "product_weight_g")], "product_weight_g")
    assert bind_to_schema(full, SOURCE_SCHEMAS["products"], "products").first()["product_weight_g"] is None


@pytest.mark.parametrize("text,ok", [
    ("2023-01-01 10:00:00", True), ("2024-02-29 00:00:00", True), ("2023-02-30 10:00:00", False),
    ("0000-00-00 00:00:00", False), ("N/A", False), ("", False), ("NULL", False), (" 2023-01-01 10:00:00", False),
    ("01/02/2023 10:00:00", False), ("2023-01-01", False), ("2023-01-01 24:00:00", False), (None, False)])
def test_strict_timestamp_parsing(spark, text, ok):
    v = spark.createDataFrame([(text,)], "t string").select(parse_timestamp("t").alias("t")).first()["t"]
    assert (v is not None) == ok


def test_calendar_iso_week_and_monday_zero(spark):
    orders = spark.createDataFrame(
        [("o", "c", "x", "2022-12-31 09:00:00", None, None, None, "2023-01-02 00:00:00")],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
        "order_approved_at string, order_delivered_carrier_date string, order_delivered_customer_date string, "
        "order_estimated_delivery_date string")
    days = {r["date"]: r for r in M.build_dim_date(orders).collect()}
    assert sorted(days) == [dt.date(2022, 12, 31), dt.date(2023, 1, 1), dt.date(2023, 1, 2)]
    jan1 = days[dt.date(2023, 1, 1)]
    assert (jan1["year"], jan1["week"], jan1["day_of_week"], jan1["date_key"]) == (2023, 52, 6, 20230101)
    assert days[dt.date(2023, 1, 2)]["day_of_week"] == 0 and days[dt.date(2023, 1, 2)]["week"] == 1


def test_empty_calendar_without_dates(spark):
    orders = spark.createDataFrame([("o", "c", "x", "junk", None, None, None, "junk")],
                                   ", ".join(f"{f.name} string" for f in SOURCE_SCHEMAS["shop_orders"].fields))
    assert M.build_dim_date(orders).count() == 0


def test_delivery_on_the_estimated_day_is_late_and_missing_is_not(spark):
    orders = spark.createDataFrame([
        ("o1", "c", "delivered", "2023-01-01 00:00:00", None, None, "2023-01-05 09:00:00", "2023-01-05 00:00:00"),
        ("o2", "c2", "shipped", "2023-01-01 00:00:00", None, None, None, "2023-01-05 00:00:00")],
        ", ".join(f"{f.name} string" for f in SOURCE_SCHEMAS["shop_orders"].fields))
    customers = spark.createDataFrame([("c", "u", 1, "x", "sp")], "customer_id string, customer_unique_id string, "
                                      "customer_zip_code_prefix int, customer_city string, customer_state string")
    rows = {r["order_id"]: r for r in A.orders_analysis(orders, customers).collect()}
    assert rows["o1"]["is_late"] is True and rows["o2"]["is_late"] is False
    assert rows["o1"]["customer_region"] is None and rows["o2"]["customer_region"] is None
    assert rows["o2"]["delivery_days"] is None


def test_state_region_is_exact_and_case_sensitive(spark):
    df = spark.createDataFrame([("SP",), ("sp",), ("XX",), (None,), ("PE",)], "s string")
    got = [r[0] for r in df.select(state_region("s")).collect()]
    assert got == ["Sudeste", None, None, None, "Nordeste"]
    assert [r[0] for r in df.select(state_region("s", "unknown")).collect()][1:4] == ["unknown"] * 3


def test_payment_types_null_when_no_type_and_case_kept(spark):
    pays = spark.createDataFrame([("o1", 1, None, 1, 10.0), ("o2", 1, "Boleto", 1, None), ("o2", 2, "boleto", 1, None),
                                  (None, 1, "voucher", 1, 5.0)],
                                 "order_id string, payment_sequential int, payment_type string, "
                                 "payment_installments int, payment_value double")
    rows = {r["order_id"]: r for r in M.aggregate_payments(pays).collect()}
    assert set(rows) == {"o1", "o2"}
    assert rows["o1"]["payment_types"] is None
    assert rows["o2"]["payment_types"] == "Boleto|boleto" and rows["o2"]["payment_value_total"] == 0.0


def test_duplicate_translation_fails_even_when_unused(spark):
    products = spark.createDataFrame([("p1", "a")], "product_id string, product_category_name string")
    products = bind_to_schema(products.select("*", *[F.lit(None).cast(f.dataType).alias(f.name)
                                                     for f in SOURCE_SCHEMAS["products"].fields[2:]]),
                              SOURCE_SCHEMAS["products"], "products")
    tr = spark.createDataFrame([("a", "A"), ("zz", "Z1"), ("zz", "Z2")], "product_category_name string, "
                               "product_category_name_english string")
    with pytest.raises(Exception, match="category_translation"):
        M.build_dim_product(products, tr).collect()
    two_nulls = spark.createDataFrame([("a", "A"), (None, "N1"), (None, "N2")],
                                      "product_category_name string, product_category_name_english string")
    with pytest.raises(Exception, match="category_translation"):
        M.build_dim_product(products, two_nulls).collect()


def test_region_counts_zero_on_one_side_null_on_both(spark):
    customers = spark.createDataFrame([("c1", "SP"), ("c2", "AM"), ("c3", "sp")], "customer_id string, customer_state string")
    sellers = spark.createDataFrame([("s1", "SP"), ("s2", "BA")], "seller_id string, seller_state string")
    got = [tuple(r) for r in A.region_counts(customers, sellers).collect()]
    assert got == [("Sudeste", 1, 1), ("Nordeste", 0, 1), ("Sul", None, None), ("Centro-Oeste", None, None),
                   ("Norte", 1, 0)]


def test_freight_pivot_has_five_columns_and_ignores_unmapped(spark):
    e = spark.createDataFrame([("SP", "Sul", 10.0), ("SP", "Sul", 20.0), ("SP", None, 99.0), ("RJ", None, 5.0)],
                              "seller_state string, customer_region string, freight_value double")
    rows = A.freight_pivot(e).collect()
    assert len(rows) == 1 and rows[0]["sul"] == 15.0 and rows[0]["norte"] is None
    assert A.freight_pivot(e).columns == ["seller_state", "centro_oeste", "nordeste", "norte", "sudeste", "sul"]


def test_null_decision_rules(spark):
    df = spark.createDataFrame([("product_width_cm", 1.0), ("order_delivered_carrier_date", 2.0), ("review_comment_title", 3.0),
                                ("x", 0.0)], "c string, p double")
    got = [r[0] for r in df.select(Q.null_decision(F.col("c"), F.col("p"))).collect()]
    assert got == ["investigate", "investigate", "impute", "keep"]


def test_profile_counts_null_as_a_value_and_bytes(spark):
    df = spark.createDataFrame([("ação", 1, 1.5), (None, 1, None), ("ação", None, float("nan"))], "t string, i int, d double")
    rows = {r["column_name"]: r for r in Q.profile_table({"x": df}).collect()}
    assert (rows["t"]["unique_count"], rows["t"]["null_count"], rows["t"]["size_bytes"]) == (2, 1, 12)
    assert (rows["i"]["unique_count"], rows["i"]["size_bytes"], rows["i"]["dtype"]) == (2, 8, "int")
    assert (rows["d"]["null_count"], rows["d"]["unique_count"], rows["d"]["size_bytes"]) == (2, 2, 8)
    approx = {r["column_name"]: r for r in Q.approx_profile_table({"x": df}).collect()}
    assert approx["t"]["approx_unique_count"] == 2


def test_iqr_on_known_values(spark):
    items = spark.createDataFrame([(1.0, 0.0), (2.0, 0.0), (3.0, 0.0), (10.0, 0.0), (None, 0.0)],
                                  "price double, freight_value double")
    rows = {r["column_name"]: r for r in Q.iqr_outliers(items).collect()}
    p = rows["price"]
    assert (p["q1"], p["q3"], p["lower_fence"], p["upper_fence"]) == (1.75, 4.75, -2.75, 9.25)
    assert p["outlier_count"] == 1 and p["outlier_pct"] == 25.0
    assert rows["freight_value"]["outlier_count"] == 0


def test_staged_reload_binds_by_name_and_names_missing_columns(spark, scratch):
    dd = spark.createDataFrame([(20230101, dt.date(2023, 1, 1), 2023, 1, 1, "January", 52, 1, 6, "Sunday")],
                               DIM_DATE.schema)
    path = os.path.join(scratch, "dim_date")
    write_csv(dd.select("day_name", "date", *[c for c in DIM_DATE.column_names if c not in ("day_name", "date")])
              .withColumn("extra", F.lit("NaN")), path)
    back = reload_staged(spark, path, DIM_DATE.schema, "dim_date")
    assert back.columns == DIM_DATE.column_names and [tuple(r) for r in back.collect()] == [tuple(r) for r in dd.collect()]
    write_csv(dd.drop("week", "day"), os.path.join(scratch, "broken"))
    with pytest.raises(SourceError, match="day, week"):
        reload_staged(spark, os.path.join(scratch, "broken"), DIM_DATE.schema, "dim_date")


def test_spans_ignore_the_session_time_zone(spark):
    orders = spark.createDataFrame(
        [("o", "c", "x", "2023-03-11 12:00:00", None, None, "2023-03-13 12:00:30", "2023-03-12 00:00:00")],
        ", ".join(f"{f.name} string" for f in SOURCE_SCHEMAS["shop_orders"].fields))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # clocks move on 2023-03-12
        row = M.order_attributes(orders).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row["delivery_days"] == (2 * 86400 + 30) / 86400 and row["estimated_days"] == 0.5


def test_read_source_from_csv_folder(spark, scratch):
    os.makedirs(os.path.join(scratch, "sellers.csv"))
    with open(os.path.join(scratch, "sellers.csv", "part-0.csv"), "w") as f:
        f.write("seller_city,seller_id,seller_state,seller_zip_code_prefix\n"
                '"rio, centro",s1,RJ,10.0\n'
                "NA,s2,NULL,01234\n")
    rows = {r["seller_id"]: r for r in read_source(spark, scratch, "sellers", fmt="csv").collect()}
    assert rows["s1"]["seller_zip_code_prefix"] == 10 and rows["s1"]["seller_city"] == "rio, centro"
    assert rows["s2"]["seller_city"] is None and rows["s2"]["seller_state"] is None
    assert rows["s2"]["seller_zip_code_prefix"] == 1234
