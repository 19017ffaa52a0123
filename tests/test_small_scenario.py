"""A week of a made-up shop whose results can be worked out by hand.

Order A has a repeated line and two payments, one without a type. Order B was
never delivered, has neither payment nor review and no known customer. Order
C has no lines. A line of order X has no order.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from mercato.contracts import SOURCE_SCHEMAS
from mercato.plans import checks as K
from mercato.plans import model as M
from mercato.plans import quality as Q

WEEK = {
    "shop_orders": [
        ("A", "ana", "delivered", "2022-12-30 18:00:00", "not yet", "2022-12-31 09:30:00", "2023-01-02 06:00:00",
         "2023-01-02 00:00:00"),
        ("B", "nobody", "shipped", "2023-01-01 00:00:00", "2023-01-01 00:00:05", None, None, "2023-01-04 12:00:00"),
        ("C", "ben", "created", "2022-12-29 07:00:00", None, None, None, "2023-01-03 00:00:00")],
    "order_items": [
        ("A", 1, "lamp", "kiosk", "2023-01-01 00:00:00", 19.99, 4.0),
        ("A", 1, "lamp", "kiosk", "2023-01-01 00:00:00", 19.99, 4.0),
        ("A", 2, "rope", "kiosk", None, 0.5, 0.0),
        ("B", 1, "rope", "depot", "30/01/2023", 0.5, 1.25),
        ("X", 1, "lamp", "depot", None, 20.01, 3.0)],
    "order_payments": [("A", 1, "voucher", 1, 40.0), ("A", 2, None, 6, 8.48)],
    "order_reviews": [("fine", "A", 4, None, None, "2023-01-03 00:00:00", "2023-01-03 08:00:00"),
                      ("fine", "A", 4, None, None, "2023-01-03 00:00:00", "2023-01-03 08:00:00"),
                      ("late!", "A", 1, None, "veio tarde", "2023-01-04 00:00:00", "2023-01-04 08:00:00")],
    "customers": [("ben", "b", 69000, "Manaus", "am"), ("ana", "a", 1310, "São Paulo", "SP")],
    "sellers": [("kiosk", 80000, "Curitiba", "PR"), ("depot", 50000, "Recife", "PE")],
    "products": [("rope", None, None, None, None, 90.0, None, 2.0, 2.0), ("lamp", "luz", 7, 80, 2, 700.0, 20.0, 9.5, 9.5)],
    "category_translation": [("luz", "lighting"), ("mesa", "tables")],
}


@pytest.fixture(scope="module")
def week(spark):
    return {name: spark.createDataFrame(rows, SOURCE_SCHEMAS[name]) for name, rows in WEEK.items()}


@pytest.fixture(scope="module")
def star(week):
    return M.build_star_schema(week)


def test_keys_follow_the_ids_and_unlisted_states_have_no_region(star):
    customers = {r.customer_id: (r.customer_key, r.customer_region) for r in star.tables["dim_customer"].collect()}
    assert customers == {"ana": (1, "Sudeste"), "ben": (2, "unknown")}
    products = {r.product_id: (r.product_key, r.product_category_name, r.product_category_name_english)
                for r in star.tables["dim_product"].collect()}
    assert products == {"lamp": (1, "luz", "lighting"), "rope": (2, "unknown", "unknown")}


def test_the_calendar_has_every_day_of_the_week_around_new_year(star):
    days = star.tables["dim_date"].orderBy("date").collect()
    assert [d.date for d in days] == [dt.date(2022, 12, 29) + dt.timedelta(i) for i in range(7)]
    assert [(d.week, d.day_name) for d in days][2:5] == [(52, "Saturday"), (52, "Sunday"), (1, "Monday")]


def test_lines_keep_their_grain_and_lack_what_their_order_lacks(star):
    lines = star.tables["fact_sales"].orderBy("order_id", "order_item_id").collect()
    assert [(r.order_id, r.order_item_id, r.item_count) for r in lines] == [
        ("A", 1, 3), ("A", 1, 3), ("A", 2, 3), ("B", 1, 1), ("X", 1, 1)]
    a, b, x = lines[0], lines[3], lines[4]
    assert (a.delivery_days, a.estimated_days, a.is_late) == (Decimal("2.5000"), Decimal("2.2500"), True)
    assert (a.payment_value_total, a.payment_count, a.payment_installments_max, a.payment_types) == (
        Decimal("48.48"), 2, 6, "voucher")
    assert (a.review_score_average, a.review_count, a.order_approved_at) == (Decimal("3.00"), 2, None)
    assert (b.customer_id, b.delivery_days, b.is_late, b.payment_count, b.review_count) == ("nobody", None, False, None, None)
    assert (x.customer_id, x.purchase_date_key, x.is_late, x.price) == (None, None, None, Decimal("20.01"))


def test_reports_count_order_values_once(star):
    orders = {r.order_id: r for r in M.order_metrics(star.tables["fact_sales"]).collect()}
    assert (orders["A"].sales_value, orders["A"].payment_value_total) == (Decimal("40.48"), Decimal("48.48"))
    daily = M.sales_by_date_category(*[star.tables[t] for t in ("fact_sales", "dim_date", "dim_product")])
    assert {(r.purchase_date_key, r.product_category, r.orders, r.item_lines) for r in daily.collect()} == {
        (20221230, "lighting", 1, 2), (20221230, "unknown", 1, 1), (20230101, "unknown", 1, 1)}


def test_a_direct_join_would_multiply_order_a(week):
    risk = Q.fanout_risk_summary(Q.fanout_risk_detail(week["order_items"], week["order_payments"])).first()
    assert (risk.orders, risk.extra_rows, risk.resulting_rows) == (1, 3, 6)


def test_values_too_large_to_store_are_reported_with_all_other_faults(spark, week):
    huge = [("A", 40_000, "lamp", "kiosk", None, -2e13, 4.0), ("A", 40_000, "lamp", "kiosk", None, 1.0, 4.0),
            ("A", 40_001, "lamp", "kiosk", None, 1.0, 4.0)]
    items = week["order_items"].unionByName(spark.createDataFrame(huge, SOURCE_SCHEMAS["order_items"]))
    wide = M.build_star_schema(week | {"order_items": items}).wide
    rules = {(r.table_name, r.column_name): r.violations for r in K.check_rules(wide).collect()}
    assert rules["fact_sales", "price"] == 1 and rules["fact_sales", "order_item_id"] == 0
    unique = {r.key_columns: r.duplicate_rows for r in K.check_unique(wide).collect()}
    assert unique["order_id, order_item_id"] == 2  # the lamp of order A and one of the large numbers
    summary = {(r.check_kind, r.columns): r.violating_rows for r in K.load_violation_summary(wide).collect()}
    assert summary["type", "order_item_id"] == 3 and summary["type", "price"] == 1 and summary["rule", "price"] == 1
    assert summary["foreign_key", "customer_id"] == 1 and summary["unique", "order_id, order_item_id"] == 2
