"""Customer cohorts and shipping distances on small rows with results worked out by hand."""

from __future__ import annotations

import datetime

import pytest

from mercato.contracts import SOURCE_SCHEMAS
from mercato.plans import analysis as A


def _source(spark, name, rows):
    """Rows given as dictionaries; other columns are NULL."""
    schema = SOURCE_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def test_retention_counts_people_once_a_month(spark):
    orders = _source(spark, "shop_orders", [
        {"order_id": str(i), "customer_id": c, "order_purchase_timestamp": t} for i, (c, t) in enumerate([
            ("a1", "2022-11-30 10:00:00"), ("a2", "2023-01-01 00:00:00"), ("a2", "2023-01-31 23:59:59"),
            ("b1", "2022-11-01 00:00:00"), ("c1", "2023-01-05 08:00:00"),
            ("b1", "soon"), ("nobody", "2022-11-02 00:00:00"), (None, "2022-11-02 00:00:00")])])
    customers = _source(spark, "customers", [
        {"customer_id": c, "customer_unique_id": u} for c, u in
        [("a1", "A"), ("a2", "A"), ("b1", "B"), ("c1", "C"), ("d1", "D"), (None, "E")]])
    november, january = datetime.date(2022, 11, 1), datetime.date(2023, 1, 1)
    assert sorted(tuple(r) for r in A.customer_retention(orders, customers).collect()) == [
        (november, 0, 2, 2), (november, 2, 2, 1), (january, 0, 1, 1)]


def test_distance_between_median_locations(spark):
    locations = A.zip_locations(_source(spark, "geolocation", [
        {"geolocation_zip_code_prefix": z, "geolocation_lat": y, "geolocation_lng": x} for z, y, x in
        [(1, 0.0, 0.0), (1, 0.0, 0.0), (1, 0.0, 0.0), (1, 2.0, -2.0), (2, 1.0, 89.0), (2, None, 5.0)]]))
    assert {tuple(r) for r in locations.collect()} == {(1, 1.0, -1.0), (2, 1.0, 89.0)}
    orders = _source(spark, "shop_orders", [{"order_id": "o1", "customer_id": "c1"}, {"order_id": "o2", "customer_id": "c2"}])
    customers = _source(spark, "customers", [{"customer_id": "c1", "customer_zip_code_prefix": 1},
                                             {"customer_id": "c2", "customer_zip_code_prefix": 9}])
    sellers = _source(spark, "sellers", [{"seller_id": "near", "seller_zip_code_prefix": 1},
                                         {"seller_id": "far", "seller_zip_code_prefix": 2}])
    items = _source(spark, "order_items", [{"order_id": o, "order_item_id": i, "seller_id": s} for o, i, s in [
        ("o1", 1, "near"), ("o1", 2, "far"), ("o1", 2, "far"), ("o1", 3, "gone"), ("o2", 1, "near"), ("o3", 1, "near"),
        (None, 1, None)]])
    out = A.shipping_distances(items, orders, customers, sellers, locations).collect()
    found = {(r["order_id"], r["order_item_id"]): r["distance_km"] for r in out}
    assert len(out) == 7 and found[("o1", 1)] == 0
    # A quarter of the way round along the first parallel: cos d = sin(1)^2 + cos(1)^2 cos(90).
    assert found[("o1", 2)] == pytest.approx(10005.6, abs=0.1)
    assert [found[k] for k in [("o1", 3), ("o2", 1), ("o3", 1), (None, 1)]] == [None] * 4
