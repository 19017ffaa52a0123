"""Versions of the warehouse: whole loads only, whenever a load stops."""

from __future__ import annotations

import pytest

from mercato.contracts import MODEL_SOURCES, STAR_TABLES
from mercato.plans import later_loads as L
from mercato.plans import model as M
from mercato.plans import warehouse as W
from mercato.sources import read_sources


class Stopped(Exception):
    """Stands for a load that ends at this point."""


@pytest.fixture(scope="module")
def exports(spark, data_dir):
    """A smaller export and the whole one."""
    src = read_sources(spark, f"{data_dir}/sf0.001", MODEL_SOURCES)
    customers = src["customers"].where("customer_id < '8'")
    orders = src["shop_orders"].join(customers.select("customer_id"), "customer_id", "left_semi")
    items = src["order_items"].join(orders.select("order_id"), "order_id", "left_semi")
    products = src["products"].join(items.select("product_id"), "product_id", "left_semi")
    sellers = src["sellers"].join(items.select("seller_id"), "seller_id", "left_semi")
    return src | {"customers": customers, "shop_orders": orders, "order_items": items, "products": products,
                  "sellers": sellers}, src


def rows_of(tables):
    return {t: sorted(map(tuple, df.collect()), key=str) for t, df in tables.items()}


def test_a_load_stopped_anywhere_shows_nothing_of_itself(spark, exports, scratch, monkeypatch):
    wh = W.Warehouse.fresh(scratch)
    W.create_warehouse_model(spark, wh)
    for export in exports:
        current = lambda: rows_of({t: spark.table(wh.table(t)) for t in STAR_TABLES})
        before, version = current(), W.published_loads(spark, wh)[0]
        later = W.stage_star(L.keep_stored_keys(spark, wh, M.build_star_schema(export)), f"{scratch}/stage-{version}")
        # A load writes its rows, makes each table's known and publishes them all; it stops before or after each step.
        steps = [(W.add_load, n) for n in range(len(STAR_TABLES))] + [(W.publish_version, 0)]
        for step, passed in steps:
            calls = []

            def stop(*args, step=step, passed=passed):
                if len(calls) == passed:
                    raise Stopped
                calls.append(args)
                return step(*args)
            with monkeypatch.context() as patch, pytest.raises(Stopped):
                patch.setattr(W, step.__name__, stop)
                W.warehouse_load(spark, wh, later)
            assert W.published_loads(spark, wh)[0] == version and len(calls) == passed
        assert current() == before
        report = {r["table_name"]: r["inserted_rows"] for r in W.warehouse_load(spark, wh, later).collect()}
        after = current()
        assert W.published_loads(spark, wh)[0] == version + 1
        assert {t: len(after[t]) - len(before[t]) for t in after} == report and all(report[t] for t in ("dim_customer", "fact_sales"))
        assert version == 0 or rows_of(W.read_version(spark, wh, version)) == before

    L.load_later_export(spark, wh, M.build_star_schema(exports[1]))
    assert W.published_loads(spark, wh)[0] == 2  # the same sources again add nothing
    found = {(r["version"], r["table_name"]): (r["rows"], r["added_rows"]) for r in W.version_report(spark, wh).collect()}
    first = rows_of(W.read_version(spark, wh, 1))
    assert found == {(1, t): (len(first[t]), len(first[t])) for t in STAR_TABLES} | {
        (2, t): (len(after[t]), len(after[t]) - len(first[t])) for t in STAR_TABLES}
    with pytest.raises(ValueError, match="no version 7"):
        W.read_version(spark, wh, 7)
