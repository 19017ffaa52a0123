"""Plan checks: every batch job stays on the JVM (no Python UDFs or pandas
operators in its plan), and scans read only the columns a job needs."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from mercato.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas",
                "AggregateInPandas", "WindowInPandas")

REPORT_JOBS = [
    "dim_customer", "dim_product", "dim_seller", "dim_date", "fact_sales", "aggregate_payments",
    "aggregate_reviews", "order_metrics", "sales_by_date_category", "orders_analysis", "enrich_items",
    "items_per_order", "payment_distribution", "state_counts", "region_counts", "freight_pivot",
    "review_by_basket_size", "delivery_kpis", "category_metrics", "top_categories_volume", "value_histogram",
    "payment_sales_reconciliation", "shared_keys", "profile_table", "key_check", "relationship_cardinality",
    "fanout_risk_detail", "exact_duplicates", "date_order_checks", "check_not_null", "check_rules",
    "check_types", "check_unique", "check_foreign_keys", "orphan_fact_rows",
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_no_python_in_plan(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_items_per_order_reads_two_columns(spark, data_dir):
    plan = _plan(jobs.items_per_order(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<order_id:string,order_item_id:int>" in plan
