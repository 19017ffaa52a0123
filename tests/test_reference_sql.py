"""Every query with reference SQL returns the same rows as DuckDB running it
over the same raw tables: the clean sample and the odd one (NULLs, repeated
rows, repeated keys, junk dates)."""

from __future__ import annotations

import pytest

from mercato.plans import jobs
from mercato.plans.sql import reference_names, reference_sql
from mercato.streaming import jobs as stream_jobs
from tests.compare import diff, duck

ORDERED = {"payment_distribution", "state_counts", "region_counts", "items_per_order_preview",
           "top_categories_volume", "top_categories_ticket", "null_report"}


def _job(name):
    return getattr(jobs, name, None) or getattr(stream_jobs, name)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_names())
def test_matches_reference_sql(spark, data_dir, sample, name):
    source = f"{data_dir}/{sample}"
    df = _job(name)(spark, source)
    got = [tuple(r) for r in df.collect()]
    con = duck(source)
    cur = con.execute(reference_sql(name))
    ref_cols = [d[0] for d in cur.description]
    ref = cur.fetchall()
    assert df.columns == ref_cols
    problem = diff(got, ref, df.columns, ordered=name in ORDERED)
    assert problem is None, problem
