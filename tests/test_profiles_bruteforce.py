"""Profiles, NULL report and exact duplicates against a brute-force pandas
computation over the same Parquet files (the odd sample has NULLs, repeats
and junk)."""

from __future__ import annotations

import math

import pandas as pd
import pyarrow.parquet as pq
import pytest

from mercato.operators.sketches import column_sketches, merged_profile
from mercato.contracts import ALL_SOURCES
from mercato.plans import jobs


def _expected(source_dir: str) -> dict[tuple[str, str], dict]:
    out = {}
    for t in ALL_SOURCES:
        table = pq.read_table(f"{source_dir}/{t}.parquet")
        df = table.to_pandas()
        for name in table.schema.names:
            col = df[name]
            arrow_type = str(table.schema.field(name).type)
            nulls = int(col.isna().sum())
            if arrow_type == "string":
                size = int(sum(len(v.encode("utf-8")) for v in col.dropna()))
            else:
                size = (4 if arrow_type == "int32" else 8) * (len(col) - nulls)
            out[(t, name)] = {"rows": len(df), "null_count": nulls, "unique": int(col.nunique(dropna=False)),
                              "size_bytes": size}
    return out


@pytest.fixture(scope="module")
def expected(data_dir):
    return _expected(f"{data_dir}/odd")


def test_profile_table_equals_brute_force(spark, data_dir, expected):
    got = {(r["table_name"], r["column_name"]): r for r in jobs.profile_table(spark, f"{data_dir}/odd").collect()}
    assert set(got) == set(expected)
    for k, e in expected.items():
        g = got[k]
        assert (g["rows"], g["null_count"], g["unique_count"], g["size_bytes"]) == \
            (e["rows"], e["null_count"], e["unique"], e["size_bytes"]), k
        assert math.isclose(g["null_pct"], 100.0 * e["null_count"] / e["rows"])


def test_approx_profile_within_five_percent_and_exact_when_small(spark, data_dir, expected):
    got = {(r["table_name"], r["column_name"]): r for r in
           jobs.approx_profile_table(spark, f"{data_dir}/odd").collect()}
    for k, e in expected.items():
        a = got[k]["approx_unique_count"]
        if e["unique"] <= 100:
            assert a == e["unique"], k
        else:
            assert abs(a - e["unique"]) <= 0.05 * e["unique"], k


def test_null_report_rows_and_order(spark, data_dir, expected):
    rows = jobs.null_report(spark, f"{data_dir}/odd").collect()
    want = {k for k, e in expected.items() if e["null_count"] > 0}
    assert {(r["table_name"], r["column_name"]) for r in rows} == want
    keys = [(r["table_name"], -r["null_pct"]) for r in rows]
    assert keys == sorted(keys)


def test_exact_duplicates_equal_pandas(spark, data_dir):
    got = {r["table_name"]: r["exact_duplicate_rows"] for r in jobs.exact_duplicates(spark, f"{data_dir}/odd").collect()}
    for t in ALL_SOURCES:
        df = pd.read_parquet(f"{data_dir}/odd/{t}.parquet")
        assert got[t] == int(df.duplicated().sum()), t


def test_merged_sketches_profile_both_loads(spark, scratch):
    """The second profile comes from stored sketches; the first load's data is not read again."""
    first = spark.range(40_000).selectExpr("id", "cast(id % 7 as string) word", "if(id % 10 = 0, double('nan'), id / 4) x", "null n")
    later = spark.range(20_000, 70_000).selectExpr("id", "'new' word", "id / 4 x", "cast(id as string) n")
    first = first.withColumn("n", first["n"].cast("string"))
    for load, df in (("first", first), ("later", later)):
        column_sketches(df, "t", load).write.mode("append").parquet(f"{scratch}/sketches")
    found = {r["column_name"]: r for r in merged_profile(spark.read.parquet(f"{scratch}/sketches")).collect()}
    assert all((r["loads"], r["rows"]) == (2, 90_000) for r in found.values())
    assert {c: r["null_count"] for c, r in found.items()} == {"id": 0, "word": 0, "x": 4000, "n": 40_000}
    for column, distinct in (("id", 70_000), ("word", 8), ("n", 50_000)):
        assert abs(found[column]["approx_distinct"] - distinct) <= 0.04 * distinct
    ids = sorted([*range(40_000), *range(20_000, 70_000)])
    assert abs(found["id"]["approx_median"] - ids[45_000]) < 0.02 * 70_000 and found["word"]["approx_median"] is None
    empty = merged_profile(column_sketches(first.limit(0), "t", "none")).collect()
    assert all((r["rows"], r["approx_distinct"], r["null_pct"], r["approx_q1"]) == (0, 0, None, None) for r in empty)
