"""Generic operators against brute-force versions on small built rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercato.operators.histogram import equal_width_histogram
from mercato.operators.insert import rows_to_insert
from mercato.operators.joins import CardinalityError, assert_unique, guard_unique, join_many_to_one
from mercato.operators.keys import dense_keys, extend_dense_keys, with_dense_key
from mercato.operators.quantiles import approx_quantiles, exact_quantiles, exact_quantiles_by_column


def test_dense_key_orders_as_binary_text_and_null_gets_zero(spark):
    df = spark.createDataFrame([("c2",), ("c10",), ("c2",), (None,), ("C1",), ("é",)], "id string")
    got = sorted((r["id"], r["k"]) for r in with_dense_key(df, "id", "k").collect() if r["id"])
    assert got == [("C1", 1), ("c10", 2), ("c2", 3), ("c2", 3), ("é", 4)]
    assert with_dense_key(df, "id", "k").where("id IS NULL").first()["k"] == 0


def test_dense_keys_equal_global_dense_rank(spark):
    rnd = random.Random(3)
    ids = [f"{rnd.randrange(400):x}" for _ in range(900)] + ["", "zz"] * 5
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    got = {r["id"]: r["k"] for r in dense_keys(df, "id", "k").collect()}
    want = {v: i + 1 for i, v in enumerate(sorted(set(ids), key=lambda s: s.encode()))}
    assert got == want


def test_extend_dense_keys_keeps_stored_and_numbers_new_after_max(spark):
    stored = spark.createDataFrame([("b", 1), ("d", 2)], "id string, k int")
    batch = spark.createDataFrame([("a",), ("b",), ("c",), ("e",), ("c",)], "id string")
    got = dict((r["id"], r["k"]) for r in extend_dense_keys(stored, batch, "id", "k").collect())
    assert got == {"b": 1, "d": 2, "a": 3, "c": 4, "e": 5}


def test_guard_unique_fails_on_repeat_and_two_nulls(spark):
    left = spark.createDataFrame([("x",)], "k string")
    dup = spark.createDataFrame([("x", 1), ("y", 2), ("y", 3)], "k string, v int")
    with pytest.raises(Exception, match="repeats"):
        join_many_to_one(left, dup, ["k"]).collect()
    nulls = spark.createDataFrame([(None, 1), (None, 2)], "k string, v int")
    with pytest.raises(Exception, match="repeats"):
        guard_unique(nulls, ["k"], "t").collect()
    with pytest.raises(CardinalityError):
        assert_unique(dup, ["k"], "t")
    ok = spark.createDataFrame([("x", 1), ("y", 2)], "k string, v int")
    assert join_many_to_one(left, ok, ["k"]).collect()[0]["v"] == 1


def _sequential_insert(stored, batch, keys):
    """Brute force: walk the batch in order, insert when every key is free."""
    taken = [set(tuple(r[c] for c in k) for r in stored) for k in keys]
    out = []
    for r in batch:
        vals = [tuple(r[c] for c in k) for k in keys]
        if all(v not in t for v, t in zip(vals, taken)):
            out.append(r)
            for v, t in zip(vals, taken):
                t.add(v)
    return out


def test_rows_to_insert_matches_sequential_semantics(spark):
    rnd = random.Random(11)
    stored = [{"a": i, "b": f"s{i}", "v": 0} for i in range(0, 20, 3)]
    batch = [{"seq": n, "a": x, "b": f"s{x}", "v": rnd.randrange(5)}
             for n, x in enumerate(rnd.randrange(30) for _ in range(80))]
    sdf = spark.createDataFrame(stored, "a int, b string, v int")
    bdf = spark.createDataFrame(batch, "seq int, a int, b string, v int")
    got = rows_to_insert(sdf, bdf, [["a"], ["b"]], ["seq"]).collect()
    want = _sequential_insert(stored, sorted(batch, key=lambda r: r["seq"]), [["a"], ["b"]])
    assert sorted(r["seq"] for r in got) == sorted(r["seq"] for r in want)


@pytest.mark.parametrize(("seed", "values"), [(1, 8), (2, 40), (3, 200)])
def test_crossing_keys_are_settled_like_a_row_by_row_insert(spark, seed, values):
    rnd = random.Random(seed)
    keys = [["a"], ["b", "c"]]

    def rows(n):
        return [{"seq": i, "a": rnd.choice([None, *range(values)]), "b": rnd.randrange(values), "c": rnd.randrange(2)}
                for i in range(n)]
    stored, batch = _sequential_insert([], rows(10), keys), rows(120)
    batch += batch[:20]  # the same rows again
    schema = "seq int, a int, b int, c int"
    sdf, bdf = (spark.createDataFrame([tuple(r.values()) for r in x], schema) for x in (stored, batch))
    got = rows_to_insert(sdf, bdf.repartition(3), keys, ["seq"])
    want = _sequential_insert(stored, sorted(batch, key=lambda r: r["seq"]), keys)
    assert sorted(map(tuple, got.collect()), key=str) == sorted((tuple(r.values()) for r in want), key=str)
    assert rows_to_insert(sdf.unionByName(got), bdf, keys, ["seq"]).count() == 0


def test_rows_waiting_for_each_other_take_turns(spark):
    chain = [(i, i // 2, (i + 1) // 2) for i in range(9)]  # each row shares one key with the next
    got = rows_to_insert(None, spark.createDataFrame(chain, "seq int, a int, b int"), [["a"], ["b"]], ["seq"])
    assert sorted(r["seq"] for r in got.collect()) == [0, 2, 4, 6, 8]


def _numpy_hist(values, bins=60):
    lo, hi = min(values), max(values)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / bins
    edges = [lo + k * w for k in range(bins)] + [hi]
    counts = [0] * bins
    for x in values:
        b = next(i for i in range(bins) if edges[i] <= x < edges[i + 1]) if x < hi else bins - 1
        counts[b] += 1
    return edges, counts


@pytest.mark.parametrize("values", [[1.0, 2.0, 3.0, 10.0], [5.0] * 7, [0.0, 0.1, 0.2, 0.30000000000000004, 6.0],
                                    list(np.random.default_rng(5).lognormal(3, 1, 500))])
def test_histogram_matches_brute_force_edges(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "x double")
    rows = equal_width_histogram(df, {"x": F.col("x")}, 60).orderBy("bin").collect()
    edges, counts = _numpy_hist(values)
    assert [r["rows"] for r in rows] == counts
    assert [r["bin_start"] for r in rows] == edges[:-1] and rows[-1]["bin_end"] == edges[-1]
    dens = equal_width_histogram(df, {"x": F.col("x")}, 60, density=True).collect()
    assert abs(sum(r["density"] * (r["bin_end"] - r["bin_start"]) for r in dens) - 1.0) < 1e-9


def test_histogram_without_values_has_no_rows(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert equal_width_histogram(df, {"x": F.col("x")}).count() == 0


@pytest.mark.parametrize("values", [
    [1.0, 2.0, 3.0, 10.0], [4.0], [7.0] * 9, [0.0, 5e-324, 1e-323, 1e-310], [-1.7e308, 1.7e308, 3.0, 0.0],
    [1.0, 1.0000000000000002, 1.0000000000000004], [-0.5, 0.0, 1e-9, 1e300] * 3])
def test_exact_quantiles_equal_numpy_on_awkward_values(spark, values):
    df = spark.createDataFrame([(v,) for v in [*values, None, float("nan")]], "v double")
    got, n = exact_quantiles(df, "v", [0.0, 0.25, 0.5, 1.0])
    at = [p * (len(values) - 1) for p in (0.0, 0.25, 0.5, 1.0)]
    ranked = sorted(values)
    assert n == len(values)
    for q, a in zip(got, at):
        assert ranked[int(a)] <= q <= ranked[min(int(a) + 1, n - 1)] and (a % 1 or q == ranked[int(a)])
    if max(values) < 1e200:
        assert np.allclose(got, np.quantile(values, [0.0, 0.25, 0.5, 1.0]), rtol=1e-15, atol=1e-322)


def test_infinite_values_keep_their_rank(spark):
    df = spark.createDataFrame([(v,) for v in [float("-inf"), 1.0, 2.0, float("inf"), float("inf")]], "v double")
    assert exact_quantiles(df, "v", [0.0, 0.25, 0.5, 1.0])[0] == [float("-inf"), 1.0, 2.0, float("inf")]


def test_approx_quantiles_rank_error_is_bounded(spark):
    vals = list(range(10_000))
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    got, n = approx_quantiles(df, "v", [0.5])
    assert abs(got[0] - 4999.5) <= 0.01 * n


def test_quantiles_by_column_match_numpy(spark):
    rnd = np.random.default_rng(7)
    a, b = rnd.normal(0, 1, 800), rnd.exponential(2, 800)
    rows = [(float(x), float(y) if i % 7 else None) for i, (x, y) in enumerate(zip(a, b))]
    df = spark.createDataFrame(rows, "a double, b double")
    b_vals = [r[1] for r in rows if r[1] is not None]
    df = df.withColumn("none", F.lit(None).cast("double"))
    got = exact_quantiles_by_column(df, ["a", "b", "none"], [0.25, 0.5, 0.75])
    assert np.allclose(got["a"][0], np.quantile(a, [0.25, 0.5, 0.75]), atol=1e-12)
    assert np.allclose(got["b"][0], np.quantile(b_vals, [0.25, 0.5, 0.75]), atol=1e-12)
    assert got["b"][1] == len(b_vals) and got["none"] == ([None] * 3, 0)


def test_many_to_one_join_matches_null_keys_and_rejects_repeated_ones(spark):
    left = spark.createDataFrame([(None, 1), ("a", 2)], "k string, n int")
    one = spark.createDataFrame([(None, "x"), ("b", "y")], "k string, v string")
    got = {(r["k"], r["n"], r["v"]) for r in join_many_to_one(left, one, ["k"]).collect()}
    assert got == {(None, 1, "x"), ("a", 2, None)}
    with pytest.raises(Exception, match="repeats"):
        join_many_to_one(left, one.unionByName(one.where("k is null")), ["k"]).collect()
