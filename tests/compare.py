"""Compare a Spark result with a DuckDB reference result, order aside."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from mercato.contracts import ALL_SOURCES

TOL = 1e-6


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in ALL_SOURCES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    con.execute("SET TimeZone = 'UTC'")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (round(x, 6) if isinstance(x, float) else str(x))) for x in row)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(a - b) <= TOL * max(1.0, abs(a), abs(b))
    return a == b


def diff(spark_rows: list, ref_rows: list, columns: list[str], ordered: bool = False) -> str | None:
    """None when equal, else a short description of the first difference."""
    a = [tuple(_norm(x) for x in r) for r in spark_rows]
    b = [tuple(_norm(x) for x in r) for r in ref_rows]
    if len(a) != len(b):
        return f"row count {len(a)} != {len(b)}"
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    for ra, rb in zip(a, b):
        for c, x, y in zip(columns, ra, rb):
            if not _same(x, y):
                return f"column {c}: {x!r} != {y!r} in {ra} vs {rb}"
    return None
