"""Insert-if-absent: append only batch rows whose unique keys are free.

A batch row is inserted only if, for every unique key, no stored row and no
earlier inserted batch row holds the same value; stored rows never change.
This equals ``INSERT ... ON CONFLICT DO NOTHING`` without naming a key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.session import work_dir


def _join_keys(left: DataFrame, right: DataFrame, key: Sequence[str], how: str) -> DataFrame:
    """Join on ``key``, NULL matching NULL, and drop the right side's key columns."""
    other = right.withColumnsRenamed({c: f"__other_{c}" for c in key})
    same = reduce(lambda a, b: a & b, [left[c].eqNullSafe(other[f"__other_{c}"]) for c in key])
    return left.join(other, same, how).drop(*[f"__other_{c}" for c in key])


def _without(rows: DataFrame, taken: DataFrame, keys: Sequence[Sequence[str]]) -> DataFrame:
    """``rows`` that share no key with ``taken``."""
    for key in keys:
        rows = _join_keys(rows, taken.select(*key).distinct(), key, "left_anti")
    return rows


def _settle_crossing_keys(rows: DataFrame, keys: Sequence[Sequence[str]]) -> DataFrame:
    """The rows that a row-by-row insert in the order of ``__rank`` would keep.

    In each turn a row wins if it is the first open one on all of its keys.
    Winners are kept, whatever shares a key with them leaves, and the rest is
    open again. It takes as many turns as the longest chain of rows that wait
    for each other, usually two or three. Only keys and ranks take part.
    """
    spark, folder = rows.sparkSession, work_dir(rows.sparkSession, "crossing-keys")
    names = list(dict.fromkeys(c for key in keys for c in key))

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    entries = written(rows, "rows")
    left, turn, won = entries.select(*names, "__rank"), 0, []
    while not won or left.limit(1).count():
        ranked = left
        for i, key in enumerate(keys):
            ranked = _join_keys(ranked, left.groupBy(*key).agg(F.min("__rank").alias(f"__first_{i}")), key, "inner")
        first = reduce(lambda a, b: a & b, [F.col("__rank") == F.col(f"__first_{i}") for i in range(len(keys))])
        won.append(written(ranked.where(first).select(*left.columns), f"winners-{turn}"))
        left = written(_without(left, won[-1], keys), f"left-{turn}")
        turn += 1
    winners = reduce(DataFrame.unionByName, won)
    return entries.join(winners.select(F.col("__rank").alias("__won")), F.col("__rank") == F.col("__won"), "left_semi")


def _first_per(rows: DataFrame, key: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """The first row of every key in the given order.

    Where the order names all columns, the ranked values are the row itself,
    so each row travels once.
    """
    columns = [F.col(f"`{c}`") for c in rows.columns]
    if set(rows.columns) == {c for c in order if isinstance(c, str)}:
        best = F.min(F.struct(*[F.col(f"`{c}`") for c in order]))
    else:
        best = F.min_by(F.struct(*columns), _rank(order))
    return rows.groupBy(*key).agg(best.alias("__row")).select("__row.*").select(*columns)


def _rank(order: Sequence[str | Column]) -> Column:
    return F.struct(*[F.col(f"`{c}`") if isinstance(c, str) else c for c in order])


def rows_to_insert(stored: DataFrame | None, batch: DataFrame,
                   unique_keys: Sequence[Sequence[str]], order: Sequence[str | Column]) -> DataFrame:
    """The batch rows that an insert-if-absent would append, in any order.

    ``order`` lists the values that rank batch rows, ascending with NULL
    first (earlier rows win); include enough columns to make it total. Two
    NULL keys are equal. Rows colliding with a stored row on any key leave
    first. The first row per primary key (``unique_keys[0]``) is picked by an
    aggregation, so many copies of one key are combined on the map side. If
    these rows are unique on the other keys too, as surrogate and natural
    keys are, they are the result. Otherwise keys cross, and the rows settle
    it in turns.
    """
    keys = [list(k) for k in unique_keys]
    todo = batch if stored is None else _without(batch, stored, keys)
    first = _first_per(todo, keys[0], order)
    if any(first.groupBy(*key).count().where("count > 1").limit(1).count() for key in keys[1:]):
        # Rows that agree on all keys stand or fall with the first of them.
        names = list(dict.fromkeys(c for key in keys for c in key))
        ranked = _first_per(todo, names, order).withColumn("__rank", F.struct(_rank(order), *names))
        first = _settle_crossing_keys(ranked, keys)
    return first.select(*[F.col(f"`{c}`") for c in batch.columns])


def written_rows_to_insert(stored: DataFrame | None, batch: DataFrame,
                           unique_keys: Sequence[Sequence[str]], order: Sequence[str | Column]) -> DataFrame:
    """``rows_to_insert`` for a batch that lies in files and is cheap to read again.

    The keys are looked through first. Rows that share no key with another
    batch row need no ranking and aren't moved for it; the others alone are
    settled. The keys found are written, so that a few are sent to the rows.
    """
    spark, folder = batch.sparkSession, work_dir(batch.sparkSession, "repeated-keys")
    repeated = []
    for i, key in enumerate(unique_keys):
        found = batch.groupBy(*key).count().where("count > 1").select(*key)
        found.write.parquet(f"{folder}/{i}")
        found = spark.read.schema(found.schema).parquet(f"{folder}/{i}")
        if found.limit(1).count():
            repeated.append((list(key), found))
    single = batch if stored is None else _without(batch, stored, unique_keys)
    if not repeated:
        return single
    for key, found in repeated:
        single = _join_keys(single, found, key, "left_anti")
    # Every row with a repeated key, once, whichever of its keys repeats.
    shared, rest = [], batch
    for key, found in repeated:
        shared.append(_join_keys(rest, found, key, "left_semi"))
        rest = _join_keys(rest, found, key, "left_anti")
    return single.unionByName(rows_to_insert(stored, reduce(DataFrame.unionByName, shared), unique_keys, order))
