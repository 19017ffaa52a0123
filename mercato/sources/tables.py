"""Read raw sources by their declared schema, binding columns by name."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.contracts import ALL_SOURCES, SOURCE_SCHEMAS
from mercato.functions import cast_or_fail


class SourceError(ValueError):
    """A source or one of its declared columns is missing."""


def bind_to_schema(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Select the declared columns by name, in declared order, with declared types.

    Column order in the input is free and extra columns are dropped. Missing
    declared columns fail the job, all of them named and sorted, and so does a
    value that cannot take its declared type. NaN in a double column becomes
    NULL; nothing else is altered.
    """
    present = set(df.columns)
    missing = sorted(f.name for f in schema.fields if f.name not in present)
    if missing:
        raise SourceError(f"{table}: missing columns {', '.join(missing)}")
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if df.schema[f.name].dataType != f.dataType:
            c = cast_or_fail(c, f.dataType, f"{table}.{f.name}")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.nanvl(c, F.lit(None).cast(f.dataType))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def source_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{name}.{fmt}"


def read_source(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet",
                path: str | None = None) -> DataFrame:
    """Read one raw source by its contract.

    ``fmt`` is ``parquet`` (``<source_dir>/<name>.parquet``) or ``csv`` (a
    headered CSV file or folder ``<name>.csv``, see ``read_csv``); ``path``
    overrides the location.
    """
    schema = SOURCE_SCHEMAS[name]
    location = path or source_path(source_dir, name, fmt)
    try:
        if fmt == "parquet":
            raw = spark.read.parquet(location)
        elif fmt == "csv":
            from mercato.sources.csv import cast_by_name, read_csv
            raw = cast_by_name(read_csv(spark, location), schema, name)
        else:
            raise ValueError(f"unsupported format {fmt!r}")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise SourceError(f"missing source {name}: {location}") from exc
        raise
    return bind_to_schema(raw, schema, name)


def read_sources(spark: SparkSession, source_dir: str,
                 names: Iterable[str] = ALL_SOURCES, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Read several sources (their schemas are read concurrently); fails on
    a missing source or column."""
    from mercato.session import run_concurrently
    return run_concurrently({n: (lambda n=n: read_source(spark, source_dir, n, fmt)) for n in names})


def source_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per source: table_name, rows and the number of declared columns.

    All counts run as one Spark job over a union of per-table aggregates.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows",
            F.lit(len(df.columns)).cast("int").alias("columns"))
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
