"""Headered CSV: raw-source reader, staged-table writer and re-reader.

CSV is read as text and typed afterwards by column name, never by position,
so shuffled or extra columns cannot shift values into the wrong field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions import cast_or_fail
from mercato.sources.tables import SourceError

# Text that pandas-style CSV readers take as a missing value by default.
DEFAULT_NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Fields may hold line breaks, so a file is read by one task. This bounds it.
ROWS_PER_FILE = 500_000

_READ_OPTIONS = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"',
                 "mode": "FAILFAST"}


def read_csv(spark: SparkSession, path: str,
             null_tokens: Sequence[str] | None = DEFAULT_NULL_TOKENS) -> DataFrame:
    """Read a headered CSV file or folder as text columns.

    Quoted fields may hold delimiters, doubled quotes and line breaks. Fields
    equal to one of ``null_tokens`` become NULL. Typing is left to
    ``bind_to_schema`` or ``cast_by_name``, which bind by header name.
    """
    if not null_tokens:
        # An unquoted empty field is NULL; a quoted one stays an empty text.
        return spark.read.options(**_READ_OPTIONS, nullValue="\u0000", emptyValue="").csv(path)
    df = spark.read.options(**_READ_OPTIONS).csv(path)
    tokens = [F.lit(t) for t in null_tokens]
    return df.select(*[
        F.when(~F.col(f"`{c}`").isin(*tokens), F.col(f"`{c}`")).alias(c) for c in df.columns
    ])


def _cast_text(col: Column, dtype: T.DataType, label: str) -> Column:
    if isinstance(dtype, T.StringType):
        return col
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        # Integers staged by float-typed writers look like "10.0".
        return cast_or_fail(col, dtype, label, through="decimal(38,6)")
    return cast_or_fail(col, dtype, label)


def cast_by_name(df: DataFrame, schema: T.StructType, table: str,
                 blanks_to_null: bool = True) -> DataFrame:
    """Select ``schema``'s columns from text columns by name and type them.

    Fails naming every missing column, sorted; extra columns are dropped.
    ``NaN`` text and empty fields become NULL; a value that does not fit its
    type fails the job; with ``blanks_to_null``
    false, text columns are kept exactly as read.
    """
    missing = sorted(f.name for f in schema.fields if f.name not in set(df.columns))
    if missing:
        raise SourceError(f"{table}: missing columns {', '.join(missing)}")
    out = []
    for f in schema.fields:
        raw = F.col(f"`{f.name}`")
        if not blanks_to_null and isinstance(f.dataType, T.StringType):
            text = raw
        else:
            text = F.when(~raw.isin("", "NaN", "nan", "-NaN"), raw)
        out.append(_cast_text(text, f.dataType, f"{table}.{f.name}").alias(f.name))
    return df.select(*out)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as one headered CSV folder at ``path``, replacing it.

    Fields holding the delimiter, quotes or line breaks are quoted with quotes
    doubled; NULL is an empty unquoted field and an empty text is ``""``;
    leading and trailing blanks are kept.
    A file holds at most ``ROWS_PER_FILE`` rows.
    Timestamps are written as ``yyyy-MM-dd HH:mm:ss`` plus a fraction only
    when there is one; there is no index column.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType, T.DateType)):
            c = c.cast("string")
        cols.append(c.alias(f.name))
    (df.select(*cols).write.mode("overwrite")
       .option("maxRecordsPerFile", ROWS_PER_FILE)
       .option("header", "true").option("quote", '"').option("escape", '"')
       .option("nullValue", "").option("emptyValue", '""')
       .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
       .csv(path))


def reload_staged(spark: SparkSession, path: str, schema: T.StructType,
                  table: str = "staged table") -> DataFrame:
    """Re-read a staged CSV folder by a warehouse column list.

    Missing listed columns fail the job (named, sorted); extra columns are
    dropped; columns come back in the listed order with the listed types.
    """
    return cast_by_name(read_csv(spark, path, null_tokens=None), schema, table)
