"""Tables and binary files in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.session import work_dir


# Spark removes a write's shuffle files when it ends, not when the driver collects garbage.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of each query as soon as it ends.

    For queries that run once only: a second run would shuffle again.
    """
    before = spark.conf.get(CLEAN_UP, None)
    spark.conf.set(CLEAN_UP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(CLEAN_UP)
        else:
            spark.conf.set(CLEAN_UP, before)


def _write(df: DataFrame, path: str) -> DataFrame:
    with shuffles_removed(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to shared storage and continue from the written copy.

    Cuts the lineage: what follows survives a lost executor without
    recomputing, and several readers share one computation.
    """
    return _write(df, work_dir(df.sparkSession, name))


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A ``stage`` whose tables are removed at the end of the block.

    Nothing that is read later may depend on them.
    """
    made = []

    def stage_for_now(df: DataFrame, name: str) -> DataFrame:
        made.append(work_dir(spark, name))
        return _write(df, made[-1])

    try:
        yield stage_for_now
    finally:
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


def write_binary_files(df: DataFrame, content: str, separator: bytes, name: str,
                       rows_per_file: int) -> str:
    """Write the binary column ``content`` as raw bytes and return the folder.

    Every row is followed by ``separator``; a file holds at most
    ``rows_per_file`` rows of one partition, in order. Spark's own writer and
    committer do the work, so it reaches any file system Spark does and a
    retried task leaves no half file behind.
    """
    path = work_dir(df.sparkSession, name)
    (df.select(F.col(content).cast("string").alias("value")).write
     .option("lineSep", separator.decode("latin-1")).option("encoding", "ISO-8859-1")
     .option("maxRecordsPerFile", rows_per_file).text(path))
    return path


def read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    """The files below ``path``: columns ``path`` and ``content``."""
    return spark.read.format("binaryFile").load(path).select("path", "content")
