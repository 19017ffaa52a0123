"""Dense surrogate keys: the 1-based dense rank of a natural id, at any size.

The distinct ids are sorted into ranges, one per task, and numbered within
their range. A small table of ids per range tells how many come before each
range. The plan is the same for a hundred ids and for billions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.session import work_dir

# Ids are numbered as partition << 33 | place in the partition.
PLACE_BITS = 33


def dense_keys(ids: DataFrame, id_col: str, key_col: str, offset: int = 0) -> DataFrame:
    """(id, key) for every distinct non-NULL id: ``offset`` + its dense rank.

    The numbered ids are written once: ranges are drawn from a sample, so a
    second computation could draw them elsewhere.
    """
    spark, path = ids.sparkSession, work_dir(ids.sparkSession, "numbered-ids")
    distinct = ids.select(F.col(id_col).alias("id")).where(F.col("id").isNotNull()).distinct()
    (distinct.repartitionByRange("id").sortWithinPartitions("id")
     .select("id", F.monotonically_increasing_id().alias("place")).write.option("compression", "zstd").parquet(path))
    placed = spark.read.schema(f"id {distinct.dtypes[0][1]}, place long").parquet(path).select(
        "id", F.shiftright("place", PLACE_BITS).alias("range"),
        F.col("place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).alias("place"))
    # One row per range, however many ids there are.
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("range").agg(F.count(F.lit(1)).alias("n")).select(
        "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return placed.join(F.broadcast(starts), "range").select(
        F.col("id").alias(id_col), (F.col("before") + F.col("place") + F.lit(1 + offset)).cast("int").alias(key_col))


def with_dense_key(df: DataFrame, id_col: str, key_col: str, offset: int = 0) -> DataFrame:
    """Add ``key_col``: 1-based dense rank of ``id_col`` in binary text order.

    Equal ids share a key, repeats are kept and a NULL id gets key 0.
    """
    out = df.join(dense_keys(df, id_col, key_col, offset), on=id_col, how="left")
    return out.withColumn(key_col, F.coalesce(F.col(key_col), F.lit(0)).cast("int"))


def extend_dense_keys(stored: DataFrame, batch: DataFrame, id_col: str, key_col: str) -> DataFrame:
    """Keys for a later load: stored ids keep their key; new ids are numbered
    after the stored maximum, in id order among new ids only.

    Returns (id, key) for every distinct non-NULL id of ``stored`` or ``batch``.
    """
    top = stored.agg(F.max(key_col)).first()[0] or 0
    old = stored.select(id_col, key_col).where(F.col(id_col).isNotNull()).dropDuplicates([id_col])
    new_ids = batch.select(id_col).where(F.col(id_col).isNotNull()).join(old, id_col, "left_anti")
    return old.unionByName(dense_keys(new_ids, id_col, key_col, offset=top))
