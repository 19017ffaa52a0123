"""Batched writes to an external relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 2000,
               properties: dict[str, str] | None = None, num_partitions: int | None = None) -> None:
    """Append ``df`` to ``table`` in multi-row batches of ``batch_size``.

    Spark commits each partition in its own transaction; callers that need
    all-or-nothing semantics validate and de-duplicate the rows first (see
    ``plans.warehouse.validate_load`` and ``operators.insert``) and write
    into a staging table that a single statement then publishes.
    ``num_partitions`` caps the number of concurrent connections.
    """
    if batch_size <= 0:
        raise ValueError("batch_size must be positive")
    writer = (df.write.format("jdbc").mode("append")
              .option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size))
              .option("isolationLevel", "READ_COMMITTED"))
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
