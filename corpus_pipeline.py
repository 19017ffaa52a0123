"""From raw documents to packed training sequences.

Stages run in order, each on all that the one before kept; between stages the
documents are written to the cluster's shared folder and read again, so a
lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.line_spread import remove_spread_lines
from mercato.llm.near_copies import near_copy_groups
from mercato.llm.packing import pack_documents
from mercato.llm.positional_index import benchmark_overlap
from mercato.llm.quality import rate_quality
from mercato.llm.storage import stage
from mercato.llm.text import row_key


def keep_accepted(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that read unlike trusted text of their language."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return rate_quality(docs, labels).where("accepted").select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that many sources share out of all documents but the first."""
    return remove_spread_lines(docs).select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies.

    Rows with the same id and text are one document; one without id is kept
    only where no other of its group has an id.
    """
    rows = docs.withColumn("_row", row_key("doc_id", "text"))
    ids = rows.select("_row", "doc_id").distinct()
    first = (near_copy_groups(rows, "_row").select("_row", "component_id").distinct().join(ids, "_row")
             .groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first")))
    return rows.dropDuplicates(["_row"]).join(first.select("first._row"), "_row", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item.

    A shorter item only condemns documents of which it is more than half.
    """
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    rows = docs.withColumn("_row", row_key("doc_id", "text"))
    hit = benchmark_overlap(rows.select("_row", "text"), benchmark, key="_row").where(
        "longest >= 10 or 2 * longest > n_words").select("_row")
    return rows.join(hit, "_row", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 4096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end=2)


STAGES = [
    ("quality classifier", keep_accepted),
    ("line dedup", drop_boilerplate),
    ("near-duplicate join", keep_one_copy),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` below ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
