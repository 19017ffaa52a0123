"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import os

from corpus_pipeline import drop_contaminated, keep_one_copy
from mercato.llm.storage import CLEAN_UP, stage

DOCUMENTS = "doc_id long, text string"
ITEM = "which of these ten made up words comes last of all"


def spared(spark, scratch, rows):
    """The rows that stay beside a benchmark of one long and one single-word item."""
    items = [("long", ITEM), ("short", "The")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return sorted(map(tuple, drop_contaminated(spark, spark.createDataFrame(rows, DOCUMENTS), scratch).collect()), key=str)


def test_short_benchmark_items_spare_documents_that_only_contain_them(spark, scratch):
    rows = [(1, "the cat and the dog"), (2, f"before {ITEM} after"), (3, "the"), (4, None)]
    assert spared(spark, scratch, rows) == [rows[0], rows[3]]


def test_contaminated_rows_without_id_go(spark, scratch):
    rows = [(None, f"before {ITEM} after"), (None, "clean"), (5, ITEM), (5, ITEM)]
    assert spared(spark, scratch, rows) == [rows[1]]


def test_one_row_stays_of_repeated_rows_and_copies_without_id(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(20)) for x in "abc")
    rows = [(10, a), (10, a), (9, a), (None, a), (None, b), (None, b), (3, c), (4, None), (4, None)]
    kept = keep_one_copy(spark, spark.createDataFrame(rows, DOCUMENTS), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(9, a), (None, b), (3, c), (4, None)], key=str)


def test_a_written_stage_leaves_no_shuffle_files(spark):
    def shuffle_files() -> set[str]:
        folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
        return {f for folder in folders for _, _, files in os.walk(folder) for f in files if f.startswith("shuffle_")}

    before, setting = shuffle_files(), spark.conf.get(CLEAN_UP, None)
    written = stage(spark.range(1000).groupBy("id").count(), "numbers")
    assert shuffle_files() <= before and spark.conf.get(CLEAN_UP, None) == setting
    assert written.count() == 1000
