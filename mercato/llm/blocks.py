"""Documents in blocks of bounded size that share one dictionary each.

A task numbers what occurs in a block of its documents, say words, and keeps
only these numbers per document. The distinct entries alone travel to a table
of answers and back, so even the most common one makes one row per block and
not one per document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Characters of text in a block; a longer text is a block of its own.
BLOCK_CHARS = 4_000_000


def text_blocks(batches: Iterable[pa.RecordBatch], chars: int = BLOCK_CHARS) -> Iterator[tuple[int, pa.Array, list[str]]]:
    """The rows (key, text) of a task in blocks: number, keys and texts, NULL as empty."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        texts = [t or "" for t in batch.column(1).to_pylist()]
        ends = np.cumsum([len(t) for t in texts])
        start = 0
        while start < len(texts):
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + chars, side="right")))
            yield number, batch.column(0).slice(start, end - start), texts[start:end]
            number, start = number + 1, end


def one_row(columns: dict[str, object]) -> pa.RecordBatch:
    """A row whose arrays become lists."""
    return pa.RecordBatch.from_arrays(
        [pa.ListArray.from_arrays([0, len(c)], c) if isinstance(c, pa.Array)
         else pa.ListArray.from_arrays([0, len(c)], pa.array(c)) if isinstance(c, (np.ndarray, list))
         else pa.array([c]) for c in columns.values()], list(columns))


def with_answers(blocks: DataFrame, entries: str, answers: DataFrame) -> DataFrame:
    """``blocks`` with a list ``answers``: what the table ``answers`` (entry,
    answer) says to each of the block's ``entries``, in their order.

    Every entry must have one answer. A block without entries gets NULL.
    """
    asked = blocks.select("block", F.posexplode(entries).alias("at", "entry"))
    found = (asked.join(answers, "entry").groupBy("block")
             .agg(F.sort_array(F.collect_list(F.struct("at", "answer"))).alias("answers")))
    return blocks.drop(entries).join(found.select("block", "answers.answer"), "block", "left").withColumnRenamed(
        "answer", "answers")


def sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sum of each of the successive runs of ``values``, which may be empty."""
    total, ends = np.concatenate([[0], np.cumsum(values, dtype=np.int64)]), np.cumsum(sizes, dtype=np.int64)
    return total[ends] - total[ends - sizes]


def deal(by: np.ndarray, buckets: int, /, **columns: np.ndarray | int) -> pa.RecordBatch:
    """A row per bucket of the keys ``by`` with the bytes of its share of each of ``columns``; numbers stand in every row."""
    bucket = (by >> np.uint64(16)) % np.uint64(buckets)
    order = np.argsort(bucket.astype(np.uint16 if buckets < 1 << 16 else np.uint32), kind="stable")
    ends = np.concatenate([[0], np.cumsum(np.bincount(bucket.astype(np.int64), minlength=buckets))])
    rows = [pa.array(np.arange(buckets, dtype=np.int32))]
    for values in columns.values():
        if isinstance(values, np.ndarray):
            offsets = (ends * values.itemsize).astype(np.int32)
            rows.append(pa.Array.from_buffers(pa.binary(), buckets, [None, pa.py_buffer(offsets), pa.py_buffer(values[order])]))
        else:
            rows.append(pa.array(np.full(buckets, values, dtype=np.int64)))
    return pa.RecordBatch.from_arrays(rows, ["bucket", *columns]).filter(pa.array(np.diff(ends) > 0))


def dealt_columns(table: pa.Table, **types: str) -> list[np.ndarray]:
    """The named columns of all rows of ``table``, put together again."""
    return [np.frombuffer(b"".join(table[name].drop_null().to_pylist()), dtype) for name, dtype in types.items()]
