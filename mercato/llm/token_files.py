"""Token ids in seekable zstandard files.

A file is a row of independent zstandard frames, one per document, then a
frame with the documents' keys, and last a seek table (a skippable frame that
plain zstandard readers pass over) with each frame's sizes and checksum. A
reader finds a document through the table and decompresses only its frame.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.llm.storage import read_binary_files, stage, write_binary_files
from mercato.llm.tokens import ID, encode_texts

# The seekable format's skippable frame and the number that ends every file.
TABLE_FRAME, FILE_END = 0x184D2A5E, struct.pack("<I", 0x8F92EAB1)
WITH_CHECKSUMS = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
NO_KEY = -2**63
FILE_BYTES = 16_000_000


class TokenFile:
    """Collects documents for one file; ``content`` is all of it but ``FILE_END``."""

    def __init__(self, width: np.dtype):
        self.width, self.frames, self.entries, self.keys, self.bytes = width, [], [], [], 0
        self.compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)

    def _frame(self, data: bytes) -> None:
        packed = self.compressor.compress(data)
        self.frames.append(packed)
        self.entries.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        self.bytes += len(packed)

    def add(self, key: int | None, ids: bytes) -> None:
        self.keys.append(NO_KEY if key is None else key)
        self._frame(np.frombuffer(ids, ID).astype(self.width).tobytes())

    def content(self) -> bytes:
        self._frame(np.asarray([self.width.itemsize, *self.keys], dtype="<i8").tobytes())
        table = np.asarray(self.entries, dtype=ENTRY).tobytes() + struct.pack("<IB", len(self.entries), WITH_CHECKSUMS)
        return b"".join(self.frames) + struct.pack("<II", TABLE_FRAME, len(table) + len(FILE_END)) + table


def read_frames(content: bytes, wanted: set[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
    """(key, tokens before it in the file, ids) of the wanted or all documents.

    Frames of other documents are not decompressed. Fails on a file without
    seek table and on a frame that doesn't match its checksum.
    """
    if content[-4:] != FILE_END:
        raise ValueError("the file doesn't end with a seek table")
    n, _ = struct.unpack("<IB", content[-9:-4])
    entries = np.frombuffer(content, ENTRY, n, len(content) - 9 - n * ENTRY.itemsize)
    ends, reader = np.cumsum(entries["packed"], dtype=np.int64), zstandard.ZstdDecompressor()

    def frame(i: int) -> bytes:
        data = reader.decompress(content[ends[i] - entries["packed"][i]:ends[i]])
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != entries["checksum"][i]:
            raise ValueError(f"frame {i} doesn't match its checksum")
        return data

    itemsize, *keys = np.frombuffer(frame(n - 1), "<i8").tolist()
    before = np.cumsum(entries["size"], dtype=np.int64) - entries["size"]
    for i, key in enumerate(keys):
        if wanted is None or key in wanted:
            yield (None if key == NO_KEY else key, int(before[i]) // itemsize,
                   np.frombuffer(frame(i), f"<u{itemsize}").astype(ID).tobytes())


def write_tokens(documents: DataFrame, tokenizer: str, end: int, vocabulary: int, key: str = "doc_id",
                 text: str = "text") -> str:
    """Encode ``documents`` and write them in ascending order of their integer key.

    Returns the folder. ``vocabulary`` is the number of ids; up to 65,536 take
    two bytes each. A NULL or empty text is written as the end token alone;
    NULL keys come first; rows with equal keys are ordered by their text.
    """
    tokenizer, width = os.fspath(tokenizer), np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")

    def files(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        file = TokenFile(width)
        for batch in batches:
            keys = (None if pd.isna(k) else int(k) for k in batch[key])
            for doc, ids in zip(keys, encode_texts(batch[text], tokenizer, end)):
                file.add(doc, ids)
                if file.bytes >= FILE_BYTES:
                    yield pd.DataFrame({"content": [file.content()]})
                    file = TokenFile(width)
        if file.keys:
            yield pd.DataFrame({"content": [file.content()]})

    ordered = documents.select(key, text).repartitionByRange(key).sortWithinPartitions(key, text)
    return write_binary_files(ordered.mapInPandas(files, "content binary"), "content", FILE_END, "tokens", 1)


def read_tokens(spark: SparkSession, folder: str, wanted: set[int] | None = None) -> DataFrame:
    """Documents of a token folder: path, key, before (tokens ahead in the file), ids.

    ``wanted`` names the keys to read; the others stay compressed.
    """
    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows, held = [], 0
                for row in read_frames(content, wanted):
                    rows.append((path, *row))
                    held += len(row[2])
                    if held >= FILE_BYTES:
                        yield pd.DataFrame(rows, columns=["path", "key", "before", "ids"]).astype({"key": "Int64"})
                        rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=["path", "key", "before", "ids"]).astype({"key": "Int64"})

    return read_binary_files(spark, folder).mapInPandas(read, "path string, key long, before long, ids binary")


def token_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Per written document its place among all ids: key, start, n_tokens, ids_crc32."""
    found = stage(read_tokens(spark, folder).select(
        "path", "key", "before", (F.length("ids") / ID.itemsize).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32")), "token-positions")
    # One row per file, in the order of their keys.
    files = found.groupBy("path").agg(F.min(F.coalesce("key", F.lit(NO_KEY))).alias("first"),
                                      F.max(F.coalesce("key", F.lit(NO_KEY))).alias("last"),
                                      F.sum("n_tokens").alias("total"))
    ahead = Window.orderBy("first", "last", "path").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("path", F.coalesce(F.sum("total").over(ahead), F.lit(0)).alias("ahead"))
    return found.join(files, "path").select("key", (F.col("ahead") + F.col("before")).alias("start"),
                                            "n_tokens", "ids_crc32")
