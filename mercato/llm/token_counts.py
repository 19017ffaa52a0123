"""How many tokens each text has, without keeping token ids.

A byte-level tokenizer first splits a text into words, runs of digits, marks
and blanks, and never merges across them. So each distinct piece is encoded
once in the whole corpus, and a text has as many tokens as its pieces have.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.blocks import BLOCK_CHARS, one_row, sums, text_blocks
from mercato.llm.storage import stage
from mercato.llm.tokens import PIECE, REMEMBERED, UNSETTLED


@lru_cache(maxsize=2)
def tokenizer_of(path: str):
    """The tokenizer in a file, and a pattern of its special tokens' names or None."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    made = json.loads(tokenizer.to_str())
    split = made["pre_tokenizer"] or {}
    whole = [t["content"] for t in made["added_tokens"]]
    if (made["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"]
            or any(t[kind] for t in made["added_tokens"] for kind in ("single_word", "lstrip", "rstrip"))):
        raise ValueError(f"{path} doesn't split texts as plain byte-level BPE does")
    return tokenizer, re.compile("(" + "|".join(map(re.escape, whole)) + ")") if whole else None


def splitter(path: str) -> Callable[[str], list[str]]:
    """A function that cuts a text into the pieces that are encoded apart."""
    tokenizer, special = tokenizer_of(path)

    def plain(text: str) -> list[str]:
        if text.isascii() or not UNSETTLED.search(text):
            return PIECE.findall(text)
        return [text[a:b] for _, (a, b) in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def split(text: str) -> list[str]:
        if special is None or not special.search(text):
            return plain(text)
        parts = special.split(text)  # every second one is a special token's name
        return [piece for i, part in enumerate(parts) for piece in ([part] if i % 2 else plain(part))]

    return split


def squeezed(numbers: np.ndarray) -> bytes:
    """32-bit numbers compressed, like bytes side by side."""
    return zstandard.compress(np.ascontiguousarray(numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T).tobytes())


def restored(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<i4").ravel()


def block_frequencies(found: list[Counter[str]], shares: int) -> dict[str, object]:
    """The piece frequencies of a block's texts, by numbers of its distinct pieces.

    The pieces are dealt into ``shares`` by a hash, so that equal pieces of all
    blocks can meet, and numbered share by share.
    """
    numbers: dict[str, int] = {}
    entries = np.array([numbers.setdefault(piece, len(numbers)) for texts in found for piece in texts], np.int64)
    sizes = np.array([len(texts) for texts in found], np.int64)
    times = np.array([n for texts in found for n in texts.values()], np.int64)
    share = np.array([crc32(piece.encode()) % shares for piece in numbers], np.int64)
    order = np.argsort(share, kind="stable")
    new_number = np.empty_like(order)
    new_number[order] = np.arange(len(order))
    entries = new_number[entries]
    by_text = np.lexsort((entries, np.repeat(np.arange(len(found)), sizes)))  # small steps compress well
    listed, cuts = list(numbers), np.searchsorted(share[order], np.arange(1, shares))
    pieces = [json.dumps([listed[i] for i in part], ensure_ascii=False).encode() for part in np.split(order, cuts)]
    return {"sizes": squeezed(sizes), "steps": squeezed(np.diff(entries[by_text], prepend=0)),
            "times": squeezed(times[by_text]), "pieces": pa.array([zstandard.compress(p) for p in pieces], pa.binary())}


def piece_counts(blocks: DataFrame, tokenizer: str) -> DataFrame:
    """Per ``block`` the number of tokens of each of its pieces, share by share.

    All blocks' pieces of a share meet in one task, which encodes each distinct
    one once. A piece comes at most once from each block, however common.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, known = tokenizer_of(tokenizer)[0].encode_batch_fast, {}
        for batch in batches:
            counts = []
            for packed in batch.column("pieces"):
                pieces = json.loads(zstandard.decompress(packed.as_py()))
                if len(known) > REMEMBERED:
                    known.clear()
                new = [p for p in pieces if p not in known]
                known.update(zip(new, map(len, encode(new, add_special_tokens=False))))
                counts.append(squeezed(np.array([known[p] for p in pieces], np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("block"), batch.column("share"), pa.array(counts, pa.binary())],
                                             ["block", "share", "counts"])

    asked = blocks.select("block", F.posexplode("pieces").alias("share", "pieces")).repartition("share")
    return (asked.mapInArrow(count, "block long, share int, counts binary").groupBy("block")
            .agg(F.sort_array(F.collect_list(F.struct("share", "counts"))).alias("found"))
            .select("block", F.col("found.counts").alias("counts")))


def token_counts(documents: DataFrame, tokenizer: str, limit: int = 1024, key: str = "doc_id", text: str = "text",
                 block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The key, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than
    ``limit`` tokens) of every row of ``documents``.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file on all
    machines. Names of special tokens inside a text count as that one token.
    NULL and empty texts have no tokens; repeated rows and rows without key
    are counted like any other; other columns are left out.
    """
    tokenizer = os.fspath(tokenizer)
    kind = documents.schema[key].dataType.simpleString()
    shares = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = splitter(tokenizer)
        for block, keys, texts in text_blocks(batches, block_chars):
            yield one_row({"block": block, "keys": keys, "n_bytes": np.array([len(t.encode()) for t in texts]),
                           **block_frequencies([Counter(split(t)) for t in texts], shares)})

    def total(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, n_bytes, *packed, counts in zip(*batch.columns):
                sizes, steps, times = (restored(p.as_py()) for p in packed)
                tokens = np.concatenate([restored(c) for c in counts.as_py()])
                n = sums(tokens[np.cumsum(steps, dtype=np.int64)] * times.astype(np.int64), sizes)
                yield pa.RecordBatch.from_arrays([keys.values, n_bytes.values, pa.array(n), pa.array(n > limit)],
                                                 [key, "n_bytes", "n_tokens", "over_limit"])

    blocks = stage(documents.select(key, text).mapInArrow(
        frequencies, f"block long, keys array<{kind}>, n_bytes array<long>, sizes binary, steps binary, times binary, "
                     "pieces array<binary>"), "piece-frequencies")
    return (blocks.join(piece_counts(blocks, tokenizer), "block")
            .select("keys", "n_bytes", "sizes", "steps", "times", "counts")
            .mapInArrow(total, f"`{key}` {kind}, n_bytes long, n_tokens long, over_limit boolean"))
