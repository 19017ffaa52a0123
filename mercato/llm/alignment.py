"""Which tokens of two tokenizers stand for the same stretches of text.

Both encode every text, and each token ends at some byte of it. Where a token
of each ends at the same byte, the two are linked, and the tokens since the
last such byte form a group. How often two ids are linked in the whole corpus
tells how well they correspond.

Tokens stay in Arrow arrays from the tokenizers to the result: ends are
running sums within each document, links a join on (document, end), and links
are counted per block of documents before Spark merges the counts.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.blocks import one_row, sums, text_blocks, with_answers
from mercato.llm.storage import stage
from mercato.llm.tokens import BYTE_SIGNS, ID, WordMemory, encoder

NAMES = ("n_a", "n_b", "n_groups", "n_links")
# Characters of text in a block: its tokens stay in memory in several columns.
BLOCK_CHARS = 1_000_000
BLANK = "▁"  # how sentence-piece files write a blank
B_ID = (1 << 32) - 1  # a pair is the id of A, then that of B in the low 32 bits


@lru_cache(maxsize=2)
def byte_entries(path: str) -> pa.Array:
    """The bytes of each id of a byte-level tokenizer file."""
    byte = {chr(sign): b for b, sign in BYTE_SIGNS.items()}
    words = encoder(path).tokenizer.get_vocab(with_added_tokens=True)
    entries = [b""] * (max(words.values()) + 1)
    for word, number in words.items():
        entries[number] = bytes(byte[c] for c in word)
    return pa.array(entries, pa.binary())


class PieceEncoder(WordMemory):
    """Texts to ids by a sentence-piece file, which puts a blank before each text."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.blank = np.array([self.model.piece_to_id(BLANK)], ID).tobytes()
        self.by_word = not any(BLANK in p.lstrip(BLANK) for p in pieces)  # no piece goes on into the next word
        self.entries = pa.array([bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace(BLANK, " ").encode()
                                 for i, p in enumerate(pieces)], pa.binary())

    def words(self, text: str) -> list[str] | None:
        whole = not self.by_word or text[:1] in ("", " ") or "  " in text or BLANK in text
        return None if whole else text.split(" ")

    def whole(self, texts: list[str]) -> list[bytes]:
        return [array("I", ids).tobytes() for ids in self.model.encode(texts, num_threads=1)]

    def learn(self, words: set[str]) -> None:
        new = list(words)
        self.known.update(zip(new, self.whole(new)))
        self.known[""] = self.blank  # after a blank at the end


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder per file and Python worker."""
    return PieceEncoder(path)


def lists(values: np.ndarray, sizes: list[int]) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), pa.array(values))


def token_lists(found: list[bytes]) -> pa.ListArray:
    return lists(np.frombuffer(b"".join(found), ID), [len(f) // ID.itemsize for f in found])


def joined_bytes(tokens: pa.ListArray, entries: pa.Array) -> pa.Array:
    """Each document's tokens as one value: their bytes already lie side by side."""
    parts = entries.take(tokens.values)
    ends = np.frombuffer(parts.buffers()[1], np.int32, len(parts) + 1)[tokens.offsets.to_numpy()]
    return pa.Array.from_buffers(pa.binary(), len(tokens), [None, pa.py_buffer(ends.copy()), parts.buffers()[2]])


def token_ends(tokens: pa.ListArray, entries: pa.Array) -> pa.Table:
    """A row per token: its document, the byte at which it ends there, its id and its place in the block."""
    doc, ids = pc.list_parent_indices(tokens), tokens.flatten()
    running = pc.cumulative_sum(pc.cast(pc.binary_length(entries.take(ids)), pa.int64()))
    start = np.concatenate([[0], running.to_numpy()])[tokens.offsets.to_numpy()[:-1] - tokens.offsets[0].as_py()]
    return pa.table({"doc": doc, "end": pc.subtract(running, pa.array(start).take(doc)), "id": ids,
                     "at": pa.array(np.arange(len(ids)))})


def joined_ids(ids: pa.ChunkedArray, last: np.ndarray) -> pa.Array:
    """The ids up to each of the places ``last`` as text, cut there."""
    groups = pa.ListArray.from_arrays(np.concatenate([[0], last + 1]).astype(np.int32),
                                      pc.cast(ids, pa.string()).combine_chunks())
    return pc.binary_join(groups, ",")


def align(texts: list[str], a_path: str, b_path: str) -> dict[str, object]:
    """Links and groups of a block of texts: totals and groups' digests per
    text, and the distinct pairs of each text as numbers of the block's pairs."""
    spaced = [" " + t if t else "" for t in texts]
    a, a_entries = token_lists(encoder(a_path).encode(spaced)), byte_entries(a_path)
    b, b_entries = token_lists(piece_encoder(b_path).encode(texts)), piece_encoder(b_path).entries

    whole = pa.array([t.encode() for t in spaced], pa.binary())
    kept = pc.and_(pc.equal(joined_bytes(a, a_entries), whole), pc.equal(joined_bytes(b, b_entries), whole))
    a, b = (pc.if_else(kept, tokens, pa.scalar([], tokens.type)) for tokens in (a, b))
    left, right = token_ends(a, a_entries), token_ends(b, b_entries)
    links = left.join(right, ["doc", "end"], join_type="inner", right_suffix="_b", use_threads=False).sort_by("at")
    n_links = np.bincount(links["doc"].to_numpy(), minlength=len(texts))

    groups = pc.binary_join_element_wise(joined_ids(left["id"], links["at"].to_numpy()),
                                         joined_ids(right["id"], links["at_b"].to_numpy()), "|")
    written = pc.binary_join(lists(groups, n_links), ";")
    digests = [sha256(g.as_buffer()).hexdigest() if n else "" for g, n in zip(written, n_links)]

    pair = pc.bit_wise_or(pc.shift_left(pc.cast(links["id"], pa.int64()), 32), pc.cast(links["id_b"], pa.int64()))
    number = pair.combine_chunks().dictionary_encode()
    per_doc = (pa.table({"doc": links["doc"], "pair": number.indices})
               .group_by(["doc", "pair"], use_threads=False).aggregate([([], "count_all")]).sort_by("doc"))
    counts = np.bincount(number.indices.to_numpy(), minlength=len(number.dictionary))
    return {"n_a": pc.list_value_length(a), "n_b": pc.list_value_length(b), "n_groups": n_links, "n_links": n_links,
            "digests": pa.array(digests, pa.string()),
            "sizes": np.bincount(per_doc["doc"].to_numpy(), minlength=len(texts)).astype(np.int32),
            "entries": per_doc["pair"].combine_chunks(), "times": per_doc["count_all"].combine_chunks(),
            "pairs": number.dictionary, "links": counts}


def linked_ids(blocks: DataFrame) -> DataFrame:
    """How many links of the whole corpus hold each pair of ids: ``entry``,
    ``links`` and whether no pair with the same id of B has more (``best``)."""
    found = (blocks.select(F.explode(F.arrays_zip("pairs", "links")).alias("p"))
             .groupBy(F.col("p.pairs").alias("entry")).agg(F.sum("p.links").alias("links")))
    same_b = Window.partitionBy(F.col("entry").bitwiseAND(F.lit(B_ID)))  # as many rows as A has ids, at most
    return found.withColumn("best", F.col("links") == F.max("links").over(same_b))


def aligned_tokens(documents: DataFrame, byte_level: str, pieces: str, key: str = "doc_id", text: str = "text",
                   block_chars: int = BLOCK_CHARS) -> tuple[DataFrame, DataFrame]:
    """Align the tokens of a byte-level tokenizer (A) with those of a sentence-piece one (B).

    The first table returned has a row per document: the key, ``n_a``, ``n_b``
    (tokens), ``n_groups``, ``n_links``, ``n_best`` (links whose pair is the
    most frequent one of its B id, ties included), ``count_sum`` (the links'
    corpus-wide counts added up) and ``groups_sha256``, a digest of the ids of
    all groups. The second one has a row per pair of linked ids: ``a``, ``b``,
    ``links`` and ``best``.

    B puts a blank before each text, so A gets one too. NULL and empty texts,
    and texts whose characters B changes, have no tokens: zeros and an empty
    digest. Repeated rows count each time; other columns are left out.
    """
    a_path, b_path = os.fspath(byte_level), os.fspath(pieces)
    kind = documents.schema[key].dataType.simpleString()

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, keys, texts in text_blocks(batches, block_chars):
            yield one_row({"block": block, "keys": keys, **align(texts, a_path, b_path)})

    def rate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                keys, digests, sizes, entries, times, answers, *totals = (
                    batch.column(name)[row].values
                    for name in ("keys", "digests", "sizes", "entries", "times", "answers", *NAMES))
                at, n = entries.to_numpy(), times.to_numpy()
                scores = [np.zeros(len(keys), np.int64)] * 2 if answers is None else [
                    sums(answers.field(name).to_numpy(zero_copy_only=False)[at] * n, sizes.to_numpy())
                    for name in ("best", "links")]
                yield pa.RecordBatch.from_arrays([keys, *totals, *map(pa.array, scores), digests],
                                                 [key, *NAMES, "n_best", "count_sum", "groups_sha256"])

    blocks = stage(documents.select(key, text).mapInArrow(
        link, f"block long, keys array<{kind}>, n_a array<int>, n_b array<int>, n_groups array<long>, n_links array<long>, "
              "digests array<string>, sizes array<int>, entries array<int>, times array<long>, pairs array<long>, "
              "links array<long>"), "aligned-blocks")
    counts = stage(linked_ids(blocks), "linked-ids")
    per_document = with_answers(blocks.drop("links"), "pairs", counts.select("entry", F.struct("links", "best").alias("answer")))
    totals = ", ".join(f"{name} long" for name in (*NAMES, "n_best", "count_sum"))
    return (per_document.withColumns({n: F.col(n).cast("array<long>") for n in NAMES})
            .mapInArrow(rate, f"`{key}` {kind}, {totals}, groups_sha256 string"),
            counts.select(F.shiftright("entry", 32).cast("int").alias("a"),
                          F.col("entry").bitwiseAND(F.lit(B_ID)).cast("int").alias("b"), "links", "best"))
