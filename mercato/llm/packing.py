"""Packing token sequences into fixed windows with minimum bin slack.

Documents longer than a window fill whole windows first; what remains of each
document stays in one piece. Each further window takes the longest remaining
piece and the multiset of other lengths that comes closest to the capacity,
found by a subset-sum over a bitset of reachable fill levels and read back as
counts per length.
"""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from mercato.llm.tokens import ID, encode_texts

# Tokens of remaining pieces that a task holds before it packs them.
BLOCK_TOKENS = 8_000_000


def best_fill(counts: Mapping[int, int], lengths: Sequence[int], capacity: int) -> dict[int, int]:
    """How many pieces of each length to take to come closest to ``capacity``.

    ``counts`` says how many there are of each of the ascending ``lengths``.
    Fill levels are bits of an integer; each length is offered in powers of two
    of its count, the longest first, until the capacity itself is reached.
    """
    reached, steps = 1, []
    mask = (1 << (capacity + 1)) - 1
    for at in range(bisect_right(lengths, capacity) - 1, -1, -1):
        length, take = lengths[at], 1
        left = min(counts[length], capacity // length)
        while left > 0:
            take = min(take, left)
            steps.append((length, take, reached))
            reached |= (reached << (length * take)) & mask
            left, take = left - take, take * 2
        if reached >> capacity:
            break
    level, chosen = reached.bit_length() - 1, defaultdict(int)
    for length, take, before in reversed(steps):
        if not before >> level & 1:
            chosen[length] += take
            level -= length * take
    return dict(chosen)


class Packer:
    """Assigns pieces to windows; ``add`` and ``finish`` yield (piece, window, offset)."""

    def __init__(self, window: int, first: int, block_tokens: int = BLOCK_TOKENS):
        self.window, self.next, self.block = window, first, block_tokens
        self.pieces: dict[int, list] = {}
        self.counts: dict[int, int] = {}
        self.lengths: list[int] = []  # ascending
        self.held = 0

    def add(self, piece, length: int) -> Iterator[tuple]:
        if length == self.window:
            yield piece, self.next, 0
            self.next += 1
            return
        if length not in self.pieces:
            insort(self.lengths, length)
            self.pieces[length], self.counts[length] = [], 0
        self.pieces[length].append(piece)
        self.counts[length] += 1
        self.held += length
        if self.held >= self.block:
            yield from self._pack(self.block // 2)

    def finish(self) -> Iterator[tuple]:
        yield from self._pack(0)

    def _pack(self, leave: int) -> Iterator[tuple]:
        while self.held > leave:
            longest, offset = self._take(self.lengths[-1])
            yield longest, self.next, 0
            chosen = best_fill(self.counts, self.lengths, self.window - offset)
            for length in (k for k, n in sorted(chosen.items(), reverse=True) for _ in range(n)):
                yield self._take(length)[0], self.next, offset
                offset += length
            self.next += 1

    def _take(self, length: int) -> tuple:
        piece = self.pieces[length].pop()
        self.counts[length] -= 1
        self.held -= length
        if not self.counts[length]:
            del self.pieces[length], self.counts[length], self.lengths[bisect_left(self.lengths, length)]
        return piece, length


def pack_documents(documents: DataFrame, tokenizer: str, end: int, window: int = 4096, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Tokenize ``documents`` and pack them into windows of ``window`` tokens.

    Returns a row per piece: the key, ``start`` (tokens of the document before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset``. Each partition fills its own windows, so
    nothing is shuffled and at most one window per partition stays part-empty.
    A NULL or empty text is a document of only the end token; a NULL key and
    repeated rows are packed like any other; other columns are left out.
    """
    tokenizer = os.fspath(tokenizer)
    width = window * ID.itemsize

    def pack(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer, rows = Packer(window, TaskContext.get().partitionId() << 40), []
        columns = [key, "start", "ids", "doc_tokens", "sequence_id", "offset", "length"]

        def placed(found: Iterable[tuple]) -> None:
            rows.extend((*piece, sequence, offset, len(piece[2]) // ID.itemsize) for piece, sequence, offset in found)

        for batch in batches:
            for doc, ids in zip(batch[key], encode_texts(batch[text], tokenizer, end)):
                for at in range(0, len(ids), width):
                    part = ids[at:at + width]
                    placed(packer.add((doc, at // ID.itemsize, part, len(ids) // ID.itemsize),
                                      len(part) // ID.itemsize))
                if len(rows) >= 2000:
                    yield pd.DataFrame(rows, columns=columns)
                    rows.clear()
        placed_last = packer.finish()
        while True:
            placed(x for _, x in zip(range(2000), placed_last))
            if not rows:
                return
            yield pd.DataFrame(rows, columns=columns)
            rows.clear()

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInPandas(
        pack, f"`{key}` {kind}, start long, ids binary, doc_tokens long, sequence_id long, offset long, length long")
