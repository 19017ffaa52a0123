"""Encoding texts with a given tokenizer, remembering words already seen.

The tokenizers used here never merge across certain places of a text. So it
can be cut there, and a word that was encoded once never needs encoding again;
natural text repeats most of its words.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import regex

ID = np.dtype("<u4")
# Pieces remembered per Python worker; the memory starts afresh beyond it.
REMEMBERED = 500_000


# How byte-level BPE splits a text, with blanks and without.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# Characters outside these blocks may be letters in one version of Unicode only,
# and outside Latin, lower case can depend on the letters around.
UNSETTLED = re.compile(r"[^\0-ɏͰ-ԧ‐-⁞₠-₿぀-ヿ一-龥가-힣]")
NOT_LATIN = re.compile(r"[^\0-įı-ɏ‐-⁞]")


def byte_signs() -> dict[int, int]:
    """How byte-level tokenizer files write bytes: visible characters of Latin-1
    as themselves, all others, in order, as the characters from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: b for b in visible} | {b: 256 + i for i, b in enumerate(hidden)}


BYTE_SIGNS = byte_signs()


class WordMemory:
    """Encodes texts word by word and remembers the ids of every word."""

    def __init__(self) -> None:
        self.known: dict[str, bytes] = {}

    def words(self, text: str) -> list[str] | None:
        """The words of a text under the names by which they are known; None if it must stay whole."""
        raise NotImplementedError

    def learn(self, words: set[str]) -> None:
        """Add new words to ``known``."""
        raise NotImplementedError

    def whole(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, encoded in one go."""
        raise NotImplementedError

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of each text (little-endian unsigned 32-bit), equal to encoding it in one go."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        cut = [self.words(text) for text in texts]
        self.learn(set(chain.from_iterable(filter(None, cut))).difference(self.known))
        ids = self.known.__getitem__
        return [b"".join(map(ids, words)) if words else self.whole([text])[0] for text, words in zip(texts, cut)]


class Encoder(WordMemory):
    """Texts to token ids by a byte-level tokenizer file.

    Such tokenizers first split a text into words, digits, marks and blanks.
    Each distinct piece then only needs the file's merges, once.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core; more threads only wait for each other
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.merge = self.tokenizer.model.tokenize
        upper, lower = self.whole([" Ab", "ab"])
        self.folds = upper == lower  # case and blanks make no difference

    def words(self, text: str) -> list[str] | None:
        if self.folds:
            return None if NOT_LATIN.search(text) else WORD.findall(text.lower())
        return PIECE.findall(text) if text.isascii() or not UNSETTLED.search(text) else None

    def learn(self, words: set[str]) -> None:
        merge = self.merge
        for word in words:
            signs = word.encode().decode("latin-1").translate(BYTE_SIGNS)
            self.known[word] = array("I", [t.id for t in merge(signs)]).tobytes()

    def whole(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per file and Python worker."""
    return Encoder(path)


def encode_texts(texts: Iterable[str | None], path: str, end: int, at_once: int = 200) -> Iterator[bytes]:
    """Ids of each text followed by the id ``end``; NULL counts as empty."""
    encode, last, texts = encoder(path).encode, array("I", [end]).tobytes(), iter(texts)
    while some := [t or "" for t in islice(texts, at_once)]:
        for ids in encode(some):
            yield ids + last
