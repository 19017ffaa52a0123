"""Toxicity by compression distance.

One zstandard dictionary is trained on ordinary text, another on words that
toxic text uses more than ordinary text does. A window of a document that compresses
better once the second is at hand resembles toxic text. The savings of a
document's windows become a probability by a logistic calibration on
labelled documents that the dictionaries have not seen.
"""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 40
ORDINARY_BYTES, TOXIC_BYTES = 32_768, 1_024
HEADER_ROOM = 300  # a trained dictionary begins with coding tables
TRAINING_WINDOWS = 40_000


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionary contents and the weights of the savings' features."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]


def windows(text: str, size: int = WINDOW) -> list[bytes]:
    """Runs of whole words of at least ``size`` characters; the last may be shorter."""
    out, words, length = [], [], 0
    for word in text.lower().split():
        words.append(word)
        length += len(word) + 1
        if length >= size:
            out.append(f" {' '.join(words)} ".encode("utf-8", "replace"))
            words, length = [], 0
    if words:
        out.append(f" {' '.join(words)} ".encode("utf-8", "replace"))
    return out


def train_dictionary(samples: Sequence[bytes], size: int, segment: int) -> bytes:
    """The segments that recur most in ``samples``; their end where they are too few to train on."""
    try:
        return zstandard.train_dictionary(size + HEADER_ROOM, list(samples), k=segment, d=8).as_bytes()[-size:]
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


@lru_cache(maxsize=8)
def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(dictionary or b" " * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=3, dict_data=content, write_content_size=False, write_dict_id=False)


def features(text: str | None, ordinary: bytes, toxic: bytes) -> list[float]:
    """A constant and what the toxic dictionary saves: the best windows, their sum, the text's length."""
    plain, extended = compressor(ordinary).compress, compressor(ordinary + toxic).compress
    saved = np.asarray([len(plain(w)) - len(extended(w)) for w in windows(text or "")] or [0], dtype=float)
    best = np.sort(saved)[::-1]
    return [1.0, best[0], best[1:2].sum(), best[2:4].sum(), np.log1p(np.maximum(saved - 2, 0).sum()),
            np.log(len(saved))]


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    penalty = ridge * np.eye(x.shape[1])
    penalty[0, 0] = 1e-3
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + penalty, x.T @ (weight * (p - y)) + penalty @ w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def words_of_toxic(toxic: Counter, n_toxic: int, ordinary: Counter, n_ordinary: int) -> set[str]:
    """Words that a larger share of toxic texts holds than chance explains.

    Both counters say how many texts hold a word. The bound on the chance
    (Chernoff's) lets through one word at most, were all texts alike, so a word
    may well occur in ordinary texts too.
    """
    share, words = n_toxic / max(1, n_toxic + n_ordinary), len(toxic.keys() | ordinary.keys())

    def evidence(a: int, b: int) -> float:
        if a <= share * (a + b):
            return 0.0
        return a * np.log(a / (a + b) / share) + (b * np.log(b / (a + b) / (1 - share)) if b else 0.0)
    return {w for w, a in toxic.items() if evidence(a, ordinary[w]) > np.log(words)}


def fit(texts: Sequence[str | None], toxic: Sequence[int], weight: Sequence[float]) -> ToxicityModel:
    """Fit on labelled texts: every third calibrates, the others make the dictionaries."""
    rows = list(zip(texts, toxic, weight))
    train, held = [r for i, r in enumerate(rows) if i % 3], rows[::3]
    ordinary = [t for t, bad, _ in train if not bad and t]
    bad_words = [[w.strip(".,") for w in t.lower().split()] for t, bad, _ in train if bad and t]
    telling_words = words_of_toxic(Counter(w for words in bad_words for w in set(words)), len(bad_words),
                                   Counter(w for t in ordinary for w in {w.strip(".,") for w in t.lower().split()}),
                                   len(ordinary))
    telling = [[w for w in words if w in telling_words] for words in bad_words]
    pick = random.Random(0)
    usual = [w for t in ordinary for w in windows(t, 128)]
    usual = pick.sample(usual, min(len(usual), TRAINING_WINDOWS))
    pairs = [f" {' '.join(words[i:i + 2])} ".encode() for words in telling for i in range(0, len(words), 2)]
    dictionaries = (train_dictionary(usual, ORDINARY_BYTES, 32), train_dictionary(pairs, TOXIC_BYTES, 16))
    if not held:
        return ToxicityModel(*dictionaries, (0.0,) * 6)
    x = np.asarray([features(t, *dictionaries) for t, _, _ in held])
    return ToxicityModel(*dictionaries, tuple(fit_logistic(x, np.asarray([r[1] for r in held], dtype=float),
                                                           np.asarray([r[2] for r in held], dtype=float))))


def train(documents: DataFrame, labels: DataFrame, per_class: int = 3_000, key: str = "doc_id",
          text: str = "text") -> ToxicityModel:
    """Fit on at most ``per_class`` labelled documents of either class.

    The sample is chosen by a hash of the key and weighted back to the classes'
    true shares. Labels other than 0 and 1 and labels without document are left
    out. Without labels every text scores one half.
    """
    clean = labels.where("toxic in (0, 1)").select(key, "toxic").distinct()
    sizes = {r["toxic"]: r["count"] for r in clean.groupBy("toxic").count().collect()}
    rank = F.xxhash64(F.col(key).cast("string"))
    chosen = None
    for toxic in sorted(sizes):
        some = clean.where(F.col("toxic") == toxic).orderBy(rank, key).limit(per_class)
        chosen = some if chosen is None else chosen.unionByName(some)
    if chosen is None:
        return fit([], [], [])
    # At most two times per_class keys, so every task can hold them.
    rows = (documents.select(key, text).join(F.broadcast(chosen), key).orderBy(rank, text).collect())
    held = Counter(r["toxic"] for r in rows)
    return fit([r[text] for r in rows], [r["toxic"] for r in rows],
               [sizes[r["toxic"]] / sum(sizes.values()) * len(rows) / held[r["toxic"]] for r in rows])


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """Probability (0 to 1) that a text is toxic; NULL and empty texts get that of an ordinary text without words."""
    weights = np.asarray(model.weights)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([float(1 / (1 + np.exp(-np.clip(np.dot(features(t, model.ordinary, model.toxic), weights),
                                                         -30, 30)))) for t in texts], dtype=float)
    return score(text)
