"""Token counts, token alignment and vector codes against plain versions."""

from __future__ import annotations

import math
import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercato.llm import alignment, vector_codes
from mercato.llm.alignment import aligned_tokens
from mercato.llm.token_counts import token_counts
from mercato.llm.vector_codes import codebook_digest, compress_vectors, with_label_error

ODD_TEXTS = [None, "", " ", "  a", "a  b ", "the cat sat", "the cat sat", "Don't stop.,! 12,345", "x▁y", "՘ \U00010940a",
             "ünïcode 日本語 ไทย 🎉🎉", "<|endoftext|>", "a <|endoftext|>\n\n b<s> <0x41>", "\x00\t\r\n z", " y " * 40, "na" * 5000]


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(ODD_TEXTS)] + [(5, ODD_TEXTS[5], "x", 1), (None, "no key", "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, entry string, block int").repartition(3)


def test_token_counts_equal_the_tokenizers(spark, documents):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path("byte_bpe_50k.json"))
    found = token_counts(documents, path("byte_bpe_50k.json"), limit=20, block_chars=30).collect()
    expected = []
    for r in documents.collect():
        n = len(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids)
        expected.append((r["doc_id"], len((r["text"] or "").encode()), n, n > 20))
    assert Counter(map(tuple, found)) == Counter(expected)
    assert token_counts(documents.limit(0), path("byte_bpe_50k.json")).count() == 0
    assert {r["n_tokens"] for r in token_counts(documents.where("text = ''"), path("byte_bpe_50k.json")).collect()} == {0}


def test_other_kinds_of_tokenizers_are_refused(documents):
    with pytest.raises(Exception, match="plain byte-level"):
        token_counts(documents, path("word_bpe_49k.json")).collect()


def plain_links(text: str | None) -> tuple[list[int], list[int], list[tuple[int, int]], list[str]]:
    """Ids of both tokenizers, linked pairs and groups of one text, token by token."""
    a_bytes = alignment.byte_entries(path("byte_bpe_50k.json")).to_pylist()
    pieces = alignment.piece_encoder(path("piece_bpe_32k.model"))
    a = alignment.encoder(path("byte_bpe_50k.json")).tokenizer.encode(" " + text, add_special_tokens=False).ids if text else []
    b = pieces.model.encode(text) if text else []
    b_bytes = [pieces.entries[i].as_py() for i in b]
    if not text or b"".join(b_bytes) != (" " + text).encode():
        return [], [], [], []
    ends_a = dict(zip(np.cumsum([len(a_bytes[i]) for i in a]).tolist(), range(len(a))))
    ends_b = dict(zip(np.cumsum([len(x) for x in b_bytes]).tolist(), range(len(b))))
    links, groups, from_a, from_b = [], [], 0, 0
    for end in sorted(ends_a.keys() & ends_b.keys()):
        i, j = ends_a[end], ends_b[end]
        links.append((a[i], b[j]))
        groups.append(",".join(map(str, a[from_a:i + 1])) + "|" + ",".join(map(str, b[from_b:j + 1])))
        from_a, from_b = i + 1, j + 1
    return a, b, links, groups


def test_alignment_equals_a_token_by_token_version(spark, documents):
    per_document, pairs = aligned_tokens(documents, path("byte_bpe_50k.json"), path("piece_bpe_32k.model"), block_chars=30)
    rows = [(r["doc_id"], *plain_links(r["text"])) for r in documents.collect()]
    counts = Counter(link for _, _, _, links, _ in rows for link in links)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    expected = [(doc, len(a), len(b), len(groups), len(links), sum(counts[x] == best[x[1]] for x in links),
                 sum(counts[x] for x in links), sha256(";".join(groups).encode()).hexdigest() if a else "")
                for doc, a, b, links, groups in rows]
    assert Counter(map(tuple, per_document.collect())) == Counter(expected)
    assert {(r["a"], r["b"]): r["links"] for r in pairs.collect()} == dict(counts)
    assert all(r["best"] == (r["links"] == best[r["b"]]) for r in pairs.collect())
    empty, none = aligned_tokens(documents.where("text = ''"), path("byte_bpe_50k.json"), path("piece_bpe_32k.model"))
    assert [tuple(r)[1:] for r in empty.collect()] == [(0, 0, 0, 0, 0, 0, "")] and none.count() == 0


def plain_codes(rows: list[tuple], parts: int, entries: int, rounds: int) -> tuple[list[tuple], list]:
    """Codes by comparing every vector with every entry."""
    kept = [(k, c, [math.floor(1024 * x) for x in v]) for k, v, c in rows
            if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
    wide = len(kept[0][2]) // parts
    cut = [[v[p * wide:(p + 1) * wide] for p in range(parts)] for _, _, v in kept]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]

    def nearest(point, book):
        return min((sum((x - y) ** 2 for x, y in zip(point, e)), i) for i, e in enumerate(book))
    for _ in range(rounds):
        for p in range(parts):
            members = {}
            for c in cut:
                members.setdefault(nearest(c[p], books[p])[1], []).append(c[p])
            books[p] = [[sum(x) // len(x) for x in zip(*members[i])] if i in members else e
                        for i, e in enumerate(books[p])]
    found = [[nearest(c[p], books[p]) for p in range(parts)] for c in cut]
    return [(k, c, "".join(f"{i:02x}" for _, i in f), sum(d for d, _ in f)) for (k, c, _), f in zip(kept, found)], books


@pytest.mark.parametrize("entries", [7, 256])
def test_vector_codes_equal_comparing_everything(spark, entries):
    pick = np.random.default_rng(3)
    centers = pick.normal(size=(9, 8))
    rows = [(i, [float(np.float32(x)) for x in centers[i % 9] + pick.normal(scale=0.05, size=8)], i % 3 or None)
            for i in range(900)]
    rows += [(1000 + i, [0.25] * 8, 7) for i in range(400)]  # one very common vector
    rows += [(5, rows[5][1], rows[5][2]), (None, [0.5] * 8, 1), (2000, None, 1), (2001, [0.1] * 7 + [None], 1),
             (2002, [math.nan] * 8, 1), (2003, [math.inf] + [0.0] * 7, 1), (2004, [], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("code", F.lit("x"))
    codes, books = compress_vectors(vectors.repartition(3), entries=entries, block_rows=300)
    expected, plain = plain_codes(rows, 4, entries, 4)
    assert codebook_digest(books) == codebook_digest([np.asarray(b) for b in plain])
    assert Counter(map(tuple, codes.collect())) == Counter(expected)
    errors = Counter()
    for _, c, _, e in expected:
        errors[c] += e
    assert {r["label"]: r["label_error"] for r in with_label_error(codes).collect()} == dict(errors)


def test_balls_cover_their_points():
    points = np.random.default_rng(1).integers(-50, 50, (3000, 4))
    points[:1000] = 3
    tree = vector_codes.build_tree(points)
    assert sorted(tree.order) == list(range(3000)) and (tree.total[-1] == points.sum(axis=0)).all()
    for ball, (first, last) in enumerate(tree.span):
        inside = points[tree.order[first:last]]
        assert np.sqrt(((inside - tree.center[ball]) ** 2).sum(axis=1)).max() <= tree.radius[ball] + 1e-9
        assert (tree.total[ball] == inside.sum(axis=0)).all()


def test_tables_without_vectors_have_no_codes(spark):
    none = spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int")
    codes, books = compress_vectors(none)
    assert codes.count() == 0 and books == []
    assert with_label_error(codes).columns == ["vec_id", "label", "code", "error", "label_error"]
