"""Models on held-out rows, packing and file formats by round trips."""

from __future__ import annotations

import glob
import gzip
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercato.llm import toxicity
from mercato.llm.archives import make_record, read_archives, salvage, write_archives
from mercato.llm.fingerprints import fingerprint, likeness
from mercato.llm.packing import Packer, best_fill, pack_documents
from mercato.llm.shingles import shingle_set
from mercato.llm.token_files import FILE_END, TokenFile, read_frames, token_positions, write_tokens
from mercato.llm.tokens import Encoder

ODD_TEXTS = ["a  b", "a\n b", "\n\nfoo bar. \n baz", "Don't stop.,! it's x.'s", "ΑΣ. ΟΔΟΣ éa ́b", "", " x  y",
             "İstanbul, <|endoftext|> x", "x \t y\r\nz", "3.14, 5.", "...", "A B.", "\n", "foo .\nbar"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_by_pieces_equals_encoding_whole_texts(name):
    encoder = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    whole = [np.asarray(encoder.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in ODD_TEXTS]
    assert encoder.encode(ODD_TEXTS) == whole == encoder.encode(ODD_TEXTS)


def test_best_fill_equals_trying_all_subsets():
    pick = random.Random(1)
    for _ in range(50):
        counts = {pick.randint(1, 30): pick.randint(1, 3) for _ in range(4)}
        sums = {0}
        for length, n in counts.items():
            sums = {s + k * length for s in sums for k in range(n + 1)}
        chosen = best_fill(counts, sorted(counts), 47)
        assert all(chosen[k] <= counts[k] for k in chosen)
        assert sum(k * n for k, n in chosen.items()) == max(s for s in sums if s <= 47)


def test_packer_places_every_piece_once():
    lengths = [random.Random(i).randint(1, 64) for i in range(500)]
    packer, windows = Packer(64, 5, block_tokens=1000), {}
    for i, n in enumerate(lengths):
        for piece, window, offset in packer.add(i, n):
            windows.setdefault(window, []).append((offset, piece))
    for piece, window, offset in packer.finish():
        windows.setdefault(window, []).append((offset, piece))
    assert sorted(p for w in windows.values() for _, p in w) == list(range(500))
    for w in windows.values():
        ends = np.cumsum([lengths[p] for _, p in sorted(w)])
        assert [o for o, _ in sorted(w)] == [0, *ends[:-1]] and ends[-1] <= 64


def test_tokens_survive_packing_and_files(spark):
    rows = [(i, t) for i, t in enumerate([*ODD_TEXTS, None, "word " * 300])]
    documents = spark.createDataFrame(rows[::-1], "doc_id long, text string").withColumn("start", F.lit("clash"))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids = {i: x + b"\0\0\0\0" for (i, _), x in zip(rows, Encoder(path).encode([t or "" for _, t in rows]))}
    pieces: dict[int, bytes] = {}
    for r in sorted(pack_documents(documents, path, end=0, window=64).collect(), key=lambda r: (r.doc_id, r.start)):
        assert len(pieces.get(r.doc_id, b"")) == 4 * r.start
        pieces[r.doc_id] = pieces.get(r.doc_id, b"") + bytes(r.ids)
    assert pieces == ids
    at = 0
    for r in sorted(token_positions(spark, write_tokens(documents, path, 0, 50_257)).collect()):
        assert (r.start, r.n_tokens) == (at, len(ids[r.key]) // 4)
        at += r.n_tokens


def test_a_damaged_frame_is_noticed_and_others_can_be_read():
    file = TokenFile(np.dtype("<u2"))
    for key, n in ((3, 5), (None, 0), (9, 2)):
        file.add(key, np.arange(n, dtype="<u4").tobytes())
    content = file.content() + FILE_END
    assert [(k, b, len(i) // 4) for k, b, i in read_frames(content)] == [(3, 0, 5), (None, 5, 0), (9, 5, 2)]
    damaged = b"\xff" * 8 + content[8:]
    assert [k for k, _, _ in read_frames(damaged, {9})] == [9]
    with pytest.raises(Exception):
        list(read_frames(damaged, {3}))


def test_salvage_recovers_records_around_damage():
    # The damage below is made on purpose.
    records = [make_record(str(i), f"http://a/{i}", b"payload %d" % i, "", None, "2024-01-01T00:00:00Z") for i in range(4)]
    for parts in (records, [gzip.compress(r) for r in records]):
        middle = parts[1][:-9] + b"noise\n"
        found = list(salvage(parts[0] + middle + parts[2] + parts[3][:-9]))
        assert [r["record_id"] for r in found if "record_id" in r] == ["<urn:page:0>", "<urn:page:2>"]
        gaps = [r for r in found if "damage" in r]
        assert gaps[0]["offset"] == len(parts[0]) and gaps[0]["length"] == len(middle) and len(gaps) == 2
    assert list(salvage(b"")) == []


def test_archived_pages_come_back_with_revisits(spark):
    long = "é" * 600
    pages = [(1, "http://a", long), (2, None, long), (3, "http://c\n", long + "x"), (4, "http://d", None), (5, "e", "short"),
             (6, "f", "short")]
    folder = write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"))
    got = {r.record_id: r for r in read_archives(spark, folder).collect()}
    assert len(got) == 6 and all(r.damage is None for r in got.values())
    assert got["<urn:page:1>"].type == "revisit" and got["<urn:page:1>"].refers_to == "<urn:page:2>"
    assert got["<urn:page:1>"].payload_bytes == 1200 == len(got["<urn:page:2>"].payload)
    assert got["<urn:page:6>"].type == got["<urn:page:5>"].type == "response" and got["<urn:page:4>"].payload_bytes == 0


def test_fingerprints_estimate_similarity():
    pick = random.Random(3)
    for n in (3, 40, 2000):
        a = [str(pick.random()) for _ in range(n)]
        b = a[: n * 3 // 4] + [str(pick.random()) for _ in range(n - n * 3 // 4)]
        x, y = shingle_set(" ".join(a)), shingle_set(" ".join(b))
        true = len(np.intersect1d(x, y)) / len(np.union1d(x, y))
        assert likeness(fingerprint(" ".join(a)), fingerprint(" ".join(b))) == pytest.approx(true, abs=0.12)
        assert likeness(fingerprint(" ".join(a)), fingerprint(" ".join(a).upper())) == 1
    assert fingerprint(None) == fingerprint(" ") == "" and likeness("", "") == 1 and likeness("", fingerprint("a")) == 0


def labelled(spark, data_dir):
    read = lambda name: spark.read.parquet(f"{data_dir}/sf0.1/{name}.parquet")
    return read("documents"), read("labels")


def plain_costs(trusted: list[list[str]], text: list[str]) -> float:
    """The cost of ``text`` by all its three-word runs under the counts of ``trusted``, whose discounts are fixed."""
    edged = [["<", "<", *words, "<", "<"] for words in (*trusted, text)]
    *seen, own = [list(zip(w, w[1:], w[2:])) for w in edged]
    three = Counter(run for runs in seen for run in runs)
    two = Counter(run[1:] for run in three)
    one = Counter(run[1:] for run in two)
    tables = [one, two, three]
    offs = []
    for table in tables:
        n = [Counter(table.values())[k] or 1 for k in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1])
        offs.append([min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k - 0.1) for k in (1, 2, 3)])

    def share(run: tuple[str, ...]) -> float:
        table, off = tables[len(run) - 1], offs[len(run) - 1]
        after = [c for r, c in table.items() if r[:-1] == run[:-1]]
        left = sum(off[min(c, 3) - 1] for c in after)
        if len(run) == 1:
            shorter = left / sum(after) / (len(table) + 1)
        else:
            shorter = share(run[1:]) * (left / sum(after) if after else 1)
        return shorter + (table[run] - off[min(table[run], 3) - 1]) / sum(after) if table[run] else shorter

    return -sum(np.log(share(run)) for run in own)


def folders(spark, name: str) -> set[str]:
    return set(glob.glob(f"{spark.conf.get('spark.checkpoint.dir').removeprefix('file:')}/mercato/{name}-*"))


def test_insults_count_though_ordinary_texts_quote_them():
    # Made-up texts with a made-up insult, which one ordinary text in twenty quotes.
    pick = random.Random(5)
    texts, toxic = [], []
    for i in range(900):
        words = [f"word{pick.randrange(300)}" for _ in range(30)]
        toxic.append(int(i % 5 == 0))
        if toxic[-1] or pick.random() < 0.05:
            words[pick.randrange(30)] = "zorgwump"
        texts.append(" ".join(words))
    assert b"zorgwump" in toxicity.fit(texts, toxic, [1.0] * 900).toxic


def test_toxicity_ranks_held_out_documents(spark, data_dir):
    documents, labels = labelled(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.train(documents, labels.where(~held_out))
    rows = (documents.join(labels.where(held_out), "doc_id")
            .select("toxic", toxicity.toxicity_of(F.col("text"), model).alias("score")).collect())
    bad, good = ([r.score for r in rows if r.toxic == k] for k in (1, 0))
    assert np.mean([[b > g for g in good] for b in bad]) > 0.9
    assert 0 <= toxicity.train(documents, labels.limit(0)).weights[0] <= 1
