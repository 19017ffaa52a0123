"""The corpus operators against brute-force versions on small made-up texts."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from mercato.llm.line_spread import remove_spread_lines
from mercato.llm.near_copies import LEADS, near_copy_groups, shared_bands, with_leads
from mercato.llm.positional_index import benchmark_overlap, build_index, phrase_matches, proximity_matches
from mercato.llm.url_rules import judge_urls, pattern_rule, rule_table

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def corpus() -> list[tuple]:
    """Made-up documents: copies, edits, shared passages, odd and missing texts."""
    pick = random.Random(7)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "été", "Straße", "日本"]
    base = [" ".join(pick.choices(vocabulary, k=pick.randint(1, 120))) for _ in range(40)]
    texts = base + [base[0], base[0].upper().replace("W", "w"), None, "", " \n\t", "one", "one two three"]
    for t in base[:12]:
        words = t.split(" ")
        for changes in (1, 3, 8):
            edited = list(words)
            for _ in range(changes):
                edited[pick.randrange(len(edited))] = "new"
            texts.append(" ".join(edited))
    shared = "this made up line stands on many sites"
    texts += [f"{t}\n{shared}\nHome\n版权所有未经许可不得转载\nown {i}" for i, t in enumerate(base[20:32])]
    return [(i, t, "en" if i % 3 else None, f"site{i % 7}" if i % 11 else None, len(t or ""))
            for i, t in enumerate(texts)]


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def shingles(text: str | None) -> set[tuple]:
    w = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_a_large_band_asks_for_few_pairs_and_only_between_components(spark):
    members = spark.range(300).selectExpr("id as node", "explode(array(7L, 8L)) as band")
    components = spark.range(100).selectExpr("id as node", "0L as component")
    pairs = [tuple(r) for r in with_leads(members, components).collect()]
    assert 299 - 100 <= len(set(pairs)) == len(pairs) <= 300 * LEADS
    assert all(a < b and b >= 100 for a, b in pairs)


def test_members_of_shared_bands_are_moved_once(spark, capsys):
    rows = [(1, [10, 20]), (2, [10, 30]), (2, [10, 30]), (None, None), (3, [40, 50])]
    shared = shared_bands(spark.createDataFrame(rows, "node long, bands array<long>"))
    capsys.readouterr()
    shared.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert sorted(map(tuple, shared.collect())) == [(10, 1, 1), (10, 2, 1)]


def test_near_copies_equal_all_pairs(spark):
    rows = corpus()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in
           near_copy_groups(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    sets = {r[0]: shingles(r[1]) for r in rows}
    group = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 75 * len(sets[a] | sets[b]) and group[a] > group[b]:
                    group[a], changed = group[b], True
    assert got == {k: (len(s), group[k]) for k, s in sets.items()}


def test_benchmark_phrases_equal_a_scan_of_every_window(spark):
    rows = corpus()
    items = [("a", " ".join(rows[3][1].split(" ")[:14])), ("b", "ONE, two-three!"), ("c", None), ("d", "..."),
             ("e", "words that nobody wrote"), ("a2", rows[5][1]), ("a2", rows[5][1]), (None, rows[6][1])]
    got = {r.doc_id: r for r in benchmark_overlap(spark.createDataFrame(rows, DOCUMENTS),
                                                  spark.createDataFrame(items, "item_id string, text string")).collect()}
    for doc_id, text, *_ in rows:
        own, hit, named = words(text), set(), set()
        for name, item in items:
            w = words(item)
            for i in range(max(1, len(w) - 9) if w else 0):
                window = w[i:i + 10]
                for at in range(len(own) - len(window) + 1):
                    if own[at:at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        named |= {name} - {None}
        r = got[doc_id]
        assert (r.n_words, r.n_hit, r.item_ids, r.n_items) == (len(own), len(hit), sorted(named), len(named)), doc_id


def test_postings_are_looked_up_alike_for_few_and_many_documents(spark, capsys):
    documents = spark.createDataFrame([(1, "x a b c d y")], "doc_id long, text string")
    items = spark.createDataFrame([("i", "a b c d")], "item_id string, text string")
    found = phrase_matches(build_index(documents, items), 10)
    capsys.readouterr()
    found.explain()
    semi = [line for line in capsys.readouterr().out.splitlines() if "LeftSemi" in line]
    assert semi and all("ShuffledHashJoin" in line for line in semi)
    assert [(r["at"], r["size"]) for r in found.collect()] == [(1, 4)]


def test_proximity_finds_words_in_any_order(spark):
    docs = spark.createDataFrame([(1, "red x blue y green"), (2, "red " + "x " * 9 + "blue green"), (3, None)],
                                 "doc_id long, text string")
    index = build_index(docs, spark.createDataFrame([("i", "green red blue")], "item_id string, text string"))
    assert proximity_matches(index, 5).select("at").collect() == [(0,)]


def test_shared_lines_stay_in_their_first_document_only(spark):
    rows = corpus()
    documents = spark.createDataFrame(rows, DOCUMENTS).withColumn("n_removed", F.lit("an input column"))
    got = {r.doc_id: r for r in remove_spread_lines(documents, min_sites=5).collect()}
    sites: dict[str, set] = {}
    for _, text, _, site, _ in rows:
        for line in (text or "").split("\n"):
            if line.strip():
                sites.setdefault(line.strip(), set()).add(site or "")
    seen: set[str] = set()
    for doc_id, text, _, _, _ in rows:
        kept = []
        for line in (text or "").split("\n"):
            spread = len(sites.get(line.strip(), ())) >= 5
            if not spread or line.strip() not in seen:
                kept.append(line)
            if spread:
                seen.add(line.strip())
        assert got[doc_id].text == (None if text is None else "\n".join(kept))
        assert got[doc_id].n_chars == len(got[doc_id].text or "")
    assert sum(r.n_removed for r in got.values()) >= 11


def test_longest_url_rule_wins_and_patterns_decide_the_rest(spark):
    pages = [(1, "http://a.Example.NET/en/x?y"), (2, "http://net/"), (3, "http://net"), (4, "https://x.net/e"),
             (5, "http://buy-pills.org/fr"), (6, "http://buy-pills.org/fr/"), (7, None), (8, "no scheme net/"),
             (9, "http://planet/"), (9, "http://planet/"), (10, "")]
    rules = rule_table(spark, [("net/", "block"), ("example.net/en/", "allow"), ("org/fr/", "allow")])
    got = sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in judge_urls(
        spark.createDataFrame(pages, "page_id long, url string").withColumn("host", F.lit("x")), rules).collect())
    assert got == [
        (1, "a.example.net", "/en/x", "example.net/en/", "allow"), (2, "net", "/", "net/", "block"),
        (3, "net", "", None, "allow"), (4, "x.net", "/e", "net/", "block"), (5, "buy-pills.org", "/fr", None, "block"),
        (6, "buy-pills.org", "/fr/", "org/fr/", "allow"), (7, "", "", None, "allow"), (8, "", "", None, "allow"),
        (9, "planet", "/", None, "allow"), (9, "planet", "/", None, "allow"), (10, "", "", None, "allow")]


def test_unwanted_hosts_of_every_category_are_blocked(spark):
    # Made-up hosts.
    blocked = ["free-bets.a.com", "poker.b.org", "www.spam-farm.c.com", "my-link-farm.d.net", "xxx.e.com", "viagra-now.f.org",
               "ads.g.com", "ad-server.h.com:80", "m.ads-track.i.com", "adult-x.j.net"]
    allowed = ["gambling-help.a.org", "adult-education.b.org", "news.c.org", "essex.d.uk", "link.e.com", "shop.ad"]
    pages = spark.createDataFrame([(h, f"http://{h}/casino/") for h in blocked + allowed], "name string, url string")
    got = {r.name: r.verdict for r in judge_urls(pages, rule_table(spark, [])).collect()}
    assert got == dict.fromkeys(blocked, "block") | dict.fromkeys(allowed, "allow")


def test_a_rule_without_literal_is_rejected(spark):
    pages = spark.createDataFrame([(1, "http://a.b/c")], "page_id long, url string")
    with pytest.raises(Exception, match="no literal token"):
        judge_urls(pages, rule_table(spark, [], [pattern_rule("x", ())[1:3]])).collect()


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCUMENTS)
    assert near_copy_groups(none).count() == 0
    assert remove_spread_lines(none).count() == 0
    assert benchmark_overlap(none, spark.createDataFrame([], "item_id string, text string")).count() == 0
