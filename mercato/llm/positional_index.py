"""Benchmark decontamination with a distributed positional inverted index.

The index holds a posting (term, document, position) for every occurrence of
a term that the searched items use. A phrase is found by intersecting posting
lists whose positions are shifted by the term's place in the phrase, from the
rarest term outwards: the rarest lists are short, so the long lists of common
words only meet the few places that are left.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.storage import stage
from mercato.llm.text import row_key, split_words

# Terms intersected one by one, rarest first, before the remaining ones are
# intersected together.
RAREST_FIRST = 2


@dataclass(frozen=True)
class PositionalIndex:
    """``postings`` (term, doc, pos), ``items`` (item, item_id, place, term), ``terms`` (term, frequency).

    ``item`` is a key of the item's id and text, ``doc`` one of the document's.
    """

    postings: DataFrame
    items: DataFrame
    terms: DataFrame


def word_positions(texts: DataFrame, key: list, text: str) -> DataFrame:
    """One row per word: the key columns, ``pos`` and ``word``."""
    return texts.select(*key, F.posexplode(split_words(F.col(text))).alias("pos", "word")).where("word != ''")


def build_index(documents: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text") -> PositionalIndex:
    """Index the documents' occurrences of every word used in ``items`` (item_id, text)."""
    words = word_positions(items, ["item_id", row_key("item_id", "text").alias("item")], "text").distinct()
    # Places count from 0 for texts that start with a separator as well.
    words = words.withColumn("place", F.col("pos") - F.min("pos").over(Window.partitionBy("item")))
    words = stage(words.select("item", "item_id", "place", "word", F.xxhash64("word").alias("term")), "item-words")
    vocabulary = stage(words.select("word", "term").distinct().coalesce(1), "item-vocabulary")
    postings = (word_positions(documents, [row_key(key, text).alias("doc")], text)
                .join(vocabulary, "word").select("term", "doc", "pos"))
    postings = stage(postings, "postings")
    terms = stage(postings.groupBy("term").agg(F.count("*").alias("frequency")).coalesce(1), "term-frequencies")
    return PositionalIndex(postings, words.select("item", "item_id", "place", "term"), terms)


def item_windows(index: PositionalIndex, length: int) -> DataFrame:
    """Every window of ``length`` consecutive item words, a row per word.

    An item of fewer words is one window. Columns: item, start, size,
    place, term, rank (1: the window's rarest term). Windows with a word that
    no document holds are left out.
    """
    sizes = index.items.groupBy("item").agg((F.max("place") + 1).alias("words"))
    size = F.least(F.col("words"), F.lit(length))
    starts = F.sequence(F.greatest(F.col("place") - size + 1, F.lit(0)), F.least(F.col("place"), F.col("words") - size))
    window = Window.partitionBy("item", "start")
    return (index.items.join(sizes, "item").withColumn("size", size)
            .withColumn("start", F.explode(starts)).join(index.terms, "term")
            .withColumn("_held", F.count("*").over(window)).where("_held = size")
            .withColumn("rank", F.row_number().over(window.orderBy("frequency", "place")))
            .select("item", "start", "size", "place", "term", "rank"))


def phrase_matches(index: PositionalIndex, length: int) -> DataFrame:
    """Exact occurrences of item windows: doc, item, start, size, at.

    ``at`` is the document position of the window's first word.
    """
    windows = stage(item_windows(index, length).coalesce(1), "item-windows")
    found = None
    for rank in range(1, RAREST_FIRST + 1):
        term = windows.where(F.col("rank") == rank)
        places = (index.postings.join(term, "term")
                  .select("doc", "item", "start", "size", (F.col("pos") - F.col("place") + F.col("start")).alias("at")))
        if found is None:
            found = places
        else:  # a window of one word has no second term
            found = (found.join(places, ["doc", "item", "start", "size", "at"], "left_semi")
                     .unionByName(found.where(F.col("size") < rank)))
    found = stage(found.distinct(), "phrase-candidates")
    rest = windows.where(F.col("rank") > RAREST_FIRST).select("item", "start", "place", "term")
    needed = (found.where(F.col("size") > RAREST_FIRST).join(rest, ["item", "start"])
              .withColumn("pos", F.col("at") + F.col("place") - F.col("start")))
    wanted = stage(needed.select("doc", "pos", "term").distinct(), "wanted-postings")
    # Hashed whatever its size: sorting all postings would spill, and few or many documents move alike.
    held = index.postings.join(wanted.hint("shuffle_hash"), ["doc", "pos", "term"], "left_semi").distinct()
    full = (needed.join(held, ["doc", "pos", "term"]).groupBy("doc", "item", "start", "size", "at")
            .count().where(F.col("count") == F.col("size") - RAREST_FIRST).drop("count"))
    return found.where(F.col("size") <= RAREST_FIRST).unionByName(full)


def proximity_matches(index: PositionalIndex, within: int) -> DataFrame:
    """Documents that hold all words of an item, in any order, within ``within`` words.

    Returns doc, item and ``at``, the position where such a stretch begins.
    Only places around the item's rarest word are looked at.
    """
    terms = index.items.select("item", "term").distinct()
    counted = (terms.groupBy("item").agg(F.count("*").alias("n_terms"))
               .join(terms.join(index.terms, "term"), "item")
               .withColumn("held", F.count("*").over(Window.partitionBy("item"))).where("held = n_terms"))
    rarest = counted.groupBy("item").agg(F.min_by("term", F.struct("frequency", "term")).alias("term"))
    places = index.postings.distinct()
    block = F.floor(F.col("pos") / within)
    around = (places.join(rarest, "term")
              .select("doc", "item", F.explode(F.sequence(block - 1, block + 1)).alias("block")).distinct())
    near = (places.join(counted.select("item", "term", "n_terms"), "term")
            .withColumn("block", block).join(around, ["doc", "item", "block"]))
    ahead = Window.partitionBy("doc", "item").orderBy("pos").rangeBetween(0, within - 1)
    return (near.withColumn("ahead", F.size(F.collect_set("term").over(ahead))).where("ahead = n_terms")
            .select("doc", "item", F.col("pos").alias("at")))


def benchmark_overlap(documents: DataFrame, items: DataFrame, length: int = 10, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Per document, how many of its words lie in phrases of the benchmark.

    Adds to ``documents`` (without its text) n_words, n_hit (words inside any
    occurrence of ``length`` consecutive item words; a shorter item counts as
    a whole), ``longest`` (words of the longest phrase found), n_items and ``item_ids`` (ids of items with occurrences, sorted
    as strings). NULL and empty texts have no words and no hits; items without
    words match nothing, items without id cause hits but are not named; a
    repeated row gets the same result each time.
    """
    index = build_index(documents, items, key, text)
    matches = stage(phrase_matches(index, length), "phrase-matches")
    # The covered words of overlapping occurrences are counted once.
    by_place = Window.partitionBy("doc").orderBy("at", "end")
    covered = F.max("end").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    spans = matches.select("doc", "at", (F.col("at") + F.col("size")).alias("end")).distinct()
    hits = (spans.withColumn("before", F.greatest(F.coalesce(covered, F.col("at")), F.col("at")))
            .groupBy("doc").agg(F.sum(F.greatest(F.col("end") - F.col("before"), F.lit(0))).alias("n_hit")))
    names = index.items.select("item", F.col("item_id").cast("string").alias("name")).distinct()
    found = (matches.select("doc", "item", "size").distinct().join(names, "item")
             .groupBy("doc").agg(F.max("size").alias("longest"), F.sort_array(F.collect_set("name")).alias("item_ids")))
    words = split_words(F.col(text))
    sized = documents.withColumns({
        "doc": row_key(key, text), "_words": words}).withColumn(
        "n_words", F.size("_words") - F.when(F.element_at("_words", 1) == "", 1).otherwise(0)
        - F.when((F.size("_words") > 1) & (F.element_at("_words", -1) == ""), 1).otherwise(0))
    return (sized.drop("_words", text, "n_hit", "longest", "n_items", "item_ids")
            .join(hits.join(found, "doc"), "doc", "left").drop("doc")
            .withColumns({"n_words": F.col("n_words").cast("long"),
                          "n_hit": F.coalesce("n_hit", F.lit(0)).cast("long"),
                          "longest": F.coalesce("longest", F.lit(0)).cast("long"),
                          "item_ids": F.coalesce("item_ids", F.array().cast("array<string>"))})
            .withColumn("n_items", F.size("item_ids").cast("long")))
