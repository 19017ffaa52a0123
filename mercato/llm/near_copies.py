"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Two documents link when their shingle sets overlap enough. Documents meet
where a band of their min-hashes agrees; there, a tree over count vectors
rules pairs out before any text is moved: shingles are hashed into groups, a
document is the point of its counts per group, and two points share at most
the sum of the smaller coordinates. A leaf of the tree is bounded by its
largest coordinates in the same way. What survives is verified on the full
sets.

Large groups of copies cost no pairs: equal sets are one node, every node of
a band is first compared with the band's smallest node only, then with a few
leads outside its component, and after that only nodes that are still in
different components are compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.components import connected_components
from mercato.llm.shingles import mix, shingle_set
from mercato.llm.storage import stage

# Similarity is at least SHARE / OF_ALL.
SHARE, OF_ALL = 75, 100
# A pair at the least similarity misses all bands five times in a million.
BANDS, ROWS = 32, 4
GROUPS = 256
# A coordinate this large may stand for any larger count.
FULL = 255
LEAF = 256
# Members of a band that all others are compared with before the search of leaves.
LEADS = 6
_random = np.random.default_rng(20_240_229)
FLIPS = _random.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)
FACTORS = _random.integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def band_keys(hashes: np.ndarray) -> np.ndarray:
    """A key per band: equal for two sets if all its min-hashes agree."""
    low, smallest = hashes.astype(np.uint32)[:, None], np.full(BANDS * ROWS, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(low), 2048):
        np.minimum(smallest, ((low[at:at + 2048] ^ FLIPS) * FACTORS).min(axis=0), out=smallest)
    rows = smallest.reshape(BANDS, ROWS).astype(np.uint64)
    key = np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, i])
    return key.astype(np.int64)


def count_vector(hashes: np.ndarray) -> bytes:
    """How many of the set's members fall into each group."""
    counts = np.bincount((hashes >> np.uint64(56)).astype(np.int64), minlength=GROUPS)
    return np.minimum(counts, FULL).astype(np.uint8).tobytes()


def room(a: np.ndarray, size_a: np.ndarray, b: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Whether the sums of the smaller coordinates leave room for a link."""
    least = np.minimum(a, b)
    shared = np.where((least == FULL).any(axis=-1), np.minimum(size_a, size_b), least.sum(axis=-1, dtype=np.int64))
    return OF_ALL * shared >= SHARE * (size_a + size_b - shared)


def describe(documents: DataFrame, key: str, text: str) -> DataFrame:
    """Per row: key, ``words`` (hash of the text), ``node`` (of the set; NULL if empty), ``size``, ``bands``, ``point``."""
    def sets(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for h in map(shingle_set, batch["_text"]):
                node = int(mix(np.atleast_1d(mix(h).sum(dtype=np.uint64) + np.uint64(len(h)))).astype(np.int64)[0])
                rows.append((node, len(h), band_keys(h).tolist(), count_vector(h)) if len(h) else (None, 0, None, None))
            made = pd.DataFrame(rows, columns=["node", "size", "bands", "point"], index=batch.index)
            yield pd.concat([batch[[key, "words"]], made.astype({"node": "Int64"})], axis=1)

    kind = documents.schema[key].dataType.simpleString()
    return (documents.select(key, F.xxhash64(text).alias("words"), F.col(text).alias("_text"))
            .mapInPandas(sets, f"`{key}` {kind}, words long, node long, size long, bands array<long>, point binary"))


def may_link(size_a: Column, point_a: Column, size_b: Column, point_b: Column) -> Column:
    """``room`` for columns."""
    @F.pandas_udf("boolean")
    def bound(na: pd.Series, a: pd.Series, nb: pd.Series, b: pd.Series) -> pd.Series:
        x, y = (np.frombuffer(b"".join(s), np.uint8).reshape(-1, GROUPS) for s in (a, b))
        return pd.Series(room(x, na.to_numpy(), y, nb.to_numpy()), dtype=bool)
    return bound(size_a, point_a, size_b, point_b)


def verify(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) of nodes whose sets really are similar enough."""
    def similar(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, own = None, np.empty(0)
        for batch in batches:
            keep = []
            for a, text_a, text_b in zip(batch["a"], batch["text_a"], batch["text_b"]):
                if a != known:  # rows arrive by a
                    known, own = a, shingle_set(text_a)
                other = shingle_set(text_b)
                shared = len(np.intersect1d(own, other, assume_unique=True))
                keep.append(OF_ALL * shared >= SHARE * (len(own) + len(other) - shared))
            yield batch.loc[keep, ["a", "b"]]

    texts = texts.select("node", "text")
    with_b = pairs.join(texts.withColumnsRenamed({"node": "b", "text": "text_b"}), "b")
    return with_b.join(texts.withColumnsRenamed({"node": "a", "text": "text_a"}), "a").select(
        "a", "b", "text_a", "text_b").mapInPandas(similar, "a long, b long")


def search_leaves(seekers: pd.DataFrame, held: pd.DataFrame) -> np.ndarray:
    """Pairs of nodes from two leaves, in different components, that may link."""
    points = np.frombuffer(b"".join(held["point"]), np.uint8).reshape(-1, GROUPS)
    sizes, parts, nodes = (held[c].to_numpy() for c in ("size", "component", "node"))
    corner, smallest, found = points.max(axis=0), sizes.min(), []
    for node, part, size, point in zip(*(seekers[c] for c in ("node", "component", "size", "point"))):
        own = np.frombuffer(point, np.uint8)
        most = np.minimum(own, corner)
        if (most == FULL).any() or OF_ALL * (total := int(most.sum())) >= SHARE * (size + smallest - total):
            found.append([(node, other) for other in nodes[room(own, size, points, sizes) & (parts != part)]])
    return np.asarray([(min(p), max(p)) for some in found for p in some], dtype=np.int64).reshape(-1, 2)


def placed_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """``members`` with their component; a node without links is its own."""
    return members.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))


def with_leads(members: DataFrame, components: DataFrame) -> DataFrame:
    """Pairs of a band's members with ``LEADS`` of them that lie in other components.

    Copies with different edits may each be far from one lead and near another.
    Leads are chosen alike in all bands, so that bands ask for the same pairs.
    """
    placed = placed_members(members, components)
    chosen = [F.min_by(F.struct("node", "component"), F.xxhash64("node", F.lit(i))) for i in range(LEADS)]
    leads = placed.groupBy("band").agg(F.array_distinct(F.array(*chosen)).alias("leads"))
    return (placed.join(leads, "band").select("node", F.explode(F.filter("leads", lambda x: x["component"] != F.col("component")))
                                              .alias("lead"))
            .select(F.least("node", "lead.node").alias("a"), F.greatest("node", "lead.node").alias("b")).distinct())


def across_components(members: DataFrame, points: DataFrame, components: DataFrame) -> DataFrame:
    """Pairs that share a band, lie in different components and may link.

    A band's members are packed into leaves of about ``LEAF`` points. Members
    outside the band's largest component look for partners in every leaf: first
    at its largest coordinates, then, if these leave room, at its points.
    """
    placed = placed_members(members, components)
    parts = placed.groupBy("band", "component").count()
    bands = (parts.groupBy("band").agg(F.max_by("component", F.struct("count", "component")).alias("largest"),
                                       F.count("*").alias("n_parts"), F.sum("count").alias("n")).where("n_parts > 1"))
    leaf = F.pmod(F.xxhash64("node"), F.ceil(F.col("n") / LEAF))
    leaves = (placed.join(bands, "band").join(points, "node")
              .groupBy("band", "largest", "n", leaf.alias("leaf"))
              .agg(F.collect_list(F.struct("node", "component", "size", "point")).alias("held")))
    other = leaves.where(F.col("n") > LEAF).select("band", F.col("leaf").alias("other_leaf"), F.col("held").alias("other"))
    pairs = (leaves.withColumn("other", F.lit(None).cast(leaves.schema["held"].dataType))
             .select("largest", "held", "other")
             .unionByName(leaves.where(F.col("n") > LEAF).join(other, "band").where("leaf != other_leaf")
                          .select("largest", "held", "other")))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                largest, held, other = (batch.column(i)[row].as_py() for i in range(3))
                held = pd.DataFrame(held)
                found = search_leaves(held[held["component"] != largest], pd.DataFrame(other) if other else held)
                yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    return pairs.mapInArrow(search, "a long, b long").distinct()


def shared_bands(described: DataFrame) -> DataFrame:
    """``band``, ``node`` and the band's smallest node (``lead``), for bands of several nodes.

    Most bands hold one node only, so each row is moved once and its band looked at there.
    """
    band = Window.partitionBy("band")
    return (described.where("node is not null").select("node", F.explode("bands").alias("band"))
            .withColumns({"lead": F.min("node").over(band), "last": F.max("node").over(band)})
            .where("lead != last").select("band", "node", "lead").distinct())


def near_copy_groups(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``documents``: the key, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest key among all documents reachable by
    links. Texts without words, empty and NULL texts have no shingles and are
    linked with nothing, not even each other. Repeated rows are linked like
    any equal texts; other columns are left out.
    """
    described = stage(describe(documents, key, text), "shingle-sets")
    members = stage(shared_bands(described), "shared-bands")

    involved = members.select("node").distinct()
    points = stage(described.select("node", "words", "size", "point").join(involved, "node", "left_semi")
                   .dropDuplicates(["node"]), "points")
    # Copies of a text become one before they are moved.
    texts = stage(documents.select(F.xxhash64(text).alias("words"), F.col(text).alias("text")).dropDuplicates(["words"])
                  .join(points.select("words", "node").hint("shuffle_hash"), "words").drop("words"), "candidate-texts")
    points = points.drop("words")

    a, b = (points.toDF(*[f"{c}_{side}" for c in points.columns]) for side in "ab")

    def linked(pairs: DataFrame) -> DataFrame:
        close = (pairs.join(a, F.col("a") == F.col("node_a")).join(b, F.col("b") == F.col("node_b"))
                 .where(may_link(F.col("size_a"), F.col("point_a"), F.col("size_b"), F.col("point_b"))).select("a", "b"))
        return stage(verify(close, texts), "copy-links")

    links = linked(members.where("node != lead").select(F.col("lead").alias("a"), F.col("node").alias("b")).distinct())
    members = members.select("node", "band")
    links = links.unionByName(linked(with_leads(members, connected_components(links))))
    components = connected_components(links)
    more = stage(verify(across_components(members, points, components), texts), "copy-links")
    components = connected_components(links.unionByName(more))

    placed = (described.select(key, "node", F.col("size").alias("n_shingles")).join(components, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    first = placed.where("component is not null").groupBy("component").agg(F.min(key).alias("component_id"))
    return placed.join(first, "component", "left").select(
        key, "n_shingles", F.coalesce("component_id", key).alias("component_id"))
