"""Short codes for vectors: each part of a vector is named by its nearest codebook entry.

The codebooks are learned by k-means over whole numbers, so results don't
depend on the order of additions. Vectors lie in blocks, and each block keeps
a metric tree per part. Its balls are built middle-out: anchors claim the
points nearest to them, then neighbouring anchors merge into larger balls.
Every ball caches the sum and number of its points. A pass hands the codebook
down the tree: a ball inherits the entries that can still be nearest to one of
its points and drops those that are too far away. With one entry left, the
whole ball belongs to it and its cached sum is all that is needed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.blocks import one_row
from mercato.llm.storage import stage

SCALE = 1024
# Vectors in a block, and points that a ball may hold without being divided.
BLOCK_ROWS = 8192
LEAF = 64
# Scaled components must be smaller than this: squared distances then are exact in double precision.
LARGEST = 1 << 20


@dataclass
class Tree:
    """Balls over the rows of ``points``, children before parents, the root last.

    A ball holds the rows ``order[first:last]``; ``left`` and ``right`` are its
    children or -1.
    """

    order: np.ndarray
    center: np.ndarray
    radius: np.ndarray
    total: np.ndarray
    span: np.ndarray  # first, last
    children: np.ndarray  # left, right


def anchors(points: np.ndarray, wanted: int) -> list[np.ndarray]:
    """Row numbers dealt to up to ``wanted`` anchors, each row to its nearest one.

    Every new anchor is the point farthest from its own. It can only take over
    points that lie more than half as far from their anchor as the two anchors
    lie apart.
    """
    owner = np.zeros(len(points), np.int64)
    where = [points[0]]
    away = np.sqrt(((points - where[0]) ** 2).sum(axis=1))
    while len(where) < wanted:
        far = int(away.argmax())
        if away[far] == 0:
            break
        new = points[far]
        between = np.sqrt(((np.asarray(where) - new) ** 2).sum(axis=1))
        asked = np.flatnonzero(away > between[owner] / 2)
        distance = np.sqrt(((points[asked] - new) ** 2).sum(axis=1))
        nearer = distance < away[asked]
        owner[asked[nearer]], away[asked[nearer]] = len(where), distance[nearer]
        where.append(new)
    return [rows for k in range(len(where)) if len(rows := np.flatnonzero(owner == k))]


def build_tree(points: np.ndarray) -> Tree:
    """A metric tree over whole-number ``points`` (a row each, at least one)."""
    exact, points = points, points.astype(np.float64)
    order, center, radius, total, span, children = [], [], [], [], [], []
    placed = 0

    def ball(rows: np.ndarray, first: int, kids: tuple[int, int]) -> int:
        middle = points[rows].mean(axis=0)
        center.append(middle)
        radius.append(np.sqrt(((points[rows] - middle) ** 2).sum(axis=1).max()))
        total.append(exact[rows].sum(axis=0))
        span.append((first, first + len(rows)))
        children.append(kids)
        return len(center) - 1

    def merge(parts: list[np.ndarray]) -> list[tuple[int, int]]:
        """Pairs of neighbouring balls in the order in which they unite; new balls are numbered on."""
        middles = np.asarray([points[p].mean(axis=0) for p in parts])
        sizes = np.asarray([np.sqrt(((points[p] - m) ** 2).sum(axis=1).max()) for p, m in zip(parts, middles)])
        names, pairs = list(range(len(parts))), []
        reach = np.sqrt(((middles[:, None] - middles[None]) ** 2).sum(axis=2)) + sizes[:, None] + sizes[None]
        np.fill_diagonal(reach, np.inf)
        for made in range(len(parts), 2 * len(parts) - 1):
            a, b = sorted(divmod(int(reach.argmin()), len(parts)))
            pairs.append((names[a], names[b]))
            # The united ball spans both; its reach to others is at most the larger one.
            reach[a] = reach[:, a] = np.maximum(reach[a], reach[b])
            reach[b] = reach[:, b] = np.inf
            reach[a, a], names[a] = np.inf, made
        return pairs

    def grow(rows: np.ndarray) -> tuple[int, np.ndarray]:
        """The ball over ``rows`` and its rows in tree order."""
        nonlocal placed
        parts = anchors(points[rows], max(2, int(np.sqrt(len(rows))))) if len(rows) > LEAF else []
        if len(parts) < 2:
            order.append(rows)
            placed += len(rows)
            return ball(rows, placed - len(rows), (-1, -1)), rows
        parts = [rows[p] for p in parts]
        pairs = merge(parts)
        halves = {len(parts) + i: pair for i, pair in enumerate(pairs)}

        def unite(name: int) -> tuple[int, np.ndarray]:
            if name < len(parts):
                return grow(parts[name])
            first = placed
            (left, a), (right, b) = map(unite, halves[name])
            joined = np.concatenate([a, b])
            return ball(joined, first, (left, right)), joined
        return unite(len(parts) + len(pairs) - 1)

    grow(np.arange(len(points)))
    return Tree(np.concatenate(order), np.asarray(center), np.asarray(radius), np.asarray(total), np.asarray(span),
                np.asarray(children))


def owners(tree: Tree, points: np.ndarray, entries: np.ndarray) -> Iterator[tuple[int, np.ndarray | None, np.ndarray | int]]:
    """Which of the ``entries`` is nearest to each point, ball by ball.

    Yields a ball, its rows and their entries; for a wholly owned ball no rows
    and the one entry. Ties go to the entry with the lowest number.
    """
    places, squares = entries.astype(np.float64), (entries ** 2).sum(axis=1)
    todo = [(len(tree.center) - 1, np.arange(len(entries)))]
    while todo:
        ball, left = todo.pop()
        away = np.sqrt(((places[left] - tree.center[ball]) ** 2).sum(axis=1))
        # An entry stays unless every point of the ball is nearer to the nearest one; the rest is rounding.
        left = left[away <= (away.min() + 2 * tree.radius[ball]) * (1 + 1e-9) + 1e-6]
        if len(left) == 1:
            yield ball, None, int(left[0])
        elif tree.children[ball, 0] >= 0:
            todo += [(child, left) for child in tree.children[ball]]
        else:
            rows = tree.order[slice(*tree.span[ball])]
            gap = squares[left] - 2 * (points[rows].astype(np.float64) @ places[left].T)
            yield ball, rows, left[gap.argmin(axis=1)]


def part_sums(tree: Tree, points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sum and number of the points nearest to each entry."""
    total, count = np.zeros_like(entries), np.zeros(len(entries), np.int64)
    for ball, rows, entry in owners(tree, points, entries):
        if rows is None:
            total[entry] += tree.total[ball]
            count[entry] += tree.span[ball, 1] - tree.span[ball, 0]
        else:
            np.add.at(total, entry, points[rows])
            count += np.bincount(entry, minlength=len(entries))
    return total, count


def part_codes(tree: Tree, points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point and its squared distance."""
    codes = np.zeros(len(points), np.int64)
    for ball, rows, entry in owners(tree, points, entries):
        codes[tree.order[slice(*tree.span[ball])] if rows is None else rows] = entry
    return codes, ((points - entries[codes]) ** 2).sum(axis=1)


TREE = ("order", "center", "radius", "total", "span", "children")
KINDS = {"order": np.int64, "center": np.float64, "radius": np.float64, "total": np.int64, "span": np.int64,
         "children": np.int64}


def packed(points: np.ndarray, tree: Tree) -> list[bytes]:
    return [points.tobytes(), *[getattr(tree, name).astype(KINDS[name]).tobytes() for name in TREE]]


def unpacked(values: list[bytes]) -> tuple[np.ndarray, Tree]:
    order, center, radius, total, span, children = (
        np.frombuffer(v, KINDS[name]) for name, v in zip(TREE, values[1:]))
    points = np.frombuffer(values[0], np.int64).reshape(len(order), -1)
    wide = points.shape[1]
    return points, Tree(order, center.reshape(-1, wide), radius, total.reshape(-1, wide), span.reshape(-1, 2),
                        children.reshape(-1, 2))


def whole_numbers(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector holds only finite numbers, with the scaled whole numbers in its place."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.withColumn(vector, F.col(vector).cast("array<double>"))
            .where(F.col(vector).isNotNull() & (F.size(vector) > 0) & ~bad)
            .withColumn(vector, F.transform(vector, lambda x: F.floor(x * SCALE).cast("double"))))


def vector_blocks(vectors: DataFrame, parts: int, block_rows: int) -> DataFrame:
    """``vectors`` (key, label, whole numbers) in blocks with a tree per part."""
    (key, _), (label, _), _ = vectors.dtypes

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0

        def block() -> pa.RecordBatch:
            keys, labels, lists = (pa.chunked_array([b.column(i) for b in held]).combine_chunks() for i in range(3))
            flat = lists.flatten().to_numpy()
            if len(flat) % (len(keys) * parts) or len(set(lists.value_lengths().to_pylist())) > 1:
                raise ValueError(f"all vectors must have the same length, a multiple of {parts}")
            if np.abs(flat).max() >= LARGEST:
                raise ValueError(f"components must be smaller than {LARGEST // SCALE}")
            points = flat.astype(np.int64).reshape(len(keys), parts, -1)
            cut = [np.ascontiguousarray(points[:, p]) for p in range(parts)]
            return one_row({"keys": keys, "labels": labels,
                            "trees": pa.array([v for c in cut for v in packed(c, build_tree(c))], pa.binary())})

        for batch in batches:
            for start in range(0, batch.num_rows, block_rows):
                piece = batch.slice(start, block_rows)
                if rows and rows + piece.num_rows > block_rows:
                    yield block()
                    held, rows = [], 0
                held.append(piece)
                rows += piece.num_rows
        if rows:
            yield block()

    kinds = dict(vectors.dtypes)
    return vectors.mapInArrow(build, f"keys array<{kinds[key]}>, labels array<{kinds[label]}>, trees array<binary>")


def trees_of(row: pa.Scalar) -> Iterator[tuple[np.ndarray, Tree]]:
    values, width = row.as_py(), len(TREE) + 1
    return (unpacked(values[i:i + width]) for i in range(0, len(values), width))


def next_codebooks(blocks: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """Each entry replaced by the rounded-down mean of the parts nearest to it; unused ones stay."""
    wide = books[0].shape[1]

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = [np.zeros_like(b) for b in books], [np.zeros(len(b), np.int64) for b in books]
        for batch in batches:
            for row in batch.column(0):
                for part, (points, tree) in enumerate(trees_of(row)):
                    more, n = part_sums(tree, points, books[part])
                    total[part] += more
                    count[part] += n
        used = [(part, entry) for part, n in enumerate(count) for entry in np.flatnonzero(n)]
        if used:
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([p for p, _ in used], pa.int32()), "entry": pa.array([e for _, e in used], pa.int32()),
                "n": [int(count[p][e]) for p, e in used],
                "total": pa.array([total[p][e].tolist() for p, e in used], pa.list_(pa.int64()))})

    sums = blocks.select("trees").mapInArrow(add, "part int, entry int, n long, total array<long>")
    # One row per codebook entry comes back, however many vectors there are.
    found = sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(
        *[F.sum(F.col("total")[i]) for i in range(wide)]).alias("total")).collect()
    new = [b.copy() for b in books]
    for r in found:
        new[r["part"]][r["entry"]] = np.asarray(r["total"], np.int64) // r["n"]
    return new


def compress_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                     parts: int = 4, entries: int = 256, rounds: int = 4,
                     block_rows: int = BLOCK_ROWS) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of ``vectors`` and the codebooks, one array of whole-number entries per part.

    The codebooks start as the parts of the vectors with the ``entries``
    smallest keys and are refined ``rounds`` times. A row returned holds the
    key, the label, ``code`` (two hexadecimal digits per part) and ``error``
    (squared distance from the entries, in scaled whole numbers).

    Rows whose vector is NULL, empty or holds NULL, NaN or infinite components
    are left out; repeated rows and rows without key or label count like any
    other, rows without key coming first. Equally near entries: the first one.
    Fewer vectors than entries make shorter codebooks, none make none. Other
    columns are left out. All vectors must have one length.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has two hexadecimal digits: 1 to 256 entries")
    numbers = whole_numbers(vectors.select(key, label, vector), vector)
    first = numbers.orderBy(key, vector).limit(entries).select(vector).collect()
    kinds = dict(numbers.dtypes)
    schema = f"`{key}` {kinds[key]}, `{label}` {kinds[label]}, code string, error long"
    if not first:
        return vectors.sparkSession.createDataFrame([], schema), []
    start = np.asarray([r[0] for r in first]).astype(np.int64)
    books = [np.ascontiguousarray(b) for b in np.split(start, parts, axis=1)]
    blocks = stage(vector_blocks(numbers, parts, block_rows), "vector-trees")
    for _ in range(rounds):
        books = next_codebooks(blocks, books)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, labels, trees in zip(*batch.columns):
                found = [part_codes(tree, points, book) for (points, tree), book in zip(trees_of(trees), books)]
                codes = np.stack([c for c, _ in found], axis=1).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [keys.values, labels.values, pa.array([c.tobytes().hex() for c in codes], pa.string()),
                     pa.array(sum(e for _, e in found))], [key, label, "code", "error"])

    return blocks.mapInArrow(encode, schema), books


def codebook_digest(books: list[np.ndarray]) -> str:
    """Digest of all components in order, as decimal text with commas."""
    return sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()


def with_label_error(codes: DataFrame, label: str = "label") -> DataFrame:
    """``codes`` with ``label_error``: the error of all rows with an equal label, NULLs together."""
    errors = codes.groupBy(F.col(label).alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(errors, F.col(label).eqNullSafe(F.col("_label")), "left").drop("_label")
