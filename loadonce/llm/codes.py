"""Short codes for vectors: one byte for each part of a vector, from codebooks that Lloyd's method fits on cover trees."""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadonce.llm.common import ready, written

#: Vectors in one tree; a tree's distances take eight bytes for every two of them while it is built.
BLOCK = 1024
#: A node of so few vectors is not split further.
LEAF = 8
#: Trees in one Parquet row group, which readers hold whole.
GROUP_ROWS = 32
MOST = 2 ** 63 - 1


class CoverTree(NamedTuple):
    """Nodes level by level; node i holds ``points[start[i]:end[i]]``, its centre first, all within ``radius[i]`` of it."""

    order: np.ndarray
    points: np.ndarray
    start: np.ndarray
    end: np.ndarray
    radius: np.ndarray
    child: np.ndarray
    children: np.ndarray


def exact(*arrays: np.ndarray) -> bool:
    """Whether doubles hold every squared distance between these whole numbers without rounding."""
    most = max((max(int(a.max()), -int(a.min())) for a in arrays if a.size), default=0)
    return 4 * most * most * max(a.shape[1] for a in arrays) < 2 ** 53


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Between every row of ``a`` and of ``b``; in Python's whole numbers where doubles would round."""
    if exact(a, b):
        a, b = a.astype(float), b.astype(float)
        return (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * (a @ b.T)
    a, b = a.astype(object), b.astype(object)
    return np.stack([((a - row) ** 2).sum(1) for row in b], axis=1)


def cover_tree(points: np.ndarray) -> CoverTree:
    """Split the points until a node has one place or few members.

    A node's children lie more than half its radius apart, and each takes what is within that half of it.
    """
    order = np.arange(len(points))
    start, end, radius, child, children = [0], [len(points)], [], [], []
    apart = np.sqrt(squared_distances(points, points)) if exact(points) else None
    node = 0
    while node < len(start):
        begin, members = start[node], order[start[node]:end[node]]
        # Without sound distances the one node promises nothing, so that all its members are compared.
        radius.append(np.inf if apart is None else apart[members[0], members].max())
        child.append(len(start))
        before = len(start)
        if apart is not None and radius[node] > 0 and len(members) > LEAF:
            near, free, kept = apart[np.ix_(members, members)] <= radius[node] / 2, np.ones(len(members), bool), []
            while free.any():
                took = near[free.argmax()] & free
                free &= ~took
                kept.append(members[took])
            order[begin:end[node]] = np.concatenate(kept)
            ends = begin + np.cumsum([len(k) for k in kept])
            start += [begin, *ends[:-1].tolist()]
            end += ends.tolist()
        children.append(len(start) - before)
        node += 1
    return CoverTree(order, points[order], *map(np.array, (start, end, radius, child, children)))


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


def assign(tree: CoverTree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, entry): ranges of the tree's points and the entry nearest to each of them, ties to the lower.

    Let r be a node's radius. Where its centre is nearer to one entry than to any other by over 2r, so are all its
    points, and the node is done. Other nodes hand over to their children; the points of leaves are compared one by one.
    """
    found = []
    nodes = np.array([0])
    while len(nodes):
        gaps = squared_distances(tree.points[tree.start[nodes]], entries)
        nearest = gaps.argmin(1)
        ordered = np.sqrt(np.partition(gaps.astype(float), 1, axis=1)[:, :2]) if len(entries) > 1 else np.array([[0, np.inf]] * len(nodes))
        radius = tree.radius[nodes]
        # Rounding may not decide: what is nearly a tie is compared exactly further down.
        sure = (radius == 0) | (ordered[:, 1] * (1 - 1e-9) - ordered[:, 0] > 2 * radius)
        found.append((tree.start[nodes][sure], tree.end[nodes][sure], nearest[sure]))
        nodes = nodes[~sure]
        leaves = nodes[tree.children[nodes] == 0]
        single = _ranges(tree.start[leaves], tree.end[leaves] - tree.start[leaves])
        if len(single):
            found.append((single, single + 1, squared_distances(tree.points[single], entries).argmin(1)))
        nodes = _ranges(tree.child[nodes], tree.children[nodes])
    return tuple(np.concatenate(column) for column in zip(*found))


def _plant(parts: int):
    """Blocks of vectors as cover trees, one for each part of the vectors."""

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(at, BLOCK) for at in range(0, whole.num_rows, BLOCK)):
                points = batch.column("v").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                trees = [cover_tree(part) for part in np.split(points, parts, axis=1)]
                as_list = lambda c: pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c)
                yield pa.RecordBatch.from_pydict({"id": as_list(batch.column("id")), "label": as_list(batch.column("label")),
                                                  "trees": pa.array([pickle.dumps(trees)], pa.binary())})

    return plant


def _sum_cells(books: np.ndarray):
    """Count and componentwise sum of the parts nearest to each entry, over all trees of a task."""

    def sum_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, object)
        for batch in batches:
            for packed in batch.column("trees"):
                for part, tree in enumerate(pickle.loads(packed.as_py())):
                    start, end, entry = assign(tree, books[part])
                    points = tree.points if exact(tree.points) else tree.points.astype(object)
                    running = np.concatenate([np.zeros_like(points[:1]), np.cumsum(points, axis=0)])
                    cells = np.zeros(books.shape[1:], running.dtype)
                    np.add.at(cells, entry, running[end] - running[start])
                    np.add.at(counts[part], entry, end - start)
                    sums[part] += cells
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({
            "part": pa.array(part, pa.int32()), "entry": pa.array(entry, pa.int32()), "n": pa.array(counts[part, entry], pa.int64()),
            "total": pa.array([list(map(int, row)) for row in sums[part, entry]], pa.list_(pa.decimal128(38, 0)))})

    return sum_cells


def _encode(books: np.ndarray):
    """The final code of each vector and its squared distance from what the code stands for."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, packed in enumerate(batch.column("trees")):
                trees = pickle.loads(packed.as_py())
                codes = np.zeros((len(trees[0].order), len(trees)), np.uint8)
                error = np.zeros(len(codes), object)
                for part, tree in enumerate(trees):
                    start, end, entry = assign(tree, books[part])
                    by_start = np.argsort(start)
                    nearest = np.repeat(entry[by_start], (end - start)[by_start])
                    kind = np.int64 if exact(tree.points, books[part]) else object
                    gap = tree.points.astype(kind) - books[part][nearest].astype(kind)
                    codes[tree.order, part] = nearest
                    error[tree.order] += (gap * gap).sum(1)
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column("id")[row].values, "label": batch.column("label")[row].values,
                    "code": pa.array([c.tobytes() for c in codes], pa.binary()),
                    "error": pa.array([min(int(e), MOST) for e in error], pa.int64())})

    return encode


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(str(int(x)) for x in books.ravel()).encode()).hexdigest()


def compress(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024, id_column: str = "vec_id",
             vector_column: str = "embedding", label_column: str = "label") -> tuple[DataFrame, np.ndarray]:
    """Codes (id, label, code, error, label_error) of the vectors, and the codebooks [part, entry, place] they refer to.

    Components become floor(scale * component). Each vector is cut into ``parts`` equal parts; ``code`` holds the number of
    the nearest entry for each, ``error`` the squared distance from these entries, and ``label_error`` its sum over the
    vectors of equal label, nulls together. The vectors of the smallest ids start the codebooks; ``rounds`` times each
    entry then moves to the mean, rounded down, of the parts nearest to it. An entry that is nearest to none stays.

    Rows with no vector, an empty one, or a null or non-finite component take no part, nor do vectors of another length
    than the first. Rows that repeat an id are coded each; a null id comes last. Equal distances go to the lower entry.
    Components beyond 64 bits count as the nearest whole number within, errors likewise. No rows give no codes and
    codebooks without entries. Other columns are not read.

    The trees are built once, in blocks of bounded size, and every round reads them again. Only the codebooks and the sum
    of each of their entries pass through the driver.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has one byte for each part: 1 to 256 entries")
    spark = ready(vectors.sparkSession)
    sound = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(vector_column) > 0)
    rows = vectors.where(sound).select(F.col(id_column).alias("id"), F.col(label_column).alias("label"), F.transform(
        vector_column, lambda x: F.floor(x.cast("double") * scale)).alias("v"))
    first = rows.orderBy(F.asc_nulls_last("id"), "v").select("v").limit(entries).collect()
    length = len(first[0].v) if first else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    first = np.array([r.v for r in first if len(r.v) == length], np.int64).reshape(-1, parts, length // parts)
    books = first.transpose(1, 0, 2)

    kinds = rows.schema
    listed = T.StructType([T.StructField(c, T.ArrayType(kinds[c].dataType)) for c in ("id", "label")] + [T.StructField("trees", T.BinaryType())])
    trees = written(rows.where(F.size("v") == length).mapInArrow(_plant(parts), listed), "cover-trees", GROUP_ROWS)
    for _ in range(rounds if books.size else 0):
        cells = trees.select("trees").mapInArrow(_sum_cells(books), "part int, entry int, n bigint, total array<decimal(38,0)>")
        cells = cells.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*[
            F.sum(F.col("total")[i]) for i in range(books.shape[2])]).alias("total"))
        moved = books.copy()
        for cell in cells.collect():  # one row for each entry of a codebook
            moved[cell.part, cell.entry] = [int(t) // cell.n for t in cell.total]
        books = moved

    coded = T.StructType([kinds["id"], kinds["label"], T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])
    coded = written(trees.mapInArrow(_encode(books), coded), "vector-codes")
    total = coded.groupBy("label").agg(F.least(F.sum(F.col("error").cast("decimal(38,0)")), F.lit(MOST)).cast("bigint").alias("label_error"))
    total = total.withColumnRenamed("label", "of")
    out = coded.join(total, coded["label"].eqNullSafe(total["of"]))
    return out.select(F.col("id").alias(id_column), F.col("label").alias(label_column), "code", "error", "label_error"), books
