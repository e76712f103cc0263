"""Codebooks and codes against the same method in plain Python, every vector compared with every entry."""

import math
import random

import numpy as np
import pytest

from loadonce.llm import codes

SCHEMA = "vec_id bigint, embedding array<double>, label int, code string, error int"


def brute_force(rows, parts, entries, rounds):
    kept = [(i, [max(-2 ** 63, min(2 ** 63 - 1, math.floor(1024 * x))) for x in v], label) for i, v, label, *_ in rows
            if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    kept = [r for r in kept if len(r[1]) == len(kept[0][1])]
    width = len(kept[0][1]) // parts
    cut = lambda v, p: v[p * width:(p + 1) * width]
    gap = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v, book: min(range(len(book)), key=lambda e: (gap(v, book[e]), e))
    books = [[cut(v, p) for _, v, _ in kept[:entries]] for p in range(parts)]
    for _ in range(rounds):
        for p, book in enumerate(books):
            cells = {}
            for _, v, _ in kept:
                cells.setdefault(nearest(cut(v, p), book), []).append(cut(v, p))
            books[p] = [[sum(c) // len(c) for c in zip(*cells[e])] if e in cells else book[e] for e in range(len(book))]
    out, by_label = [], {}
    for i, v, label in kept:
        code = [nearest(cut(v, p), books[p]) for p in range(parts)]
        error = sum(gap(cut(v, p), books[p][c]) for p, c in enumerate(code))
        out.append((i, label, bytes(code), error))
        by_label[label] = by_label.get(label, 0) + min(error, codes.MOST)
    return sorted([(*r[:3], min(r[3], codes.MOST), min(by_label[r[1]], codes.MOST)) for r in out], key=repr), books


def check(spark, rows, parts=4, entries=256, rounds=4):
    found, books = codes.compress(spark.createDataFrame(rows, SCHEMA).repartition(3), parts, entries, rounds)
    want, want_books = brute_force(rows, parts, entries, rounds)
    assert found.columns == ["vec_id", "label", "code", "error", "label_error"]
    assert books.tolist() == want_books
    assert sorted([(r[0], r[1], bytes(r[2]), *r[3:]) for r in found.collect()], key=repr) == want


def clustered(n, size, seed):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(size)] for _ in range(12)]
    return [(i * 31 % 9973, [c + rng.gauss(0, 0.02) for c in rng.choice(centres)], rng.choice([None, 0, 0, 0, 1]), "x", 1) for i in range(n)]


def test_matches_plain_lloyd(spark):
    check(spark, clustered(600, 8, 1), entries=20)


def test_few_distinct_places_and_many_ties(spark):
    rng = random.Random(2)
    rows = [(i, [rng.choice([0.0, 0.001, 0.002, -0.001]) for _ in range(4)], i % 3, "x", 1) for i in range(300)]
    check(spark, rows, entries=40)
    check(spark, rows, parts=2, entries=1, rounds=2)


def test_odd_vectors(spark):
    rows = [(1, [1.0, 2.0], None, None, None), (1, [1.0, 2.0], 3, None, None), (2, None, 3, "x", 1), (3, [], 3, "x", 1), (4, [1.0, None], 3, "x", 1),
            (5, [float("nan"), 1.0], 3, "x", 1), (6, [float("-inf"), 1.0], 3, "x", 1), (None, [-0.5, 7.0], 3, "x", 1), (7, [1.0, 2.0, 3.0], 3, "x", 1)]
    check(spark, rows, parts=2, entries=2)
    found, books = codes.compress(spark.createDataFrame(rows[2:7], SCHEMA))
    assert found.count() == 0 and books.size == 0


def test_very_large_components(spark):
    rows = [(i, [x, 1.0 * i], 1, "x", 1) for i, x in enumerate([1e12, 1e12 + 1, -3e14, 1e300, -1e300, 5.0, 6.0, 2.0 ** 40, 2.0 ** 40 + 1, 0.0])]
    check(spark, rows, parts=1, entries=4)
    check(spark, rows, parts=2, entries=3)


def test_whole_subtrees_are_assigned():
    rng = np.random.default_rng(5)
    points = (rng.integers(0, 4, (1000, 1)) * 5000 + rng.integers(0, 50, (1000, 3))).astype(np.int64)
    tree, entries = codes.cover_tree(points), np.array([[0] * 3, [5000] * 3, [10_000] * 3, [15_000] * 3])
    start, end, entry = codes.assign(tree, entries)
    assert len(start) < 20 and (end - start).sum() == 1000
    assert (points[tree.order] == tree.points).all()
    nearest = np.repeat(entry[np.argsort(start)], (end - start)[np.argsort(start)])
    assert (nearest == codes.squared_distances(tree.points, entries).argmin(1)).all()


def test_settings_are_checked(spark):
    with pytest.raises(ValueError, match="one byte"):
        codes.compress(spark.createDataFrame([], SCHEMA), entries=300)
    with pytest.raises(ValueError, match="equal parts"):
        codes.compress(spark.createDataFrame([(1, [1.0] * 6, 1, "x", 1)], SCHEMA))
