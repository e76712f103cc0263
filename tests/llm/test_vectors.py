"""Exact search against brute force, ties, odd vectors and many blocks included."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadonce.llm import vectors


def brute_force(rows, k=10):
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in whole:
        if q % 100 == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
            out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


def search(spark, rows):
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").withColumn("rank", F.lit("x"))
    return {tuple(r) for r in vectors.nearest(df, F.col("vec_id") % 100 == 0).collect()}


def as_float32(rows):
    return [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows]


@pytest.mark.parametrize("blocks", [(1024, 8192), (2, 100)])
def test_matches_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(vectors, "QUERY_BLOCK", blocks[0])
    monkeypatch.setattr(vectors, "VECTOR_BLOCK", blocks[1])
    rng = random.Random(8)
    rows = as_float32([(i, [rng.gauss(0, 0.3) for _ in range(16)]) for i in range(700)])
    rows += [(1000 + i, rows[i % 5][1]) for i in range(60)]  # equal vectors: ties go to the smaller id
    assert search(spark, rows) == brute_force(rows)


def test_blocks_meet_when_they_lie_in_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(vectors, "QUERY_BLOCK", 2)
    monkeypatch.setattr(vectors, "VECTOR_BLOCK", 100)
    rng = random.Random(3)
    rows = as_float32([(i, [rng.gauss(0, 0.3) for _ in range(4)]) for i in range(500)])
    settings = {"spark.sql.shuffle.partitions": "23", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        assert search(spark, rows) == brute_force(rows)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_odd_vectors(spark):
    rows = as_float32([(0, [0.5, -0.5]), (1, [1.0, float("nan")]), (2, [1.0, None]), (3, None), (None, [1.0, 1.0]), (4, [float("inf"), 0.0]),
                       (5, [-0.0005, 0.0]), (100, [0.0, 0.0]), (6, [-1.0, 1.0])])
    assert search(spark, rows) == brute_force(rows)
    assert search(spark, rows[:0]) == set() == search(spark, rows[:1])
    twice = [(0, [1.0]), (0, [1.0]), (7, [0.25]), (7, [0.25])]
    assert search(spark, twice) == {(0, 1, 7, 262144), (0, 2, 7, 262144), (0, 3, 7, 262144), (0, 4, 7, 262144)}


def test_large_components_stay_exact(spark):
    rows = [(0, [2.0 ** 20, 3.0]), (1, [2.0 ** 19, 1.0]), (2, [2.0 ** 19, 2.0])]
    assert search(spark, rows) == brute_force(rows)


def test_scores_beyond_64_bits_are_cut(spark):
    rows = [(0, [1e12, 0.0]), (1, [1e12, 0.0]), (2, [3e30, 0.0]), (3, [-1e12, 0.0]), (4, [1.0, 0.0])]
    most = 2 ** 63 - 1
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = [tuple(r) for r in vectors.nearest(df, F.col("vec_id") % 100 == 0).orderBy("rank").collect()]
    assert found == [(0, 1, 1, most), (0, 2, 2, most), (0, 3, 4, 1024 ** 2 * 10 ** 12), (0, 4, 3, -most)]


def test_reading_stops_before_the_lists_end():
    rng = np.random.default_rng(0)
    held = np.floor(rng.exponential(40, (4000, 4)) ** 2)
    asked = held[:3]
    own = np.array([[i, i + 1] for i in range(3)])
    for query, rows in zip(range(3), vectors.best_in_block(asked, held, 5, own)):
        score = held @ asked[query]
        score[query] = -np.inf
        assert set(np.argsort(-score)[:5]) <= set(rows.tolist()) and query not in rows and len(rows) <= 20
