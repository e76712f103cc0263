"""Exact copies against a dictionary of texts."""

import hashlib
import random
from collections import defaultdict

import pytest

from loadonce.llm import copies


def brute_force(rows, largest):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[text or ""].append(i)
    keep = {t: (max if largest else min)((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    return sorted(((i, keep[t or ""], len(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest())
                   for i, t, *_ in rows), key=repr)


def check(spark, rows, keep, partitions=5):
    df = spark.createDataFrame(rows, "doc_id bigint, text string, part string, size int").repartition(partitions)
    found = copies.find_copies(df, keep)
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "digest"]
    found = found.collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, bytes(r.digest).hex()) for r in found), key=repr) == brute_force(rows, keep == "largest")
    stay = [r for r in found if r.kept]
    assert len(stay) == len({bytes(r.digest) for r in found}) == len({bytes(r.digest) for r in stay})
    assert all(r.doc_id == r.keep_id for r in stay)


@pytest.mark.parametrize("keep", ["smallest", "largest"])
@pytest.mark.parametrize("fan_in", [2, 16])
def test_every_text_keeps_one_row(spark, monkeypatch, keep, fan_in):
    monkeypatch.setattr(copies, "FAN_IN", fan_in)
    rng = random.Random(1)
    rows = [(i * 7 % 1009, rng.choice(["hot", "hot", f"text {rng.randint(0, 300)}", f"Text {rng.randint(0, 300)} "]), "x", 1)
            for i in range(1000)]
    check(spark, rows, keep, partitions=13)


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_odd_rows(spark, keep):
    long = "é" * 300_000
    rows = [(1, None, None, None), (2, "", "a", 1), (2, "", "a", 1), (None, "", "a", 1), (None, "only", "b", 2), (None, "only", "b", 2),
            (-5, long, "c", 3), (5, long, "c", 3), (6, long + " ", "c", 3), (0, "zero", "d", 4), (0, "zero", "d", 4)]
    check(spark, rows, keep)
    check(spark, [], keep)


def test_keep_is_checked(spark):
    with pytest.raises(ValueError, match="smallest or the largest"):
        copies.find_copies(spark.createDataFrame([], "doc_id bigint, text string"), "newest")
