"""No shard over its limit, no row lost, and no split without need."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from loadonce.llm import shards


def sizes(rows):
    held = defaultdict(int)
    for r in rows:
        held[r.shard] += r.n or 0
    return held


@pytest.mark.parametrize("limit", [1, 700, 5_000, 10 ** 9])
def test_shards_are_full_prefixes_within_the_limit(spark, limit):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), (F.col("id") % 37).alias("n"), F.lit("x").alias("shard"))
    rows = shards.assign(docs, F.col("n"), limit).collect()
    assert sorted(r.doc_id for r in rows) == list(range(2000))
    held = sizes(rows)
    largest = {r.shard: max(r.n, 0) for r in rows}
    count = defaultdict(int)
    for r in rows:
        count[r.shard] += 1
    assert all(total <= limit or count[name] == 1 for name, total in held.items()), largest
    names = sorted(held)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))  # the directory is a prefix code
    for name in names:  # a bucket and its neighbour together would be too large
        if name:
            assert sum(total for other, total in held.items() if other.startswith(name[:-1])) > limit


def test_same_ids_get_the_same_shards_in_any_order(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit(10).alias("n"))
    one = {r.doc_id: r.shard for r in shards.assign(docs, F.col("n"), 3000).collect()}
    two = {r.doc_id: r.shard for r in shards.assign(docs.repartition(7).orderBy(F.desc("doc_id")), F.col("n"), 3000).collect()}
    assert one == two


def test_repeated_ids_split_and_odd_rows_stay(spark):
    rows = [(None, 10, "a", 1)] * 300 + [(5, 10, "b", 2)] * 300 + [(6, None, None, 3), (7, 10_000, "long", 4)]
    docs = spark.createDataFrame(rows, "doc_id bigint, n bigint, cell string, bytes int")
    found = shards.assign(docs, F.col("n"), 500)
    assert found.columns == [*docs.columns, "shard"]
    rows = found.collect()
    assert len(rows) == 602
    assert all(total <= 500 for name, total in sizes(rows).items() if name not in {r.shard for r in rows if r.doc_id == 7})
    assert [r.doc_id for r in rows if r.shard == next(r.shard for r in rows if r.doc_id == 7)] == [7]
    assert shards.assign(docs.limit(0), F.col("n"), 500).count() == 0


def test_written_shards_hold_every_row_once(spark, tmp_path):
    docs = spark.range(500).select(F.col("id").alias("doc_id"), F.lit(10).alias("n"))
    path = str(tmp_path / "shards")
    shards.write_shards(docs, path, F.col("n"), 1000)
    back = spark.read.option("recursiveFileLookup", "true").parquet(path)
    assert sorted(r.doc_id for r in back.collect()) == list(range(500))
    assert all(len(list(folder.glob("*.parquet"))) == 1 for folder in (tmp_path / "shards").glob("shard=*"))
