"""Snapshots, totals and checked rows kept in SQL tables, loads shown whole, moves between databases, repeated events."""

import math
import sqlite3
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadonce import InputChanged
from loadonce.operators.load import append, create_table, ensure_ledger, load_receipts, read_table
from loadonce.operators.publish import append_whole, create_published_table, read_published
from loadonce.streaming.events import load_distinct_events
from tests.compare import norm

CUSTOMERS = "id bigint, name string, balance double"
ITEMS = "order_id bigint, part_id bigint, note string"


@pytest.fixture()
def url(tmp_path):
    return f"sqlite:///{tmp_path}/target.db"


def execute(url, sql):
    with sqlite3.connect(url[len("sqlite:///"):]) as conn:
        return conn.execute(sql).fetchall()


def fail_unit(url, unit, target):
    """Make one unit's marker fail, as a stopped run would leave it; returns the statement that ends this."""
    ensure_ledger(url)
    execute(url, f"CREATE TRIGGER stop_unit BEFORE INSERT ON load_ledger WHEN NEW.unit_id = {unit} AND NEW.target = '{target}' "
                 "BEGIN SELECT RAISE(ABORT, 'made-up failure'); END")
    return "DROP TRIGGER stop_unit"


def test_sums_may_differ_in_their_last_digits_but_counts_may_not(spark, url):
    def load(third, n_items=1):
        df = spark.createDataFrame([(i, n_items, third) for i in range(50)], "id bigint, n_items bigint, total double")
        append(df, url, "totals", create=True, guard="ledger", job_id="totals", units=3, keys=["id"], compare=["id", "n_items"])

    end = fail_unit(url, 1, "totals")
    with pytest.raises(Exception, match="made-up failure"):
        load(0.1 + 0.2)
    execute(url, end)
    load(0.3)
    load(0.1 + 0.2)
    assert execute(url, "SELECT count(*), count(DISTINCT id) FROM totals") == [(50, 50)]
    with pytest.raises(InputChanged):
        load(0.3, n_items=2)


def test_readers_see_a_load_whole_or_not_at_all(spark, url):
    rows = lambda low: spark.range(low, low + 100).select(F.col("id"), F.col("id").cast("string").alias("name"))
    schema = rows(0).schema
    seen = lambda: (execute(url, "SELECT count(*) FROM things")[0][0], read_published(spark, url, "things", schema).count())
    create_published_table(url, "things", schema)
    create_published_table(url, "things", schema)
    assert seen() == (0, 0)
    append_whole(rows(0), url, "things", "first", units=4)
    assert seen() == (100, 100)
    end = fail_unit(url, 3, "things_rows")
    with pytest.raises(Exception, match="made-up failure"):
        append_whole(rows(100), url, "things", "second", units=4)
    assert seen() == (100, 100)
    execute(url, end)
    for job, low in ("second", 100), ("second", 100), ("first", 0):
        append_whole(rows(low), url, "things", job, units=4)
    assert seen() == (200, 200)
    assert read_published(spark, url, "things", schema).distinct().count() == 200


def test_events_sent_again_are_stored_once(spark, url, tmp_path):
    schema = T.StructType.fromDDL("id bigint, at timestamp_ntz, value double, note string")
    kinds = [(1, None, 1.0, "a"), (1, None, 1.0, "A"), (1, None, None, "a"), (1, None, math.nan, None), (1, None, math.nan, "null"),
             (None, None, None, None), (2, None, 0.0, '","'), (2, None, 0.5, '"')]
    events = spark.createDataFrame(kinds, schema)
    timed = events.withColumn("at", F.expr("timestamp_ntz'2024-01-01 00:00:00.000001'"))
    later = events.withColumn("at", F.expr("timestamp_ntz'2024-01-01 00:00:00.000002'"))
    source, checkpoint = f"{tmp_path}/source", f"{tmp_path}/checkpoint"
    for part in (events.union(timed), timed.union(events).union(timed), later, events.union(later)):
        part.write.mode("append").parquet(source)
        load_distinct_events(spark, source, schema, url, "events", checkpoint, files_per_batch=5).awaitTermination()
    got = [norm(tuple(r)) for r in read_table(spark, url, "events", schema).collect()]
    assert Counter(got) == Counter(norm(tuple(r)) for r in events.union(timed).union(later).collect())
