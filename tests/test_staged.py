"""Guarded loads into a JDBC database (embedded Derby) through a staging table."""

import pytest
from pyspark.sql import functions as F

from loadonce.operators.load import append, append_staged, read_jdbc_table
from loadonce.plans import loads
from loadonce.sources import staged
from tests.compare import diff


def test_staged_load_twice_stores_once(spark, odd):
    assert diff(loads.append_once_staged(spark, odd), loads.WORD_LINES_SQL, odd) is None


def new_target(spark):
    url = loads.embedded_derby_target(spark)
    conn = staged.Connection(spark, url)
    try:
        conn.execute("CREATE TABLE T (K BIGINT, V VARCHAR(100))")
    finally:
        conn.close()
    return url


def test_doubly_staged_unit_is_staged_again(spark, monkeypatch):
    url = new_target(spark)
    # made-up rows for the test
    df = spark.createDataFrame([(i, f"v{i % 4}") for i in range(50)], "k bigint, v string")
    real = staged.stage
    calls = []

    def stage_twice_first_time(frame, *args):
        real(frame, *args)
        if not calls:
            real(frame, url, args[1], args[2], args[3], "append")  # a retried staging task stores its rows again
        calls.append(1)

    monkeypatch.setattr(staged, "stage", stage_twice_first_time)
    append_staged(df, url, "t", job_id="j", units=3, unit_expr=F.col("k"))
    back = read_jdbc_table(spark, url, "T", df.schema)
    assert back.count() == 50 and back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    assert len(calls) > 1


def test_staged_rerun_and_refusals(spark):
    url = new_target(spark)
    df = spark.range(20).select(F.col("id").alias("k"), F.lit("x").alias("v"))
    append_staged(df, url, "t", job_id="j", units=4, unit_expr=F.col("k"))
    append_staged(df, url, "t", job_id="j", units=4, unit_expr=F.col("k"))
    assert read_jdbc_table(spark, url, "T", df.schema).count() == 20
    with pytest.raises(Exception, match="pinned"):
        append_staged(df, url, "t", job_id="j", units=5, unit_expr=F.col("k"))
    with pytest.raises(Exception, match="already loaded"):
        append_staged(df, url, "t", job_id="j", units=4, unit_expr=F.col("k"), on_duplicate="error")
    with pytest.raises(ValueError, match="does not exist"):
        append_staged(df, url, "missing", job_id="j2", units=4)
    with pytest.raises(ValueError, match="save mode"):
        append_staged(df, url, "t", job_id="j3", units=4, mode="overwrite")
    assert read_jdbc_table(spark, url, "T", df.schema).count() == 20


def test_tables_are_told_apart_by_schema(spark):
    url = new_target(spark)
    conn = staged.Connection(spark, url, {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}, "SERIALIZABLE")
    try:
        conn.execute("CREATE SCHEMA OTHER")
        conn.execute("CREATE TABLE OTHER.T (V VARCHAR(100), K BIGINT, MORE INT)")
    finally:
        conn.close()
    df = spark.range(20).select(F.col("id").alias("k"), F.lit("x").alias("v"))
    job = dict(guard="ledger", job_id="j", units=4, unit_expr=F.col("k"), isolation="serializable")
    append(df, url, "other.t", **job)
    append(df, url, "Other.T", **job)
    assert read_jdbc_table(spark, url, "OTHER.T", df.schema).count() == 20
    assert read_jdbc_table(spark, url, "T", df.schema).count() == 0
    append(df.limit(5), url, "t", **job)  # the same job id, another target
    assert read_jdbc_table(spark, url, "T", df.schema).count() == 5
    append(df, url, "t")
    assert read_jdbc_table(spark, url, "T", df.schema).count() == 25


def test_text_longer_than_the_target_column_is_refused(spark):
    url = new_target(spark)
    df = spark.createDataFrame([(1, "x" * 100), (2, "y" * 101)], "k bigint, v string")  # made-up rows
    with pytest.raises(ValueError, match="v \\(101 characters, column V takes 100\\)"):
        append_staged(df, url, "t", job_id="j", units=2, unit_expr=F.col("k"))
    append_staged(df.where("k = 1"), url, "T", job_id="k", units=2, unit_expr=F.col("k"))
    append_staged(df.where("k = 1"), url, "t", job_id="k", units=2, unit_expr=F.col("k"))  # the same target
    assert read_jdbc_table(spark, url, "T", df.schema).count() == 1


class JavaError(Exception):
    """A stand-in for an error from a JDBC driver, with the causes' SQL states."""

    def __init__(self, *states, text=""):
        super().__init__(text)
        self.java_exception = None
        for state in reversed(states):
            self.java_exception = Cause(state, self.java_exception)


class Cause:
    def __init__(self, state, cause):
        self.getSQLState, self.getCause = lambda: state, lambda: cause


def test_only_the_sql_state_tells_a_duplicate():
    assert staged.is_unique_violation(JavaError("23505"))
    assert staged.is_unique_violation(JavaError("XJ208", "23505"))
    assert not staged.is_unique_violation(JavaError("08006", text="job 23505: duplicate key?"))
    assert not staged.is_unique_violation(ValueError("23505"))
