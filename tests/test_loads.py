"""Loads into SQL tables: every row stored once, units atomic, reruns recognised, bad requests refused."""

import datetime as dt
import decimal
import os
import sqlite3

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

import loadonce
from loadonce.functions.text import utf16_length
from loadonce.plans import loads, words
from loadonce.plans.words import text_lines_of
from tests.compare import diff


def target(tmp_path, name="t"):
    return f"sqlite:///{tmp_path}/{name}.db"


def same_rows(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


LOAD_CASES = [
    (loads.load_words, loads.LOAD_WORDS_SQL),
    (loads.word_length_histogram, loads.WORD_LENGTH_HISTOGRAM_SQL),
    (loads.load_document_words, loads.LOAD_DOCUMENT_WORDS_SQL),
    (loads.append_table, loads.APPEND_TABLE_SQL),
    (loads.append_batched, loads.APPEND_BATCHED_SQL),
    (loads.append_typed, loads.APPEND_TYPED_SQL),
    (loads.append_nulls, loads.APPEND_NULLS_SQL),
    (loads.append_arrays, loads.APPEND_ARRAYS_SQL),
    (loads.append_isolation, loads.APPEND_ISOLATION_SQL),
    (loads.append_once, loads.WORD_LINES_SQL),
    (loads.append_once_concurrent, loads.WORD_LINES_SQL),
    (loads.append_unchecked, loads.APPEND_UNCHECKED_SQL),
    (loads.append_mode_refused, loads.ID_AND_LONG_SQL),
    (loads.ledger_setup, loads.UNIT_ROW_COUNTS_SQL),
    (loads.load_receipts_of_words, loads.UNIT_ROW_COUNTS_SQL),
    (loads.unstorable_values_quarantine, loads.UNSTORABLE_VALUES_QUARANTINE_SQL),
]


@pytest.mark.parametrize("query,sql", LOAD_CASES, ids=[q.__name__ for q, _ in LOAD_CASES])
def test_load_jobs_match_reference_sql(spark, odd, query, sql):
    assert diff(query(spark, odd), sql, odd) is None


def test_document_words_total_at_smallest_size(spark, small):
    got = loads.load_document_words(spark, small).agg(F.sum("n_words")).first()[0]
    assert got == 79047


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(n=st.integers(0, 60), batchsize=st.integers(1, 9), units=st.integers(1, 5))
def test_no_row_lost_at_batch_boundaries(spark, tmp_path_factory, n, batchsize, units):
    folder = tmp_path_factory.mktemp("batches")
    url = target(folder)
    df = spark.range(n).select(F.col("id"), (F.col("id") % 3).alias("k"))
    loadonce.create_table(url, "t", df.schema)
    loadonce.append(df, url, "t", guard="ledger", job_id="j", units=units, unit_expr=F.col("id"),
                    batchsize=batchsize)
    back = loadonce.read_table(spark, url, "t", df.schema)
    assert same_rows(back, df)
    receipts = loadonce.load_receipts(spark, url, "t", "j").collect()
    assert sorted(r.unit_id for r in receipts) == list(range(units))
    assert sum(r.row_count for r in receipts) == n


def test_rerun_with_same_job_id_stores_nothing_and_error_mode_raises(spark, tmp_path):
    url = target(tmp_path)
    # made-up rows for the test, equal rows included
    df = spark.createDataFrame([(i % 5, "x") for i in range(40)], "k bigint, v string")
    loadonce.create_table(url, "t", df.schema)
    for _ in range(2):
        loadonce.append(df, url, "t", guard="ledger", job_id="j", units=3)
    assert loadonce.read_table(spark, url, "t", df.schema).count() == 40
    with pytest.raises(Exception, match="already loaded"):
        loadonce.append(df, url, "t", guard="ledger", job_id="j", units=3, on_duplicate="error")
    loadonce.append(df, url, "t", guard="ledger", job_id="other", units=3)
    assert loadonce.read_table(spark, url, "t", df.schema).count() == 80


def test_rerun_with_changed_layout_or_input_is_refused(spark, tmp_path):
    url = target(tmp_path)
    df = spark.range(30).withColumnRenamed("id", "k")
    loadonce.create_table(url, "t", df.schema)
    loadonce.append(df, url, "t", guard="ledger", job_id="j", units=4, unit_expr=F.col("k"))
    with pytest.raises(loadonce.LayoutChanged):
        loadonce.append(df, url, "t", guard="ledger", job_id="j", units=5, unit_expr=F.col("k"))
    with pytest.raises(Exception, match="one job id must mean one fixed input"):
        loadonce.append(spark.range(31).withColumnRenamed("id", "k"), url, "t", guard="ledger", job_id="j",
                        units=4, unit_expr=F.col("k"))
    assert loadonce.read_table(spark, url, "t", df.schema).count() == 30


def test_rerun_with_a_changed_value_is_refused(spark, tmp_path):
    url = target(tmp_path)
    df = spark.range(30).select(F.col("id").alias("k"), F.lit(0).alias("v"))
    changed = df.withColumn("v", F.when(F.col("k") == 17, 1).otherwise(F.col("v")))
    loadonce.create_table(url, "t", df.schema)
    load = lambda rows: loadonce.append(rows, url, "t", guard="ledger", job_id="j", units=4, unit_expr=F.col("k"))
    load(df)
    load(df.orderBy(F.desc("k")))  # the same rows in another order are the same input
    with pytest.raises(loadonce.InputChanged, match="one fixed input"):
        load(changed)
    assert same_rows(loadonce.read_table(spark, url, "t", df.schema), df)


def test_units_that_another_run_may_cut_differently_are_refused(spark, tmp_path):
    url = target(tmp_path)
    df = spark.range(30)
    loadonce.create_table(url, "t", df.schema)
    for unit in (F.monotonically_increasing_id(), F.spark_partition_id(), F.floor(F.rand() * 7)):
        with pytest.raises(ValueError, match="same on every run"):
            loadonce.append(df, url, "t", guard="ledger", job_id="j", units=4, unit_expr=unit)
        with pytest.raises(ValueError, match="same on every run"):
            loadonce.append(df.withColumn("u", unit), url, "t", guard="ledger", job_id="j", units=4, unit_column="u")
    assert loadonce.read_table(spark, url, "t", df.schema).count() == 0


class OddUnitsOnly(loadonce.UnitGuard):
    def before_commit(self, job_id, unit_id, connection):
        if unit_id % 2 == 0:
            raise loadonce.DuplicateUnit(f"unit {unit_id}")


def test_units_come_from_rows_without_a_job_id_too(spark, tmp_path):
    url = target(tmp_path)
    df = spark.range(50)
    loadonce.create_table(url, "t", df.schema)
    loadonce.append(df, url, "t", guard=OddUnitsOnly(), units=7, unit_expr=F.col("id"))
    assert sorted(r.id for r in loadonce.read_table(spark, url, "t", df.schema).collect()) == [
        i for i in range(50) if i % 7 % 2 == 1]


def test_document_words_resume_with_other_splits(spark, tmp_path):
    """A load that stops after some units is finished by a run that splits the word files differently."""
    # made-up texts for the test
    texts = spark.createDataFrame([(i, f"a{i} bb ccc\tdddd bb") for i in range(400)], "doc_id bigint, text string")
    folder, url = str(tmp_path / "words"), target(tmp_path)
    loads.split_words(texts.repartition(3)).write.partitionBy("unit").text(folder)
    lines = spark.read.schema("value string, unit int").text(folder)
    loadonce.ensure_ledger(url)
    with sqlite3.connect(url[len("sqlite:///"):]) as conn:
        conn.execute("CREATE TRIGGER stop BEFORE INSERT ON load_ledger WHEN (SELECT count(*) FROM load_ledger) >= 3 "
                     "BEGIN SELECT RAISE(ABORT, 'made-up failure'); END")
    with pytest.raises(Exception, match="made-up failure"):
        loads.load_word_table(lines, url, "j", unit=F.col("unit"))
    with sqlite3.connect(url[len("sqlite:///"):]) as conn:
        assert conn.execute("SELECT count(*) FROM load_ledger").fetchone()[0] == 3
        conn.execute("DROP TRIGGER stop")
    spark.conf.set("spark.sql.files.minPartitionNum", "64")
    try:
        loads.load_word_table(spark.read.schema("value string, unit int").text(folder), url, "j", unit=F.col("unit"))
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert same_rows(loads.read_words(spark, url), loads.words_of(loads.split_words(texts)))


def test_wall_clock_times_survive_a_session_in_another_time_zone(spark, tmp_path):
    url = target(tmp_path)
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        # 02:30 does not exist in Berlin on that day, but is a valid time without a zone
        df = spark.sql("SELECT timestamp_ntz'2026-03-29 02:30:00' AS t, "
                       "array(timestamp_ntz'2026-03-29 02:30:00.000001', timestamp_ntz'0001-01-01 00:00:00') AS ts")
        loadonce.create_table(url, "t", df.schema)
        loadonce.append(df, url, "t")
        assert loadonce.read_table(spark, url, "t", df.schema).collect() == df.collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_checked_load_stores_nothing_when_a_column_is_unsupported(spark, tmp_path):
    url = target(tmp_path)
    df = spark.range(3).withColumn("bad", F.create_map(F.lit("a"), F.col("id")))
    report = loads.load_checked(df, url, "t").collect()
    assert [(r.column_name, r.supported) for r in report] == [("id", True), ("bad", False)]
    with pytest.raises(ValueError, match="does not exist"):
        loadonce.read_table(spark, url, "t")
    loads.load_checked(df.select("id"), url, "t")
    assert loadonce.read_table(spark, url, "t", "id bigint").count() == 3


def test_unsupported_columns_are_refused_before_any_row(spark, tmp_path):
    url = target(tmp_path)
    loadonce.create_table(url, "t", T.StructType([T.StructField("id", T.LongType())]))
    for extra in [F.create_map(F.lit("a"), F.col("id")), F.struct(F.col("id")), F.make_interval(F.lit(1))]:
        df = spark.range(3).select("id", extra.alias("bad"))
        with pytest.raises(loadonce.UnsupportedColumn, match="bad"):
            loadonce.append(df, url, "t")
    with sqlite3.connect(url[len("sqlite:///"):]) as conn:
        assert conn.execute("SELECT count(*) FROM t").fetchone()[0] == 0


def test_only_append_mode_is_accepted(spark, tmp_path):
    url = target(tmp_path)
    df = spark.range(3)
    loadonce.create_table(url, "t", df.schema)
    for mode in ["overwrite", "errorifexists", "ignore", "error"]:
        with pytest.raises(ValueError, match="save mode"):
            loadonce.append(df, url, "t", mode=mode)
    loadonce.append(df, url, "t", mode="APPEND")
    assert loadonce.read_table(spark, url, "t", df.schema).count() == 3


def test_ledger_without_unique_key_is_refused(spark, tmp_path):
    url = target(tmp_path)
    with sqlite3.connect(url[len("sqlite:///"):]) as conn:
        conn.execute("CREATE TABLE load_ledger (target TEXT, job_id TEXT, unit_id INTEGER, row_count BIGINT, "
                     "committed_at TIMESTAMP)")
    df = spark.range(5)
    loadonce.create_table(url, "t", df.schema)
    with pytest.raises(ValueError, match="unique key"):
        loadonce.append(df, url, "t", guard="ledger", job_id="j", units=2)
    assert loadonce.read_table(spark, url, "t", df.schema).count() == 0


def test_guard_needs_a_transaction_and_job_id_needs_a_guard(spark, tmp_path):
    url = target(tmp_path)
    df = spark.range(5)
    loadonce.create_table(url, "t", df.schema)
    with pytest.raises(ValueError, match="transaction"):
        loadonce.append(df, url, "t", guard="ledger", job_id="j", units=2, isolation="none")
    with pytest.raises(ValueError, match="guard"):
        loadonce.append(df, url, "t", job_id="j", units=2)
    with pytest.raises(ValueError, match="isolation"):
        loadonce.append(df, url, "t", isolation="SNAPSHOT")
    with pytest.raises(ValueError, match="batchsize"):
        loadonce.append(df, url, "t", batchsize=0)


def test_odd_values_round_trip(spark, tmp_path):
    url = target(tmp_path)
    schema = T.StructType.fromDDL(
        "id bigint, f float, d double, s string, b binary, ts timestamp, ntz timestamp_ntz, day date, "
        "dec decimal(38,18), af array<float>, ad array<decimal(12,2)>, ats array<timestamp>")
    # made-up edge values for the test: NaN, infinities, SQL text, zero bytes, old dates, extreme decimals
    rows = [
        (1, float("nan"), float("-inf"), "'; DROP TABLE t; --\n\"q\" 😀", b"\x00\x00", dt.datetime(1900, 1, 1, 0, 0, 1),
         dt.datetime(2026, 3, 29, 2, 30), dt.date(1, 1, 1), decimal.Decimal("-99999999999999999999.999999999999999999"),
         [float("nan"), None, 1.5], [decimal.Decimal("1.20"), None], [dt.datetime(2020, 1, 1)]),
        (2, None, None, "", b"", None, None, None, None, [], [], []),
        (3, 3.4028235e38, float("nan"), "x" * 5000, None, dt.datetime(2262, 4, 11), None, dt.date(9999, 12, 31),
         decimal.Decimal("0.000000000000000001"), None, None, None),
    ]
    df = spark.createDataFrame(rows, schema)
    loadonce.create_table(url, "t", df.schema)
    loadonce.append(df, url, "t", batchsize=2)
    back = loadonce.read_table(spark, url, "t", df.schema)
    from tests.compare import rows_of

    assert rows_of(back.collect()) == rows_of(df.collect())


def test_utf16_length_counts_surrogate_pairs(spark):
    # made-up strings: composed and decomposed accents, emoji, CJK, zero-width space
    values = ["", "abc", "é", "é", "😀", "a😀b𠀀", "​", " \t", "中文"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(utf16_length(F.col("v"))).collect()]
    assert got == [len(v.encode("utf-16-le")) // 2 for v in values]


def test_text_lines_split_on_all_line_breaks(spark, tmp_path):
    folder = tmp_path / "text"
    folder.mkdir()
    (folder / "a.txt").write_bytes("one\r\ntwo\rthree\n\n  four \t\n".encode())
    got = sorted(r.value for r in text_lines_of(spark, str(folder)).collect())
    assert got == sorted(["one", "two", "three", "", "  four \t"])


def test_rebalance_pins_unit_to_partition(spark, small):
    df = words.rebalanced(words.word_lines(spark, small), 7, F.col("line_no"))
    assert df.rdd.getNumPartitions() == 7
    bad = df.where(F.spark_partition_id() != F.col("unit_id")).count()
    assert bad == 0


def test_custom_guard_by_name_and_failing_unit_rolls_back(spark, tmp_path):
    url = target(tmp_path)
    df = spark.range(20).withColumnRenamed("id", "k")
    loadonce.create_table(url, "t", df.schema)
    with sqlite3.connect(url[len("sqlite:///"):]) as conn:
        conn.execute("CREATE TRIGGER boom BEFORE INSERT ON t WHEN NEW.k = 19 "
                     "BEGIN SELECT RAISE(ABORT, 'made-up failure'); END")
    with pytest.raises(Exception, match="made-up failure"):
        loadonce.append(df, url, "t", units=1)
    assert loadonce.read_table(spark, url, "t", df.schema).count() == 0
    with pytest.raises(ValueError, match="custom guard"):
        loadonce.append(df, url, "t", guard="custom:nomodule")


def test_empty_input_marks_every_unit(spark, tmp_path):
    url = target(tmp_path)
    df = spark.range(10).withColumnRenamed("id", "k")
    loadonce.create_table(url, "t", df.schema)
    loadonce.append(df.limit(0), url, "t", guard="ledger", job_id="e", units=5, unit_expr=F.col("k"))
    got = sorted((r.unit_id, r.row_count) for r in loadonce.load_receipts(spark, url, "t", "e").collect())
    assert got == [(u, 0) for u in range(5)]
    assert os.path.exists(url[len("sqlite:///"):])


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(n=st.integers(1, 80), batchsize=st.integers(1, 7), units=st.integers(1, 4), fail_at=st.integers(0, 79))
def test_resume_after_a_failing_row_stores_every_row_once(spark, tmp_path_factory, n, batchsize, units, fail_at):
    """A load that fails at some row, rerun with the same job id, leaves the target equal to the input."""
    folder = tmp_path_factory.mktemp("resume")
    url = target(folder)
    # made-up rows for the test: repeated values, one key per row
    df = spark.range(n).select(F.col("id").alias("k"), (F.col("id") % 4).alias("v"))
    loadonce.create_table(url, "t", df.schema)
    bad = fail_at % n
    with sqlite3.connect(url[len("sqlite:///"):]) as conn:
        conn.execute(f"CREATE TRIGGER boom BEFORE INSERT ON t WHEN NEW.k = {bad} "
                     "BEGIN SELECT RAISE(ABORT, 'made-up failure'); END")
    with pytest.raises(Exception, match="made-up failure"):
        loadonce.append(df, url, "t", guard="ledger", job_id="r", units=units, unit_expr=F.col("k"),
                        batchsize=batchsize)
    with sqlite3.connect(url[len("sqlite:///"):]) as conn:
        conn.execute("DROP TRIGGER boom")
    loadonce.append(df, url, "t", guard="ledger", job_id="r", units=units, unit_expr=F.col("k"), batchsize=batchsize)
    assert same_rows(loadonce.read_table(spark, url, "t", df.schema), df)
    receipts = loadonce.load_receipts(spark, url, "t", "r").collect()
    assert sorted(r.unit_id for r in receipts) == list(range(units))
