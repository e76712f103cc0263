"""Databases other than SQLite and Derby: how their drivers are spoken to, isolation levels, and units that move side by side."""

import datetime as dt
import decimal
import sqlite3
import sys
import threading
import types
from contextlib import closing

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import loadonce
from loadonce.operators.guards import dump_object
from loadonce.operators.load import append, append_staged, create_table, ensure_ledger, load_receipts, read_jdbc_table, read_table
from loadonce.plans.loads import embedded_derby_target, load_schema, stored_totals
from loadonce.sources import staged
from loadonce.sources.databases import LEVELS, PostgreSQL, Table, agreed_level, database
from loadonce.sources.datasource import UnitWriter
from loadonce.sources.sqlite import SQLite


class NamedValues(SQLite):
    """Stands in for a server with schemas whose driver marks values by name."""

    paramstyle = "named"


def test_schemas_of_another_driver_load_once(spark, tmp_path):
    target = NamedValues(f"sqlite:///{tmp_path}/sales.db", {"schemas": "sales,archive"})
    # made-up rows: repeated ones, nulls and a name that SQL has to quote
    sources = {"orders": spark.createDataFrame([(i % 9, None if i % 5 == 0 else i * 0.5) for i in range(100)], 'id int, "a ?" double'.replace('"', "`")),
               "none yet": spark.createDataFrame([], "id int, v string")}
    kinds = {name: rows.schema for name, rows in sources.items()}
    for schema in ("sales", "archive"):
        for name in sources:
            create_table(target, f"{schema}.{name}", kinds[name])
    for _ in range(2):
        load_schema(sources, target, "sales", "j")
    assert {tuple(r) for r in stored_totals(spark, target, ["sales", "archive"], kinds).collect()} == {
        ("sales", "orders", 100, sum(i % 9 for i in range(100)), 20), ("sales", "none yet", 0, None, 0),
        ("archive", "orders", 0, None, 0), ("archive", "none yet", 0, None, 0)}
    back = read_table(spark, target, "Sales.Orders", kinds["orders"])
    assert back.exceptAll(sources["orders"]).count() == 0
    assert load_receipts(spark, target, "sales.none yet", "j").count() == 7


@pytest.mark.parametrize("style, text, values", [
    ("qmark", 'SET "a%" = ? WHERE b = ?', [1, 2]), ("numeric", 'SET "a%" = :1 WHERE b = :2', [1, 2]),
    ("format", 'SET "a%%" = %s WHERE b = %s', [1, 2]), ("named", 'SET "a%" = :p1 WHERE b = :p2', {"p1": 1, "p2": 2}),
    ("pyformat", 'SET "a%%" = %(p1)s WHERE b = %(p2)s', {"p1": 1, "p2": 2})])
def test_values_are_marked_as_the_driver_expects(style, text, values):
    db = PostgreSQL("postgresql://host/db")
    db.paramstyle = style
    assert db.statement("SET {} = ? WHERE b = ?", "a%") == text
    assert db.bound([1, 2]) == values


class StubConnection:
    """Answers what the loader asks of PostgreSQL's catalogue and keeps every statement and its values."""

    def __init__(self, log):
        self.log, self.answer = log, []

    def cursor(self):
        return self

    def execute(self, sql, values=()):
        self.log.append((sql, values))
        self.answer = [("read committed",)] if sql.startswith("SHOW") else []

    def executemany(self, sql, rows):
        self.log.append((sql, rows))

    def fetchone(self):
        return self.answer[0] if self.answer else None

    def __getattr__(self, name):
        return lambda *args: self.log.append((name, args))


def test_postgresql_gets_native_values_and_arrays(spark, monkeypatch):
    from loadonce.operators.guards import dump_object
    from loadonce.sources.datasource import UnitWriter

    log = []
    monkeypatch.setitem(sys.modules, "psycopg", types.SimpleNamespace(connect=lambda url, **options: log.append((url, options)) or StubConnection(log)))
    schema = "id bigint, a array<int>, t array<string>, d decimal(9,2), day date, ok boolean"
    row = (7, [1, None, 3], [], decimal.Decimal("1.50"), dt.date(1969, 5, 4), True)
    rows = spark.createDataFrame([row, (8, None, None, None, None, None)], schema)
    writer = UnitWriter({"database": dump_object(PostgreSQL("postgresql://host/db", {"user": "u"})), "dbtable": '["sales", "t"]',
                         "columns": '["id", "a", "t", "d", "day", "ok"]', "isolation": "REPEATABLE_READ"}, rows.schema)
    receipt = writer.write(iter(rows.toArrow().to_batches()))
    assert (receipt.rows, receipt.status, receipt.isolation) == (2, "committed", "REPEATABLE_READ")
    assert log[0] == ("postgresql://host/db", {"user": "u"})
    assert ("SET TRANSACTION ISOLATION LEVEL REPEATABLE READ", ()) in log
    assert ('INSERT INTO "sales"."t" ("id", "a", "t", "d", "day", "ok") VALUES (%s, %s, %s, %s, %s, %s)',
            [row, (8, None, None, None, None, None)]) in log
    assert [entry[0] for entry in log[-2:]] == ["commit", "close"]


def test_arrays_are_declared_as_the_database_has_them(spark):
    from loadonce.operators import schema as S

    kind = spark.createDataFrame([], "a array<decimal(12,2)>").schema["a"].dataType
    assert S.declared_type(kind, native=True, arrays=True) == "NUMERIC(12,2)[]"
    assert S.declared_type(kind, native=True, arrays=False) == "TEXT"
    assert staged.has_arrays(spark, "jdbc:postgresql://host/db") and not staged.has_arrays(spark, "jdbc:derby:x")


def test_arrays_become_text_in_a_jdbc_database_without_them(spark):
    url = embedded_derby_target(spark)
    with closing(staged.Connection(spark, url)) as conn:
        conn.execute("CREATE TABLE T (ID BIGINT, A CLOB)")
    append(spark.createDataFrame([(1, [1, None]), (2, None), (3, [])], "id bigint, a array<int>"), url, "t")
    assert {tuple(r) for r in read_jdbc_table(spark, url, "T", spark.createDataFrame([], "id bigint, a string").schema).collect()} == {
        (1, "[1,null]"), (2, None), (3, "[]")}


def fails():
    raise RuntimeError("no answer")


@pytest.mark.parametrize("asked, transactions, default, supports, level, warned", [
    ("NONE", fails, fails, fails, None, False),
    ("SERIALIZABLE", lambda: True, lambda: "READ_COMMITTED", lambda level: True, "SERIALIZABLE", False),
    ("SERIALIZABLE", lambda: True, lambda: "READ_COMMITTED", lambda level: False, "READ_COMMITTED", True),
    ("SERIALIZABLE", lambda: False, fails, fails, None, True),
    ("SERIALIZABLE", lambda: True, lambda: "READ_COMMITTED", lambda level: fails(), "READ_COMMITTED", True),
    ("SERIALIZABLE", lambda: True, fails, fails, None, True),
    ("SERIALIZABLE", fails, fails, fails, None, True)])
def test_isolation_levels(caplog, asked, transactions, default, supports, level, warned):
    assert agreed_level(asked, transactions, default, supports) == level
    assert bool(caplog.records) == warned
    numbers = {name: 2 ** i // 2 for i, name in enumerate(LEVELS)}

    class Metadata:
        supportsTransactions = staticmethod(transactions)
        getDefaultTransactionIsolation = staticmethod(lambda: numbers[default()])
        supportsTransactionIsolationLevel = staticmethod(lambda number: supports(number))

    assert staged.jdbc_level(Metadata, asked, numbers) == level


def test_units_get_the_level_asked_for(spark, monkeypatch):
    url, levels = derby_table(spark), []

    class Sees(loadonce.UnitGuard):
        def before_commit(self, job_id, unit_id, connection):
            levels.append(connection.connection.conn.getTransactionIsolation())

    append(spark.range(20), url, "t", guard=Sees(), units=3, isolation="serializable")
    assert levels == [8, 8, 8]
    monkeypatch.setattr(staged, "jdbc_level", lambda *args: None)
    with pytest.raises(RuntimeError, match="needs a transaction"):
        append(spark.range(20), url, "t", guard=Sees(), units=3)
    assert read_jdbc_table(spark, url, "T", spark.range(0).schema).count() == 20


def derby_table(spark):
    url = embedded_derby_target(spark)
    with closing(staged.Connection(spark, url)) as conn:
        conn.execute("CREATE TABLE T (ID BIGINT)")
    return url


def test_units_move_side_by_side_and_one_failing_leaves_the_others(spark):
    url, met = derby_table(spark), threading.Barrier(2, timeout=60)

    class Meets(loadonce.UnitGuard):
        """Two units wait for each other inside their transactions; then one of them fails."""

        def before_commit(self, job_id, unit_id, connection):
            met.wait()
            if unit_id == 1:
                raise RuntimeError("made-up failure")

    with pytest.raises(RuntimeError, match="made-up failure"):
        append_staged(spark.range(100), url, "t", guard=Meets(), units=2, unit_expr=F.col("id"))
    stored = read_jdbc_table(spark, url, "T", spark.range(0).schema)
    assert sorted(r.id for r in stored.collect()) == list(range(0, 100, 2))


def test_a_unit_that_gives_way_is_moved_again(spark):
    url, calls = derby_table(spark), []

    class GivesWayOnce(loadonce.UnitGuard):
        def before_commit(self, job_id, unit_id, connection):
            calls.append(unit_id)
            cursor = connection.cursor().execute("SELECT count(*) FROM t WHERE id >= ?", [0]) if unit_id == 0 else None
            assert cursor is None or cursor.fetchone()[0] >= 10 and cursor.fetchone() is None
            if calls.count(unit_id) == 1:
                error = RuntimeError("made-up deadlock")
                error.java_exception = types.SimpleNamespace(getSQLState=lambda: "40001", getCause=lambda: None)
                raise error

    append_staged(spark.range(20), url, "t", guard=GivesWayOnce(), units=2, unit_expr=F.col("id"), connections=1)
    assert sorted(calls) == [0, 0, 1, 1]
    assert read_jdbc_table(spark, url, "T", spark.range(0).schema).count() == 20


def test_addresses():
    assert isinstance(database("postgres://host/db"), PostgreSQL) and isinstance(database("SQLITE:///x"), SQLite)
    with pytest.raises(ValueError, match="no driver is known for mysql"):
        database("mysql://host/db")
    with pytest.raises(ModuleNotFoundError, match="drivers is installed: no_such_driver"):
        PostgreSQL("postgresql://host/db", {"driver": "no_such_driver"}).connect()
    assert Table("s", "t").full_name == "s.t"


class LockedUntilRead:
    """Batches of one unit; after the last one another connection gives the database's write lock back."""

    def __init__(self, path, batches):
        self.other = sqlite3.connect(path, isolation_level=None)
        self.other.execute("BEGIN IMMEDIATE")
        self.batches = batches

    def __iter__(self):
        yield from self.batches
        self.other.execute("ROLLBACK")
        self.other.close()


def test_a_large_unit_is_gathered_while_another_one_writes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("loadonce.sources.sqlite.BUSY_TIMEOUT_SECONDS", 0.2)
    url = f"sqlite:///{tmp_path}/t.db"
    # made-up rows: nulls, a number beyond 2^53, zero bytes and a NaN
    rows = [(None if i % 5 == 0 else 2**60 + i, f"v{i}" if i % 3 else None, float("nan") if i == 7 else i / 4, b"\x00a") for i in range(950)]
    schema = spark.createDataFrame([], "k bigint, v string, d double, b binary").schema
    create_table(url, "t", schema)
    batches = [pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows[at:at + 190])], names=schema.names) for at in range(0, 950, 190)]
    writer = UnitWriter({"database": dump_object(database(url)), "dbtable": '[null, "t"]', "columns": '["k", "v", "d", "b"]',
                         "batchsize": "230", "prefetch_bytes": "1"}, schema)
    receipt = writer.write(iter(LockedUntilRead(f"{tmp_path}/t.db", batches)))
    assert (receipt.rows, receipt.status, receipt.round_trips) == (950, "committed", 5)
    with closing(sqlite3.connect(f"{tmp_path}/t.db")) as conn:
        assert conn.execute("SELECT k, v, d, b FROM t ORDER BY rowid").fetchall() == [
            (k, v, "NaN" if d != d else d, b) for k, v, d, b in rows]


def test_a_large_unit_loaded_already_is_not_gathered(spark, tmp_path):
    url = f"sqlite:///{tmp_path}/t.db"
    schema = spark.range(0).schema
    create_table(url, "t", schema)
    ensure_ledger(url)
    batches = [pa.RecordBatch.from_arrays([pa.array(range(at, at + 10))], names=["id"]) for at in (0, 10, 20)]
    writer = UnitWriter({"database": dump_object(database(url)), "dbtable": '[null, "t"]', "columns": '["id"]', "guard": "ledger", "job_id": "j",
                         "ledger": '[[null, "load_ledger"], [null, "load_ledger_digests"]]', "prefetch_bytes": "1"}, schema)
    assert [writer.write(iter(batches)).status for _ in range(2)] == ["committed", "duplicate"]
    assert read_table(spark, url, "t", schema).count() == 30


def test_gathered_rows_go_over_as_whole_records(tmp_path):
    db = SQLite(f"sqlite:///{tmp_path}/t.db")
    with closing(db.connect()) as conn:
        conn.execute("CREATE TABLE t (id BIGINT, price DOUBLE PRECISION, name VARCHAR(9), day TIMESTAMP, raw BLOB)")
        columns, target, sent = ["name", "ID", "raw", "day", "price"], Table(None, "t"), []
        held = db.temporary_rows(conn, target, columns)
        db.insert_rows(conn, held, columns, [("a", 1, b"x", 5, 2), (7, None, None, None, "NaN")])
        db.commit(conn)
        conn.set_trace_callback(sent.append)
        db.move_rows(conn, held, target, columns)
        conn.set_trace_callback(None)
        assert "MakeRecord" not in {step[1] for step in conn.execute(f"EXPLAIN {sent[-1]}")}  # no row is taken apart
        assert conn.execute("SELECT * FROM t").fetchall() == [(1, 2.0, "a", 5, b"x"), (None, "NaN", "7", None, None)]


def test_gathered_rows_may_lack_columns_and_have_to_keep_the_rules_of_their_target(tmp_path):
    db = SQLite(f"sqlite:///{tmp_path}/t.db")
    with closing(db.connect()) as conn:
        conn.execute("CREATE TABLE t (id INTEGER PRIMARY KEY, name TEXT COLLATE NOCASE UNIQUE, size INT NOT NULL DEFAULT 3)")
        for columns, rows in ((["size", "name", "id"], [(1, "a", 9)]), (["name", "id"], [("b", 4)]), (["id", "name", "size"], [(5, "A", 1)])):
            held = db.temporary_rows(conn, Table(None, "t"), columns)
            db.insert_rows(conn, held, columns, rows)
            db.commit(conn)
            if columns[0] == "id":
                with pytest.raises(sqlite3.IntegrityError):
                    db.move_rows(conn, held, Table(None, "t"), columns)
            else:
                db.move_rows(conn, held, Table(None, "t"), columns)
            conn.execute("DROP TABLE temp.gathered_rows")
        assert conn.execute("SELECT * FROM t ORDER BY id").fetchall() == [(4, "b", 3), (9, "a", 1)]


def test_slices_cover_tables_with_and_without_gaps(tmp_path):
    db = database(f"sqlite:///{tmp_path}/t.db")
    with closing(db.connect()) as conn:
        conn.execute("CREATE TABLE t (id INTEGER PRIMARY KEY)")
        assert db.slices(conn, Table(None, "t"), 10) == []
        for ids in (range(95), [10**12, 10**15]):
            conn.executemany("INSERT INTO t VALUES (?)", [(i,) for i in ids])
            found = db.slices(conn, Table(None, "t"), 10)
            assert len(found) == 10
            assert sum(conn.execute(f"SELECT count(*) FROM t WHERE {where}").fetchone()[0] for where in found) == conn.execute(
                "SELECT count(*) FROM t").fetchone()[0]


def test_a_task_reads_back_more_rows_than_it_takes_to_start_it(spark, tmp_path):
    url = f"sqlite:///{tmp_path}/t.db"
    with closing(database(url).connect()) as conn:
        conn.execute("CREATE TABLE t (id BIGINT)")
        conn.execute("WITH RECURSIVE n(i) AS (SELECT 1 UNION ALL SELECT i + 1 FROM n WHERE i < 600000) INSERT INTO t SELECT i FROM n")
    back = read_table(spark, url, "t")
    assert back.rdd.getNumPartitions() == 2
    assert tuple(back.agg(F.count("id"), F.count_distinct("id"), F.sum("id")).first()) == (600_000, 600_000, 600_000 * 600_001 // 2)
