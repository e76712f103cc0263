"""Loads into databases reached through JDBC (``jdbc:`` URLs).

Python workers cannot use the JVM's JDBC drivers, so a guarded load cannot put
its rows and its marker into one transaction from the executors.  Instead:

1. Spark's own JDBC writer copies the rows, with their unit id, into a staging
   table private to this run (parallel, one transaction per partition).
2. For every unit not yet loaded, one database transaction claims the unit's
   marker, moves the unit's rows with ``INSERT ... SELECT``, checks the moved
   count against the count Spark computed for that unit and asks the user's guard,
   if any. Several units move side by side, each over a connection of its own.
   The statements are issued from the driver through the JVM; no row passes
   through the driver.
3. The staging table is dropped.

Staging is at-least-once: a staging task that committed but whose result was
lost runs again and stages its rows twice.  The count check catches that: the
unit is rolled back, its staged rows are replaced, and the move is retried.
A unit is never moved partly.

A load without a guard has nothing to check: Spark's writer fills the target itself.
"""

from __future__ import annotations

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadonce.functions.text import utf16_length
from loadonce.operators.guards import DuplicateUnit
from loadonce.sources.databases import LEVELS, UNIQUE_VIOLATION, agreed_level

log = logging.getLogger(__name__)

# Longest VARCHAR Derby accepts.
DERBY_MAX_VARCHAR = 32672
# SQL states of class 40 report a transaction undone for the sake of another; it can be run again.
UNDONE = "40"
MAX_ROUNDS = 4
# Column types that hold at most as many characters as they declare.
BOUNDED_TEXT = ("VARCHAR", "CHAR", "CHARACTER VARYING", "BPCHAR")


@dataclass(frozen=True)
class TargetColumn:
    name: str
    type: str
    size: int

    @property
    def bounded_text(self) -> bool:
        return self.type.upper() in BOUNDED_TEXT


@dataclass(frozen=True)
class Table:
    """A table as the database names it; as text, ready for use in SQL."""

    schema: str | None
    name: str

    @property
    def full_name(self) -> str:
        return ".".join(part for part in (self.schema, self.name) if part)

    def __str__(self) -> str:
        return ".".join(quote(part) for part in (self.schema, self.name) if part)


def is_url(url: str) -> bool:
    return url.lower().startswith("jdbc:")


class Connection:
    """A JDBC connection opened in the driver's JVM, with the few calls a staged load needs.

    As in Spark's JDBC writer, the property ``driver`` names the driver's class. ``level`` is the isolation level in force:
    the one asked for, or what the database has in its place, see :func:`~loadonce.sources.databases.agreed_level`.
    """

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str] | None = None, isolation: str | None = None):
        jvm = spark._jvm
        if driver := (properties or {}).get("driver"):
            jvm.java.lang.Class.forName(driver)
        props = jvm.java.util.Properties()
        for k, v in (properties or {}).items():
            props.setProperty(k, v)
        self.jvm = jvm
        self.conn = jvm.java.sql.DriverManager.getConnection(url, props)
        self.level = None
        if isolation:
            levels = {name: 0 if name == "NONE" else getattr(jvm.java.sql.Connection, f"TRANSACTION_{name}") for name in LEVELS}
            self.level = jdbc_level(self.conn.getMetaData(), isolation, levels)
            if self.level:
                self.conn.setTransactionIsolation(levels[self.level])

    def close(self) -> None:
        self.conn.close()

    def execute(self, sql: str, params: list | None = None) -> int:
        stmt = self.conn.prepareStatement(sql)
        try:
            for i, p in enumerate(params or [], start=1):
                if isinstance(p, bool):
                    stmt.setBoolean(i, p)
                elif isinstance(p, int):
                    stmt.setLong(i, p)
                elif p is None:
                    stmt.setNull(i, self.jvm.java.sql.Types.VARCHAR)
                else:
                    stmt.setString(i, str(p))
            return stmt.executeUpdate()
        finally:
            stmt.close()

    def query(self, sql: str, params: list | None = None) -> list[tuple]:
        stmt = self.conn.prepareStatement(sql)
        try:
            for i, p in enumerate(params or [], start=1):
                if isinstance(p, int):
                    stmt.setLong(i, p)
                else:
                    stmt.setString(i, str(p))
            rs = stmt.executeQuery()
            n = rs.getMetaData().getColumnCount()
            out = []
            while rs.next():
                out.append(tuple(rs.getObject(i) for i in range(1, n + 1)))
            return out
        finally:
            stmt.close()

    def find(self, table: str) -> Table | None:
        """The table ``name`` or ``schema.name``, matched without regard to case unless two differ in nothing else.

        Without a schema it is looked for where the connection creates tables.
        """
        schema, _, name = table.rpartition(".")
        schema = schema or self.conn.getSchema()
        known = self.conn.getMetaData()
        listed, schemas = known.getSchemas(), []
        while listed.next():
            schemas.append(listed.getString("TABLE_SCHEM"))
        found = []
        for each in [s for s in schemas if s.lower() == (schema or "").lower()] or [None]:
            # The call takes a pattern, in which a name's underscores would match any character.
            escape = known.getSearchStringEscape()
            pattern = each and "".join(escape + c if c in ("_", "%", escape) else c for c in each)
            rs = known.getTables(self.conn.getCatalog() or None, pattern, None, None)
            while rs.next():
                if rs.getString("TABLE_TYPE") in ("TABLE", "PARTITIONED TABLE"):
                    found.append(Table(rs.getString("TABLE_SCHEM"), rs.getString("TABLE_NAME")))
        same = [t for t in found if t.name.lower() == name.lower() and (t.schema or "").lower() == (schema or "").lower()]
        return max(same, key=lambda t: (t.name == name, t.schema == schema), default=None)

    def columns(self, table: Table) -> list[TargetColumn]:
        """The table's columns, in order."""
        rs = self.conn.getMetaData().getColumns(self.conn.getCatalog() or None, table.schema, table.name, None)
        cols = []
        while rs.next():
            if rs.getString("TABLE_NAME") == table.name and rs.getString("TABLE_SCHEM") == table.schema:  # not just alike
                cols.append((rs.getInt("ORDINAL_POSITION"), rs.getString("COLUMN_NAME"), rs.getString("TYPE_NAME"),
                             rs.getInt("COLUMN_SIZE")))
        return [TargetColumn(name, kind, size) for _, name, kind, size in sorted(cols)]

    def unique_keys(self, table: Table) -> list[set[str]]:
        rs = self.conn.getMetaData().getIndexInfo(self.conn.getCatalog() or None, table.schema, table.name, True, False)
        keys: dict[str, set[str]] = {}
        while rs.next():
            name = rs.getString("INDEX_NAME")
            col = rs.getString("COLUMN_NAME")
            if name and col:
                keys.setdefault(name, set()).add(col.lower())
        return list(keys.values())

    def find_or_create(self, table: str, columns: str) -> Table:
        """The table, created with ``columns`` in the connection's own schema when missing."""
        if self.find(table) is None:
            self.execute(f"CREATE TABLE {quote(table.upper())} ({columns})")
        return self.find(table)


def jdbc_level(known: Any, asked: str, levels: dict[str, int]) -> str | None:
    """The isolation level that a connection with the metadata ``known`` can have, given JDBC's numbers of all levels."""
    names = {number: name for name, number in levels.items() if number}
    return agreed_level(asked, known.supportsTransactions, lambda: names.get(known.getDefaultTransactionIsolation()),
                        lambda level: known.supportsTransactionIsolationLevel(levels[level]))


class Session:
    """A unit's open transaction as guards know it from DB-API: ``execute`` and ``cursor``, values marked with ``?``."""

    def __init__(self, connection: Connection):
        self.connection = connection
        self.rowcount = -1
        self.rows: list[tuple] = []

    def cursor(self) -> Session:
        return Session(self.connection)

    def execute(self, sql: str, params: Any = ()) -> Session:
        if sql.lstrip()[:6].upper() in ("SELECT", "VALUES") or sql.lstrip()[:4].upper() == "WITH":
            self.rows = self.connection.query(sql, list(params))
            self.rowcount = len(self.rows)
        else:
            self.rows, self.rowcount = [], self.connection.execute(sql, list(params))
        return self

    def fetchone(self) -> tuple | None:
        return self.rows.pop(0) if self.rows else None

    def fetchall(self) -> list[tuple]:
        rows, self.rows = self.rows, []
        return rows

    def close(self) -> None:
        self.rows = []


def quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def sql_states(err: BaseException) -> list[str]:
    """The SQL states that the driver reports for an error and its causes."""
    cause, states = getattr(err, "java_exception", None), []
    while cause is not None:
        if hasattr(cause, "getSQLState") and cause.getSQLState():
            states.append(cause.getSQLState())
        cause = cause.getCause()
    return states


def is_unique_violation(err: BaseException) -> bool:
    return UNIQUE_VIOLATION in sql_states(err)


def ensure_ledger(conn: Connection, ledger: str) -> Table:
    """The ledger; created with its unique key when missing, refused when it lacks one."""
    found = conn.find_or_create(ledger, "TARGET VARCHAR(1024) NOT NULL, JOB_ID VARCHAR(1024) NOT NULL, UNIT_ID INTEGER NOT NULL, "
                                        "ROW_COUNT BIGINT, COMMITTED_AT TIMESTAMP, UNIQUE (TARGET, JOB_ID, UNIT_ID)")
    if {"target", "job_id", "unit_id"} not in conn.unique_keys(found):
        raise ValueError(f"ledger table {ledger} has no unique key on (target, job_id, unit_id); "
                         "markers would not stop duplicates")
    return found


def ensure_jobs(conn: Connection, table: str) -> Table:
    """The table with each job's pinned layout, created when missing."""
    return conn.find_or_create(table, "TARGET VARCHAR(1024) NOT NULL, JOB_ID VARCHAR(1024) NOT NULL, UNITS INTEGER NOT NULL, "
                                      "LAYOUT VARCHAR(64) NOT NULL, UNIQUE (TARGET, JOB_ID)")


def ensure_digests(conn: Connection, table: str) -> Table:
    """The table with a digest of each committed unit, created when missing."""
    return conn.find_or_create(table, "TARGET VARCHAR(1024) NOT NULL, JOB_ID VARCHAR(1024) NOT NULL, UNIT_ID INTEGER NOT NULL, "
                                      "DIGEST BIGINT NOT NULL, UNIQUE (TARGET, JOB_ID, UNIT_ID)")


def move_expr(column: str, target: TargetColumn) -> str:
    """Staged column as the target column needs it: text staged without a limit is cast to the target's."""
    return f"CAST({quote(column)} AS VARCHAR({target.size}))" if target.bounded_text else quote(column)


def check_lengths(df: DataFrame, columns: list[tuple[str, TargetColumn]]) -> None:
    """Refuse text longer than its target column: some databases cut it without a word when it is cast."""
    text = [(source, target) for source, target in columns
            if target.bounded_text and isinstance(df.schema[source].dataType, T.StringType)]
    if not text:
        return
    longest = df.agg(*[F.max(utf16_length(F.col(f"`{source}`"))) for source, _ in text]).first()
    too_long = [f"{source} ({length} characters, column {target.name} takes {target.size})"
                for (source, target), length in zip(text, longest) if length is not None and length > target.size]
    if too_long:
        raise ValueError("text too long for the target: " + ", ".join(too_long))


def has_arrays(spark: SparkSession, url: str) -> bool:
    """Whether Spark's dialect of the database has array columns, which its JDBC writer then fills natively."""
    jvm = spark._jvm
    kind = jvm.org.apache.spark.sql.types.DataType.fromDDL("array<int>")
    return bool(jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).getJDBCType(kind).isDefined())


def takes_rows_directly(url: str, columns: list[tuple[str, TargetColumn]]) -> bool:
    """Whether Spark's JDBC writer can fill these columns: Derby refuses its nulls in columns of bounded text."""
    return not url.lower().startswith("jdbc:derby:") or not any(target.bounded_text for _, target in columns)


def write_rows(df: DataFrame, url: str, table: Table, columns: list[tuple[str, TargetColumn]], properties: dict[str, str], batchsize: int,
               isolation: str) -> None:
    """Append the rows with Spark's JDBC writer, one connection and transaction for each partition."""
    named = df.select(*[F.col(f"`{source}`").alias(target.name) for source, target in columns])
    named.write.jdbc(url, str(table), mode="append", properties={**properties, "batchsize": str(batchsize), "isolationLevel": isolation})


def stage(df: DataFrame, url: str, staging: str, properties: dict[str, str], batchsize: int, mode: str) -> None:
    props = dict(properties)
    props["batchsize"] = str(batchsize)
    df.write.jdbc(url, staging, mode=mode, properties=props)


@dataclass(frozen=True)
class Marker:
    """Where a ledger-guarded load marks its units, and keeps a digest of each."""

    ledger: Table
    digests: Table


def pin_layout(conn: Connection, jobs: Table, target: str, job_id: str, units: int, layout: str) -> tuple[int, str]:
    """Record the job's unit count and layout on its first run; returns what is recorded."""
    try:
        conn.execute(f"INSERT INTO {jobs} (TARGET, JOB_ID, UNITS, LAYOUT) VALUES (?, ?, ?, ?)", [target, job_id, units, layout])
    except Exception as err:
        if not is_unique_violation(err):
            raise
    count, pinned = conn.query(f"SELECT UNITS, LAYOUT FROM {jobs} WHERE TARGET = ? AND JOB_ID = ?", [target, job_id])[0]
    return int(count), str(pinned)


def committed_units(conn: Connection, marker: Marker, target: str, job_id: str) -> dict[int, tuple[int | None, int | None]]:
    """Units of a job that have a marker, with the count and digest of their rows."""
    number = lambda value: None if value is None else int(value)
    return {int(unit): (number(count), number(digest)) for unit, count, digest in conn.query(
        f"SELECT M.UNIT_ID, M.ROW_COUNT, D.DIGEST FROM {marker.ledger} M LEFT JOIN {marker.digests} D ON M.TARGET = D.TARGET "
        "AND M.JOB_ID = D.JOB_ID AND M.UNIT_ID = D.UNIT_ID WHERE M.TARGET = ? AND M.JOB_ID = ?", [target, job_id])}


@dataclass(frozen=True)
class StagedLoad:
    """One run's way from the staging table to the target.

    ``columns`` pairs each source column with the target column it fills, ``contents`` has each unit's row count and
    digest. A ledger-guarded load has a ``marker``, one with a user's policy a ``guard``; ``hook`` runs after each commit.
    """

    spark: SparkSession
    url: str
    properties: dict[str, str]
    isolation: str
    batchsize: int
    table: Table
    columns: list[tuple[str, TargetColumn]]
    unit_column: str
    target_name: str
    job_id: str
    contents: dict[int, tuple[int, int]]
    marker: Marker | None
    guard: Any
    hook: Any
    on_duplicate: str

    def run(self, rows: DataFrame, todo: list[int], connections: int) -> dict[int, str]:
        """Stage the rows of ``todo`` units and move them; returns each unit's outcome, ``committed`` or ``duplicate``.

        When a unit fails, those that are moving or waiting still get their turn, so that a rerun finds less to do.
        """
        staging = f"LOADONCE_STAGE_{uuid.uuid4().hex[:16].upper()}"
        outcome: dict[int, str] = {}
        with closing(Connection(self.spark, self.url, self.properties)) as conn:
            try:
                stage(rows.where(F.col(self.unit_column).isin(todo)), self.url, staging, self.properties, self.batchsize, "errorifexists")
                # Databases fold unquoted names to upper or lower case.
                staged = {c.name.lower(): c.name for c in conn.columns(conn.find(staging))}
                unit_column = quote(staged[self.unit_column.lower()])
                conn.execute(f"CREATE INDEX {staging}_UNIT ON {staging} ({unit_column})")
                select = ", ".join(move_expr(staged[source.lower()], target) for source, target in self.columns)
                move = (f"INSERT INTO {self.table} ({', '.join(quote(target.name) for _, target in self.columns)}) "
                        f"SELECT {select} FROM {staging} WHERE {unit_column} = ?")
                for _ in range(MAX_ROUNDS):
                    with ThreadPoolExecutor(max(1, min(connections, len(todo)))) as pool:
                        moves = {unit: pool.submit(self.move_unit, move, unit) for unit in todo}
                    failed = [m.exception() for m in moves.values() if m.exception()]
                    if failed:
                        raise failed[0]
                    outcome |= {unit: m.result() for unit, m in moves.items()}
                    todo = [unit for unit in todo if outcome[unit] in ("miscounted", "undone")]
                    if not todo:
                        return outcome
                    connections = 1  # what had to give way to another unit will not meet one again
                    if again := [unit for unit in todo if outcome[unit] == "miscounted"]:
                        log.warning("units %s were not staged as they are; staging them again", again)
                        conn.execute(f"DELETE FROM {staging} WHERE {unit_column} IN ({', '.join(map(str, again))})")
                        stage(rows.where(F.col(self.unit_column).isin(again)), self.url, staging, self.properties, self.batchsize, "append")
                raise RuntimeError(f"units {todo} could not be moved in {MAX_ROUNDS} rounds: " + ", ".join(outcome[u] for u in todo))
            finally:
                if conn.find(staging) is not None:
                    conn.execute(f"DROP TABLE {staging}")

    def move_unit(self, move: str, unit: int) -> str:
        """Move one unit over a connection of its own.

        Returns ``committed``, ``duplicate``, ``miscounted`` when it was not staged as it is, or ``undone`` when the database
        gave another transaction the right of way. The last two leave nothing behind.
        """
        with closing(Connection(self.spark, self.url, self.properties, self.isolation)) as conn:
            guarded = self.marker is not None or self.guard is not None
            if conn.level is None and guarded:
                raise RuntimeError("a guard needs a transaction, and this database has none")
            conn.conn.setAutoCommit(conn.level is None)
            try:
                outcome = self._move(conn, move, unit)
            except BaseException as err:
                if conn.level is not None:
                    conn.conn.rollback()
                if not any(state.startswith(UNDONE) for state in sql_states(err)):
                    raise
                log.warning("unit %s gave way to another transaction; it will be moved again", unit)
                return "undone"
        if outcome == "committed" and self.hook is not None:
            self.hook.after_commit(self.job_id, unit, self.contents.get(unit, (0, 0))[0])
        return outcome

    def _move(self, conn: Connection, move: str, unit: int) -> str:
        want, digest = self.contents.get(unit, (0, 0))
        key = [self.target_name, self.job_id, unit]
        if self.marker:
            try:
                conn.execute(f"INSERT INTO {self.marker.ledger} (TARGET, JOB_ID, UNIT_ID, ROW_COUNT, COMMITTED_AT) "
                             "VALUES (?, ?, ?, ?, CURRENT_TIMESTAMP)", [*key, want])
            except Exception as err:
                if not is_unique_violation(err):
                    raise
                return self._duplicate(conn, unit)
        moved = conn.execute(move, [unit])
        if moved != want:
            if conn.level is None:
                raise RuntimeError(f"unit {unit} moved {moved} rows instead of {want}, and there is no transaction to undo it")
            conn.conn.rollback()
            return "miscounted"
        if self.marker:
            conn.execute(f"INSERT INTO {self.marker.digests} (TARGET, JOB_ID, UNIT_ID, DIGEST) VALUES (?, ?, ?, ?)", [*key, digest])
        if self.guard is not None:
            try:
                self.guard.before_commit(self.job_id, unit, Session(conn))
            except DuplicateUnit:
                return self._duplicate(conn, unit)
        if conn.level is not None:
            conn.conn.commit()
        return "committed"

    def _duplicate(self, conn: Connection, unit: int) -> str:
        conn.conn.rollback()
        if self.on_duplicate == "error":
            raise DuplicateUnit(f"unit {unit} of job {self.job_id} is already loaded into {self.target_name}")
        return "duplicate"
