"""Databases that executors reach themselves, each through its Python DB-API driver.

A :class:`Database` tells the loader how to connect, how the driver marks values in SQL, which isolation levels there are
and what the catalogue holds. It travels to the executors, where every unit opens a connection of its own. For a database
that :func:`database` does not know by its address, write a subclass and pass an instance in place of the address.
"""

from __future__ import annotations

import datetime as dt
import importlib
import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cache
from typing import Any

log = logging.getLogger(__name__)

# Transaction isolation levels a request may name, as JDBC spells them.
LEVELS = ("NONE", "READ_UNCOMMITTED", "READ_COMMITTED", "REPEATABLE_READ", "SERIALIZABLE")
# SQL state of a violated unique key.
UNIQUE_VIOLATION = "23505"


@dataclass(frozen=True)
class Table:
    """A table as the database spells it."""

    schema: str | None
    name: str

    @property
    def full_name(self) -> str:
        return ".".join(part for part in (self.schema, self.name) if part)


@cache
def _value_names(count: int) -> list[str]:
    """Names of a statement's values, made once rather than for every row."""
    return [f"p{i}" for i in range(1, count + 1)]


def agreed_level(asked: str, transactions: Callable[[], bool], default: Callable[[], str | None],
                 supports: Callable[[str], bool]) -> str | None:
    """The isolation level a connection will use when ``asked`` for one; None for no transaction.

    A level that the database lacks gives way to its default, and one without transactions goes without, each with a
    warning. When the database cannot be asked, what it has answered so far decides.
    """
    if asked == "NONE":
        return None
    level = None
    try:
        if not transactions():
            log.warning("the database has no transactions; isolation level %s is ignored", asked)
            return None
        level = default()
        if supports(asked):
            return asked
        log.warning("the database has no isolation level %s; its default %s is used", asked, level)
    except Exception:
        log.warning("the database does not tell its isolation levels; using %s", level or "no transaction", exc_info=True)
    return level


class Database:
    """A SQL database with an ``information_schema``, reached over DB-API.

    Subclasses say how to :meth:`connect`; drivers and databases that differ from the standard override what differs.
    ``properties`` go to the driver when it connects, but for ``driver``, which names its Python module.
    """

    #: How the driver marks a value, by its DB-API name: qmark, numeric, format, named or pyformat.
    paramstyle = "qmark"
    #: Whether the driver takes dates, times, decimals and booleans as such; if not, they are stored as numbers and text.
    native_values = True
    #: Whether tables can have array columns, which the driver fills from lists; if not, arrays are stored as text.
    arrays = False
    #: Whether a float NaN has to be stored as text to survive.
    nan_as_text = False
    #: Whether units wait for each other's transactions; large ones then gather their rows in :meth:`temporary_rows` first.
    one_writer = False

    def __init__(self, url: str, properties: dict[str, str] | None = None):
        self.url = url
        self.properties = dict(properties or {})
        self.driver = self.properties.pop("driver", None)

    def driver_module(self, *usual: str) -> Any:
        """The driver named by the caller, or the first of the usual ones that is installed."""
        for name in (names := [self.driver] if self.driver else usual):
            try:
                return importlib.import_module(name)
            except ModuleNotFoundError:
                continue
        raise ModuleNotFoundError(f"none of these database drivers is installed: {', '.join(names)}")

    def connect(self) -> Any:
        raise NotImplementedError

    # -- transactions

    def has_transactions(self, conn: Any) -> bool:
        return True

    def default_level(self, conn: Any) -> str | None:
        return "READ_COMMITTED"

    def has_level(self, conn: Any, level: str) -> bool:
        return True

    def begin(self, conn: Any, asked: str) -> str | None:
        """Open a transaction; returns the level in force, or None where every statement commits itself."""
        level = agreed_level(asked, lambda: self.has_transactions(conn), lambda: self.default_level(conn),
                             lambda level: self.has_level(conn, level))
        self.start(conn, level)
        return level

    def start(self, conn: Any, level: str | None) -> None:
        if level is None:
            conn.rollback()  # ends what asking for levels may have begun
            conn.autocommit = True
        else:
            conn.rollback()
            self.execute(conn, f"SET TRANSACTION ISOLATION LEVEL {level.replace('_', ' ')}")

    def commit(self, conn: Any) -> None:
        conn.commit()

    def rollback(self, conn: Any) -> None:
        conn.rollback()

    def is_unique_violation(self, err: BaseException) -> bool:
        return UNIQUE_VIOLATION in (getattr(err, "sqlstate", None), getattr(err, "pgcode", None))

    # -- statements

    def quote(self, name: str) -> str:
        quoted = '"' + name.replace('"', '""') + '"'
        return quoted.replace("%", "%%") if self.paramstyle in ("format", "pyformat") else quoted

    def named(self, table: Table | str) -> str:
        parts = (table.schema, table.name) if isinstance(table, Table) else (table,)
        return ".".join(self.quote(part) for part in parts if part)

    def statement(self, text: str, *names: Table | str) -> str:
        """``text`` with every ``?`` as the driver marks a value and every ``{}`` as a quoted name."""
        mark = {"qmark": "?", "numeric": ":%d", "format": "%%s", "named": ":p%d", "pyformat": "%%(p%d)s"}[self.paramstyle]
        first, *rest = text.split("?")
        marked = first + "".join((mark % i if "%d" in mark else mark.replace("%%", "%")) + part for i, part in enumerate(rest, 1))
        return marked.format(*map(self.named, names))

    def bound(self, values: Sequence[Any]) -> Any:
        """Values in the form that goes with the driver's marks."""
        return dict(zip(_value_names(len(values)), values)) if self.paramstyle in ("named", "pyformat") else values

    def execute(self, conn: Any, text: str, values: Sequence[Any] = (), names: Iterable[Table | str] = ()) -> Any:
        """Run one statement, see :meth:`statement`; returns its cursor."""
        cursor = conn.cursor()
        cursor.execute(self.statement(text, *names), *([self.bound(values)] if values else []))
        return cursor

    def insert_rows(self, conn: Any, table: Table, columns: list[str], rows: list[tuple]) -> None:
        """One round trip of rows."""
        text = f"INSERT INTO {{}} ({', '.join(['{}'] * len(columns))}) VALUES ({', '.join('?' * len(columns))})"
        conn.cursor().executemany(self.statement(text, table, *columns), [self.bound(row) for row in rows])

    def temporary_rows(self, conn: Any, table: Table, columns: list[str]) -> Table:
        """A new table that only this connection sees, for rows on their way to ``table``, in an open transaction."""
        raise NotImplementedError

    def move_rows(self, conn: Any, held: Table, table: Table, columns: list[str]) -> None:
        """Copy gathered rows to their target within the database."""
        names = ", ".join(["{}"] * len(columns))
        self.execute(conn, f"INSERT INTO {{}} ({names}) SELECT {names} FROM {{}}", names=[table, *columns, *columns, held])

    def now(self) -> Any:
        """The time as a marker stores it."""
        now = dt.datetime.now(dt.timezone.utc)
        return now if self.native_values else int(now.timestamp() * 1_000_000)

    # -- catalogue

    def find(self, conn: Any, name: str) -> Table | None:
        """The table ``name`` or ``schema.name``, without regard to case unless two differ in nothing else."""
        schema, _, table = name.rpartition(".")
        where = "lower(table_schema) = lower(?)" if schema else "table_schema = CURRENT_SCHEMA"
        found = self.execute(conn, f"SELECT table_schema, table_name FROM information_schema.tables WHERE {where} "
                                   "AND lower(table_name) = lower(?)", [schema, table] if schema else [table]).fetchall()
        return max((Table(*row) for row in found), key=lambda t: (t.name == table, t.schema == schema), default=None)

    def columns(self, conn: Any, table: Table) -> list[tuple[str, str]]:
        """Name and declared type of each column, in order."""
        return [tuple(row) for row in self.execute(
            conn, "SELECT column_name, data_type FROM information_schema.columns WHERE table_schema = ? AND table_name = ? "
                  "ORDER BY ordinal_position", [table.schema, table.name]).fetchall()]

    def unique_keys(self, conn: Any, table: Table) -> list[set[str]]:
        keys: dict[str, set[str]] = {}
        for key, column in self.execute(
                conn, "SELECT c.constraint_name, k.column_name FROM information_schema.table_constraints c "
                      "JOIN information_schema.key_column_usage k ON k.constraint_schema = c.constraint_schema "
                      "AND k.constraint_name = c.constraint_name AND k.table_name = c.table_name "
                      "WHERE c.constraint_type IN ('UNIQUE', 'PRIMARY KEY') AND c.table_schema = ? AND c.table_name = ?",
                [table.schema, table.name]).fetchall():
            keys.setdefault(key, set()).add(column.lower())
        return list(keys.values())

    def slices(self, conn: Any, table: Table, rows: int) -> list[str]:
        """Conditions that cut the table into parts of about ``rows`` rows, for reading it in parallel."""
        return ["1 = 1"]


class PostgreSQL(Database):
    """PostgreSQL by way of psycopg (version 3 or 2), with native types and arrays."""

    paramstyle = "format"
    arrays = True

    def connect(self) -> Any:
        return self.driver_module("psycopg", "psycopg2").connect(self.url, **self.properties)

    def default_level(self, conn: Any) -> str | None:
        level = self.execute(conn, "SHOW default_transaction_isolation").fetchone()[0]
        return level.upper().replace(" ", "_")

    def slices(self, conn: Any, table: Table, rows: int) -> list[str]:
        """Ranges of pages, which a scan reads without an index."""
        pages, held = self.execute(conn, "SELECT pg_relation_size(c.oid) / 8192, c.reltuples FROM pg_class c "
                                         "JOIN pg_namespace n ON n.oid = c.relnamespace WHERE n.nspname = ? AND c.relname = ?",
                                   [table.schema, table.name]).fetchone()
        # Tables never analysed have no row count; a page then counts for a hundred rows.
        step = max(1, int(rows * pages / held) if held > 0 else rows // 100)
        cuts = list(range(0, int(pages), step)) or [0]
        return [f"ctid >= '({low},0)'" + (f" AND ctid < '({high},0)'" if high is not None else "")
                for low, high in zip(cuts, [*cuts[1:], None])]


def database(target: str | Database, properties: dict[str, str] | None = None) -> Database:
    """The database at an address; an instance is passed on as it is."""
    if isinstance(target, Database):
        return target
    scheme = target.partition(":")[0].lower()
    if scheme == "sqlite":
        from loadonce.sources.sqlite import SQLite

        return SQLite(target, properties)
    if scheme in ("postgresql", "postgres"):
        return PostgreSQL(target, properties)
    raise ValueError(f"no driver is known for {scheme}: addresses; use sqlite:///, postgresql:// or jdbc:, or pass a Database")
