"""SQLite as a load target.

URLs look like ``sqlite:///absolute/path/to/file.db``. SQLite serves one machine: its write-ahead log does not work on
network file systems, so driver and executors have to run on the host that holds the file. It admits one writer at a
time; a unit's transaction takes the write lock at its start (``BEGIN IMMEDIATE``) and the others wait for it. Large units
therefore gather their rows in a temporary table, side by side, and hold the lock only while SQLite copies them.

The property ``schemas`` names schemas, parted by commas; each is a file of its own beside the database.
"""

from __future__ import annotations

import sqlite3
from itertools import chain

from loadonce.sources.databases import Database, Table

BUSY_TIMEOUT_SECONDS = 600.0
#: Rows that one statement stores. SQLite takes them two to three times faster than one by one.
ROWS_A_STATEMENT = 100


class SQLite(Database):
    """Tables in a SQLite file. Its transactions are serializable; read-uncommitted is a setting of readers."""

    native_values = False
    nan_as_text = True  # a NaN bound as a number would become NULL
    one_writer = True

    def path(self) -> str:
        rest = self.url[len("sqlite:"):]
        if rest.startswith("///"):
            return rest[2:]
        if rest.startswith("//"):
            raise ValueError(f"use sqlite:///absolute/path, got {self.url!r}")
        return rest

    def connect(self) -> sqlite3.Connection:
        conn = self.driver_module("sqlite3").connect(self.path(), timeout=BUSY_TIMEOUT_SECONDS, isolation_level=None, check_same_thread=False)
        conn.execute("PRAGMA journal_mode=WAL")
        conn.execute("PRAGMA synchronous=NORMAL")
        for schema in filter(None, self.properties.get("schemas", "").split(",")):
            conn.execute(f"ATTACH DATABASE ? AS {self.quote(schema)}", [f"{self.path()}.{schema}"])
            conn.execute(f"PRAGMA {self.quote(schema)}.journal_mode=WAL")
        return conn

    def default_level(self, conn: sqlite3.Connection) -> str:
        return "SERIALIZABLE"

    def has_level(self, conn: sqlite3.Connection, level: str) -> bool:
        return level in ("READ_UNCOMMITTED", "SERIALIZABLE")

    def start(self, conn: sqlite3.Connection, level: str | None) -> None:
        if level is not None:
            conn.execute(f"PRAGMA read_uncommitted={1 if level == 'READ_UNCOMMITTED' else 0}")
            conn.execute("BEGIN IMMEDIATE")

    def commit(self, conn: sqlite3.Connection) -> None:
        if conn.in_transaction:
            conn.execute("COMMIT")

    def rollback(self, conn: sqlite3.Connection) -> None:
        if conn.in_transaction:
            conn.execute("ROLLBACK")

    def is_unique_violation(self, err: BaseException) -> bool:
        return isinstance(err, sqlite3.IntegrityError) and "UNIQUE" in str(err).upper()

    def insert_rows(self, conn: sqlite3.Connection, table: Table, columns: list[str], rows: list[tuple]) -> None:
        together = min(ROWS_A_STATEMENT, conn.getlimit(sqlite3.SQLITE_LIMIT_VARIABLE_NUMBER) // len(columns))
        whole = len(rows) - len(rows) % together
        # Named values are looked up one by one, which takes longer the more of them a statement has.
        if self.paramstyle == "qmark" and whole:
            marks = ", ".join([f"({', '.join('?' * len(columns))})"] * together)
            text = self.statement(f"INSERT INTO {{}} ({', '.join(['{}'] * len(columns))}) VALUES {marks}", table, *columns)
            conn.executemany(text, (tuple(chain.from_iterable(rows[at:at + together])) for at in range(0, whole, together)))
            rows = rows[whole:]
        if rows:
            super().insert_rows(conn, table, columns, rows)

    def temporary_rows(self, conn: sqlite3.Connection, table: Table, columns: list[str]) -> Table:
        """SQLite keeps it in a file of its own, which goes with the connection. Its columns have the target's order and affinities."""
        held, sent = Table("temp", "gathered_rows"), {column.lower() for column in columns}
        ordered = [name for name, _ in self.columns(conn, table) if name.lower() in sent]
        self.execute(conn, f"CREATE TABLE {{}} AS SELECT {', '.join(['{}'] * len(ordered))} FROM {{}} WHERE 0", names=[held, *ordered, table])
        conn.execute("BEGIN")  # locks nothing but the temporary table
        return held

    def move_rows(self, conn: sqlite3.Connection, held: Table, table: Table, columns: list[str]) -> None:
        """Whole rows are asked for as such: SQLite then copies their records as they lie, unless the target has rules to check."""
        if len(columns) == len(self.columns(conn, table)):
            self.execute(conn, "INSERT INTO {} SELECT * FROM {}", names=[table, held])
        else:
            super().move_rows(conn, held, table, columns)

    def find(self, conn: sqlite3.Connection, name: str) -> Table | None:
        """As in other databases; attached files are schemas."""
        schema, _, table = name.rpartition(".")
        for within, wanted in ((None, name), (schema, table)):
            if within == "" or within and within.lower() not in {row[1].lower() for row in conn.execute("PRAGMA database_list")}:
                continue
            master = f"{self.quote(within)}.sqlite_master" if within else "sqlite_master"
            found = conn.execute(f"SELECT name FROM {master} WHERE type IN ('table', 'view') AND lower(name) = lower(:n)",
                                 {"n": wanted}).fetchone()
            if found:
                return Table(within, found[0])
        return None

    def _pragma(self, conn: sqlite3.Connection, what: str, table: Table, name: str | None = None) -> list[tuple]:
        schema = f"{self.quote(table.schema)}." if table.schema else ""
        return conn.execute(f"PRAGMA {schema}{what}({self.quote(name or table.name)})").fetchall()

    def columns(self, conn: sqlite3.Connection, table: Table) -> list[tuple[str, str]]:
        return [(row[1], row[2] or "") for row in self._pragma(conn, "table_info", table)]

    def unique_keys(self, conn: sqlite3.Connection, table: Table) -> list[set[str]]:
        keys = [{column[2] for column in self._pragma(conn, "index_info", table, index[1])}
                for index in self._pragma(conn, "index_list", table) if index[2]]
        primary = {row[1] for row in self._pragma(conn, "table_info", table) if row[5]}
        return keys + [primary] if primary else keys

    def slices(self, conn: sqlite3.Connection, table: Table, rows: int) -> list[str]:
        low, high = self.execute(conn, "SELECT (SELECT min(rowid) FROM {}), (SELECT max(rowid) FROM {})", names=[table, table]).fetchone()
        if low is None:
            return []
        n = high - low + 1
        # Counting reads the whole table. It is only worth it where row ids may be so far apart that most slices would be empty.
        if n // rows > conn.execute(f"PRAGMA {self.quote(table.schema or 'main')}.page_count").fetchone()[0]:
            n = self.execute(conn, "SELECT count(*) FROM {}", names=[table]).fetchone()[0]
        step = -(-(high - low + 1) // -(-n // rows))
        return [f"rowid BETWEEN {at} AND {min(high, at + step - 1)}" for at in range(low, high + 1, step)]
