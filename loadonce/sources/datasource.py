"""The ``loadonce`` Python data source: unit-per-transaction writes and range reads of SQL tables.

Spark calls :meth:`UnitWriter.write` once per partition on an executor.  The
partition is one *unit*: its rows, and its ledger marker when the ledger guard
is on, are committed in one transaction.  With the ledger guard the marker is
claimed first, so a unit that is already loaded is recognised before any of its
rows is sent, and a replay costs one failed insert per unit.  Where a database admits
one writer at a time, a large unit gathers its rows in a temporary table before
its transaction, so that units wait for each other as briefly as possible.

Users normally go through :func:`loadonce.append` and :func:`loadonce.read_table`,
which check the schema and options on the driver before the job starts.
"""

from __future__ import annotations

import json
import logging
from contextlib import closing
from dataclasses import dataclass
from typing import Any, Iterator

from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from loadonce.operators.guards import DuplicateUnit, InputChanged, load_object
from loadonce.sources.databases import Database, Table

log = logging.getLogger(__name__)

FORMAT = "loadonce"
# Arrow data a unit reads ahead before its transaction. As Python values it takes up to ten times as much memory.
DEFAULT_PREFETCH_BYTES = 16 * 1024 * 1024
# Rows that one task reads back. Starting a task takes as long as reading some 100,000 rows; memory does not depend on it.
ROWS_PER_PARTITION = 500_000


@dataclass
class UnitReceipt(WriterCommitMessage):
    """What one task did with its unit."""

    unit_id: int
    rows: int
    status: str  # committed | duplicate | skipped
    isolation: str | None
    round_trips: int


def digests_table(ledger: str) -> str:
    """Table with a digest of each committed unit's rows, beside the ledger."""
    return ledger + "_digests"


def _python_values(column) -> list:
    """Python values of an Arrow column, by way of NumPy where that gives the same ones: it is some twenty times faster."""
    import pyarrow as pa

    kind = column.type
    if pa.types.is_string(kind) or pa.types.is_binary(kind):
        return column.to_numpy(zero_copy_only=False).tolist()
    if not (pa.types.is_integer(kind) or pa.types.is_floating(kind)):
        return column.to_pylist()
    if not column.null_count:
        return column.to_numpy(zero_copy_only=False).tolist()
    values = column.fill_null(0).to_numpy(zero_copy_only=False).tolist()
    for at in column.is_null().to_numpy(zero_copy_only=False).nonzero()[0]:
        values[at] = None
    return values


def _storable(column, nan_as_text: bool) -> list:
    """Python values of an Arrow column; a float NaN becomes the text ``NaN`` where the database would lose it."""
    import pyarrow as pa
    import pyarrow.compute as pc

    values = _python_values(column)
    if nan_as_text and pa.types.is_floating(column.type) and pc.any(pc.is_nan(column)).as_py():
        return ["NaN" if v is not None and v != v else v for v in values]
    return values


def _number(v):
    return float(v) if isinstance(v, str) else v


class UnitWriter(DataSourceArrowWriter):
    def __init__(self, options: dict[str, str], schema: StructType):
        self.database: Database = load_object(options["database"])
        self.table = Table(*json.loads(options["dbtable"]))
        self.columns = json.loads(options["columns"])
        self.guard = options.get("guard", "none")
        self.guard_object = options.get("guard_object") or None
        self.hook_object = options.get("hook_object") or None
        self.job_id = options.get("job_id", "")
        self.target_name = options.get("target_name", self.table.full_name)
        self.ledger, self.digests = (Table(*t) for t in json.loads(options.get("ledger") or "[[null, null], [null, null]]"))
        self.units = int(options.get("units") or 0)
        self.unit_column = options.get("unit_column") or None
        self.batchsize = int(options.get("batchsize") or 1000)
        self.isolation = options.get("isolation", "READ_UNCOMMITTED")
        self.on_duplicate = options.get("on_duplicate", "skip")
        # Units found committed before the job started; their rows were filtered out of its input.
        self.skipped_units = set(json.loads(options.get("skipped_units") or "[]"))
        self.prefetch_bytes = int(options.get("prefetch_bytes") or DEFAULT_PREFETCH_BYTES)
        # Count and digest of the rows that each unit must receive before it may commit (absent when units are
        # physical partitions).
        expected = json.loads(options.get("expected") or "null")
        self.expected = None if expected is None else {int(unit): rows for unit, rows in expected.items()}
        self.names = [f.name for f in schema.fields]

    # -- executor side ---------------------------------------------------------

    def write(self, iterator: Iterator[Any]) -> UnitReceipt:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        unit = ctx.partitionId() if ctx is not None else 0
        data_idx = [i for i, n in enumerate(self.names) if n != self.unit_column]
        unit_idx = self.names.index(self.unit_column) if self.unit_column else None
        guard = load_object(self.guard_object) if self.guard_object else None
        hook = load_object(self.hook_object) if self.hook_object else None

        if unit in self.skipped_units:
            return UnitReceipt(unit, 0, "skipped", None, 0)
        # Read and convert a bounded first part of the unit before taking the database's write lock, so
        # units waiting for the lock still do their share of the transfer work.
        head, ended = self._prefetch(iterator, data_idx, unit_idx, unit)
        db = self.database
        conn = db.connect()
        level = None
        held = None
        try:
            if db.one_writer and not ended and self.isolation != "NONE":
                if self.guard == "ledger":  # a unit that is loaded already has nothing to gather
                    level = db.begin(conn, self.isolation)
                    if not self._claim(conn, unit):
                        return self._duplicate(conn, unit, level, len(head) + self._count(iterator, unit_idx, unit))
                    db.rollback(conn)
                held = db.temporary_rows(conn, self.table, self.columns)
                rows, trips = self._send(conn, held, head, iterator, data_idx, unit_idx, unit)
                db.commit(conn)
            level = db.begin(conn, self.isolation)
            if level is None and self.guard != "none":
                raise RuntimeError("a guard needs a transaction, and this database has none")
            if self.guard == "ledger" and not self._claim(conn, unit):
                return self._duplicate(conn, unit, level, rows if held else len(head) + self._count(iterator, unit_idx, unit))
            if held:
                db.move_rows(conn, held, self.table, self.columns)
            else:
                rows, trips = self._send(conn, self.table, head, iterator, data_idx, unit_idx, unit)
            want, digest = (self.expected or {}).get(unit, (0, 0))
            if self.expected is not None and rows != want:
                raise RuntimeError(f"unit {unit} received {rows} rows but holds {want}; not committing a partial unit")
            if self.guard == "ledger":
                db.execute(conn, "UPDATE {} SET row_count = ? WHERE target = ? AND job_id = ? AND unit_id = ?",
                           [rows, *self._key(unit)], [self.ledger])
                if self.expected is not None:
                    db.execute(conn, "INSERT INTO {} (target, job_id, unit_id, digest) VALUES (?, ?, ?, ?)",
                               [*self._key(unit), digest], [self.digests])
            if guard is not None:
                try:
                    guard.before_commit(self.job_id, unit, conn)
                except DuplicateUnit:
                    return self._duplicate(conn, unit, level, rows)
            if level is not None:
                db.commit(conn)
        except BaseException:
            if level is not None:
                try:
                    db.rollback(conn)
                except Exception:  # keep the original error
                    log.exception("rollback failed for unit %s", unit)
            raise
        finally:
            conn.close()
        if hook is not None:
            hook.after_commit(self.job_id, unit, rows)
        return UnitReceipt(unit, rows, "committed", level, trips)

    def _key(self, unit: int) -> tuple[str, str, int]:
        return self.target_name, self.job_id, unit

    def _claim(self, conn, unit: int, rows: int | None = None) -> bool:
        """Insert the unit's marker; False when the unit is already loaded."""
        try:
            self.database.execute(conn, "INSERT INTO {} (target, job_id, unit_id, row_count, committed_at) VALUES (?, ?, ?, ?, ?)",
                                  [*self._key(unit), rows, self.database.now()], [self.ledger])
        except Exception as err:
            if self.database.is_unique_violation(err):
                return False
            raise
        return True

    def _duplicate(self, conn, unit: int, level, rows: int) -> UnitReceipt:
        self.database.rollback(conn)
        if self.guard == "ledger":
            got = self.database.execute(
                conn, "SELECT m.row_count, d.digest FROM {} m LEFT JOIN {} d ON d.target = m.target AND d.job_id = m.job_id "
                      "AND d.unit_id = m.unit_id WHERE m.target = ? AND m.job_id = ? AND m.unit_id = ?",
                self._key(unit), [self.ledger, self.digests]).fetchone()
            now = (rows, (self.expected or {}).get(unit, (0, None))[1])
            if got is not None and any(None not in pair and pair[0] != pair[1] for pair in zip(got, now)):
                raise InputChanged(f"unit {unit} of job {self.job_id} was loaded with {got[0]} rows but now holds {rows} "
                                   "or other values; one job id must mean one fixed input")
        if self.on_duplicate == "error":
            raise DuplicateUnit(f"unit {unit} of job {self.job_id} is already loaded into {self.target_name}")
        return UnitReceipt(unit, rows, "duplicate", level, 0)

    def _check_unit(self, batch, unit_idx, unit: int) -> None:
        if unit_idx is None:
            return
        import pyarrow.compute as pc

        col = batch.column(unit_idx)
        if batch.num_rows and (pc.min(col).as_py() != unit or pc.max(col).as_py() != unit):
            raise RuntimeError(f"partition {unit} received rows of another unit; units must be pinned "
                               "to partitions with repartitionById")

    def _count(self, iterator, unit_idx, unit: int) -> int:
        n = 0
        for batch in iterator:
            self._check_unit(batch, unit_idx, unit)
            n += batch.num_rows
        return n

    def _prefetch(self, iterator, data_idx, unit_idx, unit: int) -> tuple[list[tuple], bool]:
        """Rows of the unit's first Arrow batches, up to about ``prefetch_bytes`` of Arrow data, and whether these are all."""
        head: list[tuple] = []
        seen = 0
        if self.prefetch_bytes <= 0:
            return head, False
        for batch in iterator:
            self._check_unit(batch, unit_idx, unit)
            head.extend(zip(*[_storable(batch.column(i), self.database.nan_as_text) for i in data_idx]))
            seen += batch.nbytes
            if seen >= self.prefetch_bytes:
                return head, False
        return head, True

    def _send(self, conn, table: Table, head: list[tuple], iterator, data_idx, unit_idx, unit: int) -> tuple[int, int]:
        """Send ``head`` and then the rest of the unit to ``table`` in round trips of exactly ``batchsize`` rows (the
        last may be short)."""
        pending: list[tuple] = head
        rows = len(head)
        trips = 0
        size = self.batchsize

        def flush(pending: list[tuple]) -> list[tuple]:
            nonlocal trips
            start = 0
            while len(pending) - start >= size:
                self.database.insert_rows(conn, table, self.columns, pending[start:start + size])
                start += size
                trips += 1
            return pending[start:] if start else pending

        pending = flush(pending)
        for batch in iterator:
            self._check_unit(batch, unit_idx, unit)
            pending.extend(zip(*[_storable(batch.column(i), self.database.nan_as_text) for i in data_idx]))
            rows += batch.num_rows
            pending = flush(pending)
        if pending:
            self.database.insert_rows(conn, table, self.columns, pending)
            trips += 1
        return rows, trips

    # -- driver side -----------------------------------------------------------

    def commit(self, messages: list[UnitReceipt | None]) -> None:
        """Claim, with zero rows, units that ran no task (Spark may run one task for an empty input)."""
        if self.guard != "ledger" or self.units <= 0:
            return
        seen = {m.unit_id for m in messages if m is not None} | self.skipped_units
        missing = [u for u in range(self.units) if u not in seen]
        if not missing:
            return
        with closing(self.database.connect()) as conn:
            for unit in missing:
                self.database.begin(conn, self.isolation)
                if self._claim(conn, unit, rows=0):
                    self.database.commit(conn)
                else:
                    self._duplicate(conn, unit, None, 0)

    def abort(self, messages: list[UnitReceipt | None]) -> None:
        done = sorted(m.unit_id for m in messages if m is not None and m.status == "committed")
        log.warning("load into %s failed; units committed before the failure stay: %s", self.table.full_name, done)


@dataclass
class Slice(InputPartition):
    where: str


class SliceReader(DataSourceReader):
    """Reads a table in the slices its database offers, one Spark partition each, as Arrow batches."""

    def __init__(self, options: dict[str, str], schema: StructType):
        self.database: Database = load_object(options["database"])
        self.table = Table(*json.loads(options["dbtable"]))
        self.columns = json.loads(options["columns"])
        self.rows_per_partition = int(options.get("rows_per_partition") or ROWS_PER_PARTITION)
        self.schema = schema

    def partitions(self):
        with closing(self.database.connect()) as conn:
            return [Slice(where) for where in self.database.slices(conn, self.table, self.rows_per_partition)] or [Slice("1 = 0")]

    def read(self, partition: Slice):
        import pyarrow as pa

        from pyspark.sql.pandas.types import to_arrow_schema

        arrow_schema = to_arrow_schema(self.schema)
        with closing(self.database.connect()) as conn:
            cursor = self.database.execute(conn, f"SELECT {', '.join(['{}'] * len(self.columns))} FROM {{}} WHERE {partition.where}",
                                           names=[*self.columns, self.table])
            while chunk := cursor.fetchmany(10_000):
                arrays = []
                for field, values in zip(arrow_schema, zip(*chunk)):
                    texts = pa.types.is_floating(field.type) and str in set(map(type, values))
                    arrays.append(pa.array([_number(v) for v in values] if texts else list(values), type=field.type))
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)


class LoadOnceDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self):
        raise ValueError("read loadonce tables through loadonce.read_table, which supplies the schema")

    def writer(self, schema: StructType, overwrite: bool) -> UnitWriter:
        if overwrite:
            raise ValueError("save mode overwrite is not supported; loads only append")
        return UnitWriter(self.options, schema)

    def reader(self, schema: StructType) -> SliceReader:
        return SliceReader(self.options, schema)
