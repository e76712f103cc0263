"""Appending DataFrames to SQL tables, each unit of rows stored exactly once.

A *unit* is the set of rows committed in one transaction; a *job* is
``(target, job_id)``.  With the ledger guard every unit's marker is written in
the unit's own transaction into a table keyed uniquely on
``(target, job_id, unit_id)``, so a retried task, a rerun job or a concurrent
duplicate run cannot store a unit twice.

Given a ``job_id``, ``keys`` or a unit expression, units are derived from row
content and pinned to partitions with ``repartitionById``, so a rerun with the
same job id sees the same units and finishes only the missing ones.  Otherwise
the physical partitions are the units.  Without a job id a fresh one is
generated, which protects against task retries only.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from contextlib import closing
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadonce.operators import schema as S
from loadonce.operators.guards import DuplicateUnit, InputChanged, LayoutChanged, dump_object, resolve_guard
from loadonce.session import ensure_ready
from loadonce.sources import staged
from loadonce.sources.databases import LEVELS, Database, Table, database
from loadonce.sources.datasource import FORMAT, ROWS_PER_PARTITION, digests_table

UNIT_COLUMN = "__loadonce_unit"
DEFAULT_BATCHSIZE = 1000
DEFAULT_ISOLATION = "READ_UNCOMMITTED"
DEFAULT_LEDGER = "load_ledger"
LEDGER_KEY = ("target", "job_id", "unit_id")


def jobs_table(ledger: str) -> str:
    """Table pinning each job's unit count and layout, beside the ledger."""
    return ledger + "_jobs"


def normalise_isolation(value: str | None) -> str:
    level = DEFAULT_ISOLATION if value is None else value.strip().upper()
    if level not in LEVELS:
        raise ValueError(f"unknown isolation level {value!r}; use one of {', '.join(LEVELS)}")
    return level


def normalise_on_duplicate(value: str | None) -> str:
    mode = "skip" if value is None else value.strip().lower()
    if mode not in ("skip", "error"):
        raise ValueError(f"on_duplicate must be skip or error, got {value!r}")
    return mode


def normalise_batchsize(value: Any) -> int:
    n = DEFAULT_BATCHSIZE if value is None else int(value)
    if n < 1:
        raise ValueError(f"batchsize must be at least 1, got {value!r}")
    return n


def check_mode(mode: str | None) -> None:
    m = "append" if mode is None else mode.strip().lower().replace("_", "").replace("-", "")
    if m != "append":
        raise ValueError(f"save mode {mode!r} is refused: loads only append to an existing table")


LEDGER_TABLES = {
    "": "target TEXT NOT NULL, job_id TEXT NOT NULL, unit_id INTEGER NOT NULL, row_count BIGINT, committed_at TIMESTAMP, "
        "UNIQUE (target, job_id, unit_id)",
    "_jobs": "target TEXT NOT NULL, job_id TEXT NOT NULL, units INTEGER NOT NULL, layout TEXT NOT NULL, UNIQUE (target, job_id)",
    "_digests": "target TEXT NOT NULL, job_id TEXT NOT NULL, unit_id INTEGER NOT NULL, digest BIGINT NOT NULL, "
                "UNIQUE (target, job_id, unit_id)",
}


def ensure_ledger(url: str | Database, ledger: str = DEFAULT_LEDGER) -> bool:
    """Create the ledger with its unique key if missing; refuse one without the key.

    Returns True when the ledger was created by this call.
    """
    db = database(url)
    with closing(db.connect()) as conn:
        created = db.find(conn, ledger) is None
        for suffix, columns in LEDGER_TABLES.items():
            if db.find(conn, ledger + suffix) is None:
                db.execute(conn, "CREATE TABLE IF NOT EXISTS {} (" + columns + ")", names=[named(ledger + suffix)])
        db.commit(conn)
        if set(LEDGER_KEY) not in db.unique_keys(conn, db.find(conn, ledger)):
            raise ValueError(f"ledger table {ledger} has no unique key on (target, job_id, unit_id); "
                             "markers would not stop duplicates")
        return created


def named(table: str) -> Table:
    """``schema.name`` or ``name`` as a table yet to be created."""
    schema, _, name = table.rpartition(".")
    return Table(schema or None, name)


def pin_layout(db: Database, ledger: str, target: str, job_id: str, units: int, layout: str) -> None:
    """Record the job's unit count and layout on its first run; refuse a rerun that differs."""
    with closing(db.connect()) as conn:
        jobs = db.find(conn, jobs_table(ledger))
        try:
            db.execute(conn, "INSERT INTO {} (target, job_id, units, layout) VALUES (?, ?, ?, ?)", [target, job_id, units, layout], [jobs])
            db.commit(conn)
        except Exception as err:
            db.rollback(conn)
            if not db.is_unique_violation(err):
                raise
        got = db.execute(conn, "SELECT units, layout FROM {} WHERE target = ? AND job_id = ?", [target, job_id], [jobs]).fetchone()
    check_layout(tuple(got), (units, layout), job_id, target)


def check_layout(pinned: tuple[int, str], asked: tuple[int, str], job_id: str, target: str) -> None:
    if pinned != asked:
        raise LayoutChanged(f"job {job_id} on {target} was pinned to {pinned[0]} units with layout {pinned[1]}; "
                            f"this run asks for {asked[0]} units with layout {asked[1]}")


def committed_units(db: Database, ledger: str, target: str, job_id: str) -> dict[int, tuple[int | None, int | None]]:
    """Units of a job that already have a marker, with the count and digest of their rows (at most ``units`` entries)."""
    with closing(db.connect()) as conn:
        rows = db.execute(
            conn, "SELECT m.unit_id, m.row_count, d.digest FROM {} m LEFT JOIN {} d ON d.target = m.target AND d.job_id = m.job_id "
                  "AND d.unit_id = m.unit_id WHERE m.target = ? AND m.job_id = ?", [target, job_id],
            [db.find(conn, ledger), db.find(conn, digests_table(ledger))]).fetchall()
    return {unit: (count, digest) for unit, count, digest in rows}


def unit_contents(df: DataFrame, compare: list[str] | None = None) -> dict[int, tuple[int, int]]:
    """Count and digest of the rows in each unit of the input.

    The digest is a sum of row hashes over the columns ``compare``, all by
    default, so the order of rows does not matter.
    One partial aggregate over the unit column (combined map-side, so a large
    unit costs no more than a small one); its result has one row per non-empty
    unit, so only that much reaches the driver.  Each unit's writer commits
    only after receiving exactly this many rows, so a task cut short can never
    commit part of a unit.
    """
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in compare or df.columns if c != UNIT_COLUMN])
    # The lower half of each hash: a sum of these cannot overflow below two billion rows in a unit.
    per_unit = df.groupBy(UNIT_COLUMN).agg(F.count(F.lit(1)), F.sum(row_hash.bitwiseAND(F.lit(0xFFFFFFFF))))
    return {unit: (count, digest) for unit, count, digest in per_unit.collect()}


def check_committed(contents: dict[int, tuple[int, int]], done: dict[int, tuple[int | None, int | None]], job_id: str) -> None:
    """Refuse a rerun whose committed units now hold other rows."""
    for unit, (count, digest) in done.items():
        count_now, digest_now = contents.get(unit, (0, 0))
        if count not in (None, count_now) or digest not in (None, digest_now):
            raise InputChanged(f"unit {unit} of job {job_id} was loaded with {count} rows but now holds {count_now} "
                               "or other values; one job id must mean one fixed input")


def with_units(df: DataFrame, columns: list[str], units: int | None, unit: Column, repeatable: bool) -> DataFrame:
    """``columns`` of ``df`` and the unit that ``unit`` modulo ``units`` puts each row in.

    A ``repeatable`` load refuses an input that Spark may compute differently
    the next time (random values, positions in a scan), because a rerun would
    then lose rows of one unit and store those of another twice.
    """
    if not units or units < 1:
        raise ValueError("units derived from rows need a unit count (units >= 1)")
    out = df.select(*[F.col(f"`{c}`") for c in columns], F.pmod(unit, F.lit(units)).cast("int").alias(UNIT_COLUMN))
    if repeatable and not out._jdf.queryExecution().analyzed().deterministic():
        raise ValueError("a load with a job_id needs rows and units that are the same on every run; this input "
                         "depends on random values or on how Spark splits it")
    return out


def layout_digest(df_schema: T.StructType, units: int, unit_spec: str) -> str:
    text = json.dumps([df_schema.simpleString(), units, unit_spec])
    return hashlib.sha256(text.encode()).hexdigest()[:32]


def assign_units(df: DataFrame, units: int, keys: list[str] | None = None, unit_expr: Column | None = None) -> DataFrame:
    """Add the unit column and pin unit ``i`` to partition ``i``.

    The unit is ``unit_expr`` taken modulo ``units`` when given, otherwise a hash
    of ``keys`` (default: every column).  Equal keys land in one unit, so a key
    holding a large share of the rows makes that unit large; pass a unit
    expression over a unique key to spread such rows.
    """
    if unit_expr is None:
        cols = keys or df.columns
        unit_expr = F.xxhash64(*[F.col(f"`{c}`") for c in cols])
    unit = F.pmod(unit_expr, F.lit(units)).cast("int")
    return df.withColumn(UNIT_COLUMN, unit).repartitionById(units, UNIT_COLUMN)


def create_table(url: str | Database, table: str, schema: T.StructType, extra: list[tuple[str, str]] | None = None) -> None:
    """Create ``table``, or ``schema.table``, for ``schema`` unless it exists; ``extra`` has further names and declared types."""
    S.check_schema(schema)
    db = database(url)
    columns = [(f.name, S.declared_type(f.dataType, db.native_values, db.arrays)) for f in schema.fields] + list(extra or [])
    with closing(db.connect()) as conn:
        db.execute(conn, f"CREATE TABLE IF NOT EXISTS {{}} ({', '.join('{} ' + kind for _, kind in columns)})",
                   names=[named(table), *[name for name, _ in columns]])
        db.commit(conn)


def append(df: DataFrame, url: str | Database, table: str, *, guard: Any = None, job_id: str | None = None,
           units: int | None = None, keys: list[str] | None = None, unit_expr: Column | None = None,
           batchsize: Any = None, isolation: str | None = None, on_duplicate: str | None = None,
           ledger: str = DEFAULT_LEDGER, mode: str | None = "append", create: bool = False,
           target_name: str | None = None, on_commit: Any = None, unit_column: str | None = None,
           properties: dict[str, str] | None = None, compare: list[str] | None = None) -> str:
    """Append ``df`` to the existing SQL table ``table`` (or ``schema.table``) at ``url``; return the job id.

    The same call serves every address: executors reach ``sqlite:`` and ``postgresql:`` addresses, or any
    :class:`~loadonce.sources.databases.Database`, through their own connections, and ``jdbc:`` addresses by way of Spark's
    JDBC writer, see :func:`append_staged`. ``properties`` go to the driver; for JDBC, ``driver`` names its class.

    Every check that can fail is made on the driver before any row is sent:
    the save mode (append only), the options, the column types, the target's
    existence and its columns (matched by name, case-insensitively unless
    ``spark.sql.caseSensitive`` is on), the ledger's unique key and the job's
    pinned layout.

    ``guard``: ``None``/``"none"`` (store rows however often the load runs),
    ``"ledger"`` or a custom guard (see :mod:`loadonce.operators.guards`).
    ``on_duplicate``: ``"skip"`` (default) or ``"error"`` for a unit found
    already loaded.  ``on_commit``: an object with ``after_commit(job_id,
    unit_id, row_count)`` run after each unit commits.  ``compare``: the columns
    by which a rerun is held to be the same input (default: all).  Leave out
    sums of floats, whose last digits depend on the order Spark adds them in.
    """
    check_mode(mode)
    kind, guard_obj = resolve_guard(guard)
    level = normalise_isolation(isolation)
    dup = normalise_on_duplicate(on_duplicate)
    size = normalise_batchsize(batchsize)
    if kind != "none" and level == "NONE":
        raise ValueError("a guard needs a transaction; isolation NONE would commit rows the guard cannot undo")
    if job_id is not None and kind == "none":
        raise ValueError("job_id without a guard: nothing would recognise a rerun of the job")
    if isinstance(url, str) and staged.is_url(url):
        if create:
            raise ValueError("jdbc: addresses take tables that exist")
        return append_staged(df, url, table, guard=guard, job_id=job_id, units=units, keys=keys, unit_expr=unit_expr,
                             unit_column=unit_column, batchsize=batchsize, on_duplicate=on_duplicate, ledger=ledger,
                             target_name=target_name, properties=properties, isolation=isolation, on_commit=on_commit, compare=compare)
    db = database(url, properties)
    spark = df.sparkSession
    source, df, unit_expr = _split_unit(df, unit_column, unit_expr)
    S.check_schema(df.schema)
    ensure_ready(spark)

    if create:
        create_table(db, table, df.schema)
    with closing(db.connect()) as conn:
        stored = db.find(conn, table)
        if stored is None:
            raise ValueError(f"target table {table} does not exist")
        target_cols = [c for c, _ in db.columns(conn, stored)]
    matches = S.match_columns(df.columns, target_cols, _case_sensitive(spark))

    target_name = target_name or stored.full_name
    given = job_id is not None
    job_id = job_id if given else uuid.uuid4().hex
    ledger_tables = []
    if kind == "ledger":
        ensure_ledger(db, ledger)
        with closing(db.connect()) as conn:
            ledger_tables = [db.find(conn, ledger), db.find(conn, digests_table(ledger))]

    encode = lambda frame: frame.select(*[
        F.col(f"`{c}`") if c == UNIT_COLUMN else S.stored_column(F.col(f"`{c}`"), frame.schema[c].dataType, db.native_values, db.arrays).alias(c)
        for c in frame.columns])
    out = encode(df)
    unit_column = ""
    n_units = 0
    skipped: list[int] = []
    expected: dict[int, tuple[int, int]] | None = None
    if given or keys or unit_expr is not None:
        unit, spec = _unit_of(df, keys, unit_expr)
        out = with_units(source, df.columns, units, unit, repeatable=given)
        if kind == "ledger":
            pin_layout(db, ledger, target_name, job_id, units, layout_digest(df.schema, units, spec))
        expected = unit_contents(out, compare)
        if kind == "ledger":
            done = {u: n for u, n in committed_units(db, ledger, target_name, job_id).items() if 0 <= u < units}
            if done:
                check_committed(expected, done, job_id)
                if dup == "error":
                    raise DuplicateUnit(f"units {sorted(done)} of job {job_id} are already loaded into {target_name}")
                if len(done) == units:
                    return job_id
                skipped = sorted(done)
                out = out.where(~F.col(UNIT_COLUMN).isin(skipped))
        out = encode(out).repartitionById(units, UNIT_COLUMN)
        unit_column = UNIT_COLUMN
        n_units = units
    elif units:
        out = out.repartition(units)

    options = {
        "database": dump_object(db), "dbtable": json.dumps([stored.schema, stored.name]),
        "columns": json.dumps([m.target for m in matches]),
        "guard": kind, "guard_object": dump_object(guard_obj) if guard_obj is not None else "",
        "hook_object": dump_object(on_commit) if on_commit is not None else "",
        "job_id": job_id, "target_name": target_name, "ledger": json.dumps([[t.schema, t.name] for t in ledger_tables]) if ledger_tables else "",
        "units": str(n_units), "unit_column": unit_column, "batchsize": str(size), "isolation": level, "on_duplicate": dup,
        "skipped_units": json.dumps(skipped), "expected": json.dumps(expected),
    }
    out.write.format(FORMAT).mode("append").options(**options).save()
    return job_id


def _split_unit(df: DataFrame, unit_column: str | None, unit_expr: Column | None) -> tuple[DataFrame, DataFrame, Column | None]:
    """The input, its columns to store, and the expression that a column holding each row's unit stands for."""
    if unit_column is None:
        return df, df, unit_expr
    if unit_expr is not None:
        raise ValueError("pass either unit_expr or unit_column, not both")
    return df, df.select(*[F.col(f"`{c}`") for c in df.columns if c != unit_column]), F.col(f"`{unit_column}`")


def _unit_of(df: DataFrame, keys: list[str] | None, unit_expr: Column | None) -> tuple[Column, str]:
    """What a row's unit is computed from, and its text for the job's pinned layout."""
    if unit_expr is not None:
        return unit_expr, str(unit_expr)
    return F.xxhash64(*[F.col(f"`{c}`") for c in (keys or df.columns)]), "hash:" + ",".join(keys or df.columns)


def _case_sensitive(spark: SparkSession) -> bool:
    return spark.conf.get("spark.sql.caseSensitive", "false").lower() == "true"


def read_table(spark: SparkSession, url: str | Database, table: str, schema: T.StructType | str | None = None,
               rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Read a SQL table back as a DataFrame, in the parallel slices that its database offers.

    Column types come from ``schema`` when given (columns matched by name,
    case-insensitively), else from the table's declared types.
    """
    ensure_ready(spark)
    db = database(url)
    with closing(db.connect()) as conn:
        stored = db.find(conn, table)
        if stored is None:
            raise ValueError(f"table {table} does not exist")
        declared = db.columns(conn, stored)
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    if schema is None:
        schema = T.StructType([T.StructField(n, S.spark_type(t), True) for n, t in declared])
    by_lower = {n.lower(): n for n, _ in declared}
    names = [by_lower[f.name.lower()] for f in schema.fields]
    plain = [S.as_is(f.dataType, db.native_values, db.arrays) for f in schema.fields]
    storage = T.StructType([T.StructField(n, f.dataType if same else storage_type(f.dataType), True)
                            for n, f, same in zip(names, schema.fields, plain)])
    raw = (spark.read.format(FORMAT).schema(storage)
           .option("database", dump_object(db)).option("dbtable", json.dumps([stored.schema, stored.name]))
           .option("columns", json.dumps(names)).option("rows_per_partition", str(rows_per_partition)).load())
    return raw.select(*[(F.col(f"`{n}`") if same else S.decode_column(F.col(f"`{n}`"), f.dataType)).alias(f.name)
                        for n, f, same in zip(names, schema.fields, plain)])


def storage_type(dt: T.DataType) -> T.DataType:
    """Type of the value a column of ``dt`` is stored as."""
    if isinstance(dt, T.ArrayType):
        return T.StringType()
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.BooleanType, T.TimestampType,
                       T.DateType)):
        return T.LongType()
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        return T.DoubleType()
    if isinstance(dt, T.BinaryType):
        return T.BinaryType()
    return T.StringType()


def load_receipts(spark: SparkSession, url: str | Database, target: str, job_id: str, ledger: str = DEFAULT_LEDGER) -> DataFrame:
    """Committed units of a job and the rows each holds, read from the ledger."""
    led = read_table(spark, url, ledger, T.StructType([
        T.StructField("target", T.StringType()), T.StructField("job_id", T.StringType()),
        T.StructField("unit_id", T.IntegerType()), T.StructField("row_count", T.LongType()),
        T.StructField("committed_at", T.TimestampType())]))
    return (led.where((F.col("target") == target) & (F.col("job_id") == job_id))
            .select("unit_id", "row_count"))


def append_staged(df: DataFrame, url: str, table: str, *, units: int | None = None, job_id: str | None = None, guard: Any = "ledger",
                  keys: list[str] | None = None, unit_expr: Column | None = None, unit_column: str | None = None, batchsize: Any = None,
                  on_duplicate: str | None = None, ledger: str = DEFAULT_LEDGER, target_name: str | None = None,
                  properties: dict[str, str] | None = None, mode: str | None = "append",
                  isolation: str | None = None, on_commit: Any = None, connections: int = 8, compare: list[str] | None = None) -> str:
    """Load ``df`` into ``table`` at a ``jdbc:`` URL; return the job id. Options are those of :func:`append`.

    With a guard or a commit hook, rows are staged with Spark's JDBC writer; then each unit is moved into the target in a
    transaction of its own, with its marker or after its guard, ``connections`` units at a time (see
    :mod:`loadonce.sources.staged`). This needs a classic session, as the moves are issued through the driver's JVM, and
    rights to create and drop a table. Units are assigned from row content. Without either, Spark's writer fills the
    target itself, one connection and transaction for each unit.
    """
    check_mode(mode)
    kind, guard_obj = resolve_guard(guard)
    dup = normalise_on_duplicate(on_duplicate)
    size = normalise_batchsize(batchsize)
    level = normalise_isolation(isolation)
    if level == "NONE" and kind != "none":
        raise ValueError("a guard needs a transaction; isolation NONE would commit rows the guard cannot undo")
    if not staged.is_url(url):
        raise ValueError(f"staged loads take jdbc: URLs, got {url!r}")
    spark = df.sparkSession
    source, df, unit_expr = _split_unit(df, unit_column, unit_expr)
    S.check_schema(df.schema)
    props = dict(properties or {})
    given, job_id = job_id is not None, job_id or uuid.uuid4().hex
    unit, spec = _unit_of(df, keys, unit_expr)

    with closing(staged.Connection(spark, url, props)) as conn:
        stored = conn.find(table)
        if stored is None:
            raise ValueError(f"target table {table} does not exist at {url}")
        target_name = target_name or stored.full_name  # one target, however the caller spells it
        target_cols = conn.columns(stored)
    matches = S.match_columns(df.columns, [c.name for c in target_cols], _case_sensitive(spark))
    by_name = {c.name: c for c in target_cols}
    columns = [(m.source, by_name[m.target]) for m in matches]
    arrays = staged.has_arrays(spark, url)
    as_text = lambda frame: frame.select(*[
        S.encode_column(F.col(f"`{c}`"), c, frame.schema[c].dataType).alias(c)
        if isinstance(frame.schema[c].dataType, T.ArrayType) and not arrays else F.col(f"`{c}`") for c in frame.columns])

    if kind == "none" and on_commit is None and staged.takes_rows_directly(url, columns):
        if units and (keys or unit_expr is not None):
            rows = with_units(source, df.columns, units, unit, repeatable=False).repartitionById(units, UNIT_COLUMN).drop(UNIT_COLUMN)
        else:
            rows = df.repartition(units) if units else df
        staged.check_lengths(rows, columns)
        staged.write_rows(as_text(rows), url, stored, columns, props, size, level)
        return job_id

    if not given:
        units = units or connections
    # Rows are computed twice, to count and to stage them, so they have to be the same even within one run.
    rows = with_units(source, df.columns, units, unit, repeatable=True)
    out, contents = as_text(rows), unit_contents(rows, compare)
    done: dict[int, tuple[int | None, int | None]] = {}
    marker = None
    if kind == "ledger":
        with closing(staged.Connection(spark, url, props)) as conn:
            marker = staged.Marker(staged.ensure_ledger(conn, ledger), staged.ensure_digests(conn, digests_table(ledger)))
            jobs = staged.ensure_jobs(conn, jobs_table(ledger))
            pinned = staged.pin_layout(conn, jobs, target_name, job_id, units, layout := layout_digest(df.schema, units, spec))
            check_layout(pinned, (units, layout), job_id, target_name)
            done = {u: c for u, c in staged.committed_units(conn, marker, target_name, job_id).items() if 0 <= u < units}
    if done:
        check_committed(contents, done, job_id)
        if dup == "error":
            raise DuplicateUnit(f"units {sorted(done)} of job {job_id} are already loaded into {target_name}")
    todo = [u for u in range(units) if u not in done]
    if not todo:
        return job_id
    staged.check_lengths(out.where(F.col(UNIT_COLUMN).isin(todo)), columns)
    load = staged.StagedLoad(spark, url, props, level, size, stored, columns, UNIT_COLUMN, target_name, job_id, contents, marker, guard_obj,
                             on_commit, dup)
    load.run(out, todo, connections)
    return job_id


def read_jdbc_table(spark: SparkSession, url: str, table: str, schema: T.StructType,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Read a table at a ``jdbc:`` URL back with ``schema``'s names and types (columns matched by name)."""
    raw = spark.read.option("pushDownPredicate", "false").jdbc(url, table, properties=dict(properties or {}))
    by_lower = {c.lower(): c for c in raw.columns}
    return raw.select(*[F.col(f"`{by_lower[f.name.lower()]}`").cast(f.dataType).alias(f.name) for f in schema.fields])
