"""Load jobs: DataFrames from the source tables appended to SQL tables and read back.

Each job loads into a fresh SQLite database in its own folder under the
cluster's shared checkpoint folder, then returns the target (or its ledger) read
back through the range reader, so the result shows what the database holds, not
what was sent.  The folder outlives the returned DataFrame.

The word load of the demo stores each line of the word files as ``words(word,
len)`` with ``len`` in UTF-16 code units, in 7 units, batches of 1000 and the
marker ledger on.  Units come from row content, so a rerun with the same job id
sees the same units and stores nothing twice.
"""

from __future__ import annotations

import os
import threading
from contextlib import closing

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadonce.functions.text import utf16_length
from loadonce.operators import schema as S
from loadonce.operators.load import (DEFAULT_LEDGER, append, append_staged, create_table, ensure_ledger,
                                     load_receipts, read_jdbc_table, read_table)
from loadonce.plans.words import DEMO_UNITS, unit_of_line, word_lines
from loadonce.session import scratch_dir
from loadonce.sources import tables
from loadonce.sources.databases import Database, database
from loadonce.sources.staged import DERBY_MAX_VARCHAR, Connection

WORDS_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("len", T.IntegerType())])
LEDGER_SCHEMA = T.StructType([
    T.StructField("target", T.StringType()), T.StructField("job_id", T.StringType()),
    T.StructField("unit_id", T.IntegerType()), T.StructField("row_count", T.LongType()),
    T.StructField("committed_at", T.TimestampType())])
SCALAR_COLUMNS = ["id", "c_byte", "c_short", "c_int", "c_long", "c_float", "c_double", "c_bool", "c_string",
                  "c_binary", "c_ts", "c_ntz", "c_date", "c_decimal"]
ARRAY_COLUMNS = ["id", "a_int", "a_float", "a_str", "a_dec"]
DEMO_BATCHSIZE = 1000


def fresh_target(spark: SparkSession, name: str = "target") -> str:
    """URL of a new, empty SQLite database in a fresh folder under the shared checkpoint folder."""
    return "sqlite:///" + os.path.join(scratch_dir(spark), f"{name}.db")


def words_of(lines: DataFrame, unit: Column | None = None) -> DataFrame:
    """Lines as ``(word, len)``: the raw value and its UTF-16 length; plus ``unit`` when given."""
    cols = [F.col("value").alias("word"), utf16_length(F.col("value")).alias("len")]
    if unit is not None:
        cols.append(unit.alias("unit"))
    return lines.select(*cols)


def line_unit(units: int = DEMO_UNITS) -> Column:
    """Unit of a word line from its file and line number: stable across reruns and even in size.

    Equal lines of a hot word are spread over all units, unlike a hash of the word.
    """
    return F.pmod(F.xxhash64("file_name", "line_no"), F.lit(units)).cast("int")


def load_word_table(lines: DataFrame, url: str, job_id: str, *, units: int = DEMO_UNITS,
                    batchsize: int = DEMO_BATCHSIZE, unit: Column | None = None, **options) -> str:
    """Load word lines into ``words(word, len)`` under the ledger guard; return the job id."""
    create_table(url, "words", WORDS_SCHEMA)
    df = words_of(lines, unit if unit is not None else line_unit(units))
    return append(df, url, "words", guard="ledger", job_id=job_id, units=units, unit_column="unit",
                  batchsize=batchsize, **options)


def read_words(spark: SparkSession, url: str | Database, columns: list[str] | None = None) -> DataFrame:
    """The stored words; the database sends only ``columns``, by default all."""
    return read_table(spark, url, "words", T.StructType([WORDS_SCHEMA[c] for c in columns or WORDS_SCHEMA.names]))


def read_ledger(spark: SparkSession, url: str, ledger: str = DEFAULT_LEDGER) -> DataFrame:
    return read_table(spark, url, ledger, LEDGER_SCHEMA)


# --- the demo load ------------------------------------------------------------


def load_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The demo load: word lines into ``words(word, len)``, run twice with one job id; the table read back."""
    url = fresh_target(spark)
    lines = word_lines(spark, data_dir)
    for _ in range(2):
        load_word_table(lines, url, "load_words")
    return read_words(spark, url)


def length_histogram(words: DataFrame) -> DataFrame:
    return words.groupBy("len").agg(F.count(F.lit(1)).alias("n_words"))


def word_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded words counted by stored length, read back from the target."""
    url = fresh_target(spark)
    load_word_table(word_lines(spark, data_dir), url, "word_length_histogram")
    return length_histogram(read_words(spark, url))


def split_words(texts: DataFrame, units: int = DEMO_UNITS) -> DataFrame:
    """Pieces of ``text`` between runs of space, tab, carriage return and line feed, empty pieces dropped.

    A piece's ``unit`` comes from its document and its place there, so it is the same in every run.
    """
    pieces = texts.select("doc_id", F.posexplode(F.split(F.col("text"), r"[ \t\r\n]+")).alias("place", "value"))
    unit = F.pmod(F.xxhash64("doc_id", "place"), F.lit(units)).cast("int")
    return pieces.where(F.col("value") != "").select("value", unit.alias("unit"))


def load_document_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document texts split into one-word-per-line files, loaded twice with one job id, counted by length.

    A line of text says nothing of where it came from, so each unit has a folder
    of its own. However Spark splits the files, a line stays in its unit.
    """
    folder = os.path.join(scratch_dir(spark), "document_words")
    split_words(tables.read(spark, data_dir, "documents", ["doc_id", "text"])).write.partitionBy("unit").text(folder)
    lines = spark.read.schema("value string, unit int").text(folder)
    url = fresh_target(spark)
    for _ in range(2):
        load_word_table(lines, url, "load_document_words", unit=F.col("unit"))
    return length_histogram(read_words(spark, url))


# --- plain appends ------------------------------------------------------------


def append_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load requests appended to a table whose columns are in reverse order, one differing in case, one extra.

    Columns are matched by name without regard to case; the extra column stays
    null.  The target read back is projected to the input's columns.
    """
    df = tables.read(spark, data_dir, "load_runs")
    url = fresh_target(spark)
    cols = [(f.name, S.sql_type(f.dataType)) for f in reversed(df.schema.fields)]
    cols[0] = (cols[0][0].upper(), cols[0][1])
    create_table(url, "requests", T.StructType(), cols + [("note", "TEXT")])
    append(df, url, "requests")
    return read_table(spark, url, "requests", df.schema)


def append_batched(spark: SparkSession, data_dir: str) -> DataFrame:
    """The attempt log loaded in round trips of 7 rows, then counted per outcome from the target."""
    df = tables.read(spark, data_dir, "unit_attempts")
    url = fresh_target(spark)
    create_table(url, "attempts", df.schema)
    append(df, url, "attempts", batchsize=7)
    back = read_table(spark, url, "attempts", df.schema)
    return back.groupBy("outcome").agg(F.count(F.lit(1)).alias("n_rows"),
                                       F.sum("unit_id").cast("bigint").alias("key_sum"))


def is_nan(c: Column) -> Column:
    return F.coalesce(F.isnan(c), F.lit(False))


def append_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every supported scalar type loaded and read back with the input's types (rows holding NaN left out)."""
    df = tables.read(spark, data_dir, "typed_rows", SCALAR_COLUMNS)
    df = df.where(~is_nan(F.col("c_float")) & ~is_nan(F.col("c_double")))
    url = fresh_target(spark)
    create_table(url, "typed", df.schema)
    append(df, url, "typed")
    return read_table(spark, url, "typed", df.schema)


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: how many rows hold null there."""
    counts = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in columns])
    return counts.unpivot([], columns, "column_name", "n_null")


def append_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """All typed columns loaded (arrays as text), then nulls counted per column in the target read back."""
    df = tables.read(spark, data_dir, "typed_rows")
    url = fresh_target(spark)
    create_table(url, "typed", df.schema)
    append(df, url, "typed")
    back = read_table(spark, url, "typed", df.schema)
    return null_counts(back, [c for c in df.columns if c != "id"])


def append_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Array columns loaded (as text, SQLite having no arrays) and read back as arrays."""
    df = tables.read(spark, data_dir, "typed_rows", ARRAY_COLUMNS)
    url = fresh_target(spark)
    create_table(url, "arrays", df.schema)
    append(df, url, "arrays")
    return read_table(spark, url, "arrays", df.schema)


def append_isolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy ledger loaded at three isolation levels into three targets; rows read back per level."""
    df = tables.read(spark, data_dir, "session_log")
    parts = []
    for level in ["NONE", "read_committed", "Serializable"]:
        url = fresh_target(spark)
        create_table(url, "session_log", df.schema)
        append(df, url, "session_log", isolation=level)
        back = read_table(spark, url, "session_log", df.schema)
        parts.append(back.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(level.upper()).alias("isolation"), "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def append_unchecked(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy ledger loaded twice with no guard: every row is stored twice and no marker is written."""
    df = tables.read(spark, data_dir, "session_log")
    url = fresh_target(spark)
    create_table(url, "session_log", df.schema)
    append(df, url, "session_log")
    append(df, url, "session_log")
    target = database(url)
    with closing(target.connect()) as conn:
        if target.find(conn, DEFAULT_LEDGER):
            raise RuntimeError("an unguarded load wrote a ledger")
    return read_table(spark, url, "session_log", df.schema)


# --- guarded appends ----------------------------------------------------------


def load_lines_once(lines: DataFrame, url: str, job_id: str, **options) -> str:
    """Word lines ``(file_name, line_no, value)`` under the ledger guard, 7 units by line number modulo 7."""
    return append(lines, url, "lines", guard="ledger", job_id=job_id, units=DEMO_UNITS, unit_expr=unit_of_line(),
                  **options)


def append_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word lines loaded twice with one job id under the ledger guard; stored once."""
    lines = word_lines(spark, data_dir)
    url = fresh_target(spark)
    create_table(url, "lines", lines.schema)
    for _ in range(2):
        load_lines_once(lines, url, "append_once", on_duplicate="skip")
    return read_table(spark, url, "lines", lines.schema)


def append_once_concurrent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two simultaneous guarded loads with one job id: both succeed and the input is stored once."""
    lines = word_lines(spark, data_dir)
    url = fresh_target(spark)
    create_table(url, "lines", lines.schema)
    ensure_ledger(url)
    errors: list[BaseException] = []

    def run() -> None:
        # A new thread has no active session on the JVM side; give it this one.
        spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)
        try:
            load_lines_once(lines, url, "append_once_concurrent", on_duplicate="skip")
        except BaseException as err:
            errors.append(err)

    threads = [threading.Thread(target=run) for _ in range(2)]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    if errors:
        raise errors[0]
    return read_table(spark, url, "lines", lines.schema)


def append_mode_refused(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads with save modes other than append are refused before writing; then an append load runs."""
    df = tables.read(spark, data_dir, "typed_rows", ["id", "c_long"])
    url = fresh_target(spark)
    create_table(url, "typed", df.schema)
    for mode in ["overwrite", "ErrorIfExists", "IGNORE"]:
        try:
            append(df, url, "typed", guard="ledger", job_id="refused-" + mode, units=DEMO_UNITS,
                   unit_expr=F.col("id"), mode=mode)
        except ValueError as err:
            if mode not in str(err):
                raise
        else:
            raise RuntimeError(f"save mode {mode} was accepted")
    append(df, url, "typed", guard="ledger", job_id="append_mode_refused", units=DEMO_UNITS, unit_expr=F.col("id"),
           mode="Append")
    return read_table(spark, url, "typed", df.schema)


def ledger_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """A guarded load that finds no ledger creates it with its unique key; a rerun creates and writes nothing."""
    url = fresh_target(spark)
    create_table(url, "words", WORDS_SCHEMA)
    lines = word_lines(spark, data_dir)
    for _ in range(2):
        df = words_of(lines, unit_of_line())
        append(df, url, "words", guard="ledger", job_id="ledger_setup", units=DEMO_UNITS, unit_column="unit")
    return load_receipts(spark, url, "words", "ledger_setup")


def load_receipts_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committed units of a guarded word-line load and their row counts, read from the ledger."""
    lines = word_lines(spark, data_dir)
    url = fresh_target(spark)
    create_table(url, "lines", lines.schema)
    for _ in range(2):
        load_lines_once(lines, url, "load_receipts")
    return load_receipts(spark, url, "lines", "load_receipts")


def load_schema(sources: dict[str, DataFrame], target: str | Database, schema: str, job_id: str, units: int = DEMO_UNITS,
                batchsize: int = DEMO_BATCHSIZE) -> None:
    """Load each source into its namesake in ``schema``, all under one job id.

    Every executor sends its units over its own connections. A run that was stopped is finished by running it again.
    """
    for name, rows in sources.items():
        append(rows, target, f"{schema}.{name}", guard="ledger", job_id=job_id, units=units, batchsize=batchsize)


def stored_totals(spark: SparkSession, target: str | Database, schemas: list[str], sources: dict[str, T.StructType]) -> DataFrame:
    """Rows, sum of the first column and null values of every table in the given schemas, read back from the database.

    One table is summed up after the other: within one plan, Spark would keep a Python process open beside its driver for
    each table it is about to read.
    """
    out = []
    for schema in schemas:
        for name, columns in sources.items():
            rows = read_table(spark, target, f"{schema}.{name}", columns)
            nulls = sum((F.col(c).isNull().cast("int") for c in rows.columns), F.lit(0))
            totals = rows.agg(F.count(F.lit(1)), F.sum(rows.columns[0]).cast("bigint"), F.coalesce(F.sum(nulls), F.lit(0)).cast("bigint"))
            out.append((schema, name, *totals.first()))
    return spark.createDataFrame(out, "schema_name string, table_name string, n_rows bigint, key_sum bigint, n_nulls bigint")


def embedded_derby_target(spark: SparkSession) -> str:
    """A ``jdbc:`` URL of a new embedded Derby database under the shared checkpoint folder.

    Embedded Derby runs inside the session's JVM, so it stands in for a
    networked database only where executors share that JVM (local mode).
    """
    folder = scratch_dir(spark)
    system = spark._jvm.java.lang.System
    if system.getProperty("derby.stream.error.file") is None:
        system.setProperty("derby.stream.error.file", os.path.join(folder, "derby.log"))
    return f"jdbc:derby:{folder}/db;create=true"


def append_once_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word lines loaded twice with one job id into a JDBC database through a staging table; stored once."""
    lines = word_lines(spark, data_dir)
    url = embedded_derby_target(spark)
    conn = Connection(spark, url)
    try:
        conn.execute(f"CREATE TABLE LINES (FILE_NAME VARCHAR(1024), LINE_NO BIGINT, "
                     f"\"VALUE\" VARCHAR({DERBY_MAX_VARCHAR}))")
    finally:
        conn.close()
    for _ in range(2):
        append_staged(lines, url, "lines", job_id="append_once_staged", units=DEMO_UNITS, unit_expr=unit_of_line())
    return read_jdbc_table(spark, url, "LINES", lines.schema)


# --- checks before a load -----------------------------------------------------


def schema_report(schema: T.StructType) -> list[tuple[int, str, str, bool]]:
    return [(i + 1, f.name, f.dataType.simpleString(), S.is_supported(f.dataType))
            for i, f in enumerate(schema.fields)]


def load_checked(df: DataFrame, url: str, table: str) -> DataFrame:
    """Report each column's Spark type and whether it can be stored; load ``df`` only if all can."""
    report = schema_report(df.schema)
    if all(supported for *_, supported in report):
        append(df, url, table, create=True)
    return df.sparkSession.createDataFrame(
        report, "position int, column_name string, spark_type string, supported boolean")


def load_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed source's columns, their Spark types and whether the loader can store them; loaded if it can."""
    return load_checked(tables.read(spark, data_dir, "typed_rows"), fresh_target(spark), "typed")


def nan_columns(df: DataFrame) -> Column:
    """Sorted names of the columns holding NaN (float and double columns, and float array elements)."""
    checks = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            checks.append(F.when(is_nan(F.col(f.name)), F.lit(f.name)))
        elif isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, (T.FloatType, T.DoubleType)):
            checks.append(F.when(F.coalesce(F.exists(f.name, lambda x: F.isnan(x)), F.lit(False)), F.lit(f.name)))
    return F.array_sort(F.array_compact(F.array(*checks)))


def unstorable_values_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows holding NaN written whole to a quarantine table; the rest loaded; the quarantined ids listed."""
    df = tables.read(spark, data_dir, "typed_rows")
    tagged = df.withColumn("nan_columns", nan_columns(df))
    folder = scratch_dir(spark)
    quarantine_path = os.path.join(folder, "quarantine")
    tagged.where(F.size("nan_columns") > 0).write.parquet(quarantine_path)
    url = fresh_target(spark)
    create_table(url, "typed", df.schema)
    append(tagged.where(F.size("nan_columns") == 0).drop("nan_columns"), url, "typed")
    return spark.read.parquet(quarantine_path).select("id", "nan_columns")


# --- reference SQL (DuckDB, tables registered as views under their names) ----

_LEN = "(length({c}) + length(regexp_replace({c}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))"
_WORD_LEN = _LEN.format(c="value")
_NAN_FREE = "NOT coalesce(isnan(c_float), false) AND NOT coalesce(isnan(c_double), false)"

LOAD_WORDS_SQL = f"SELECT value AS word, CAST({_WORD_LEN} AS INTEGER) AS len FROM word_lines"
WORD_LENGTH_HISTOGRAM_SQL = f"""
SELECT CAST({_WORD_LEN} AS INTEGER) AS len, count(*) AS n_words FROM word_lines GROUP BY 1"""
LOAD_DOCUMENT_WORDS_SQL = f"""
SELECT CAST({_LEN.format(c="w")} AS INTEGER) AS len, count(*) AS n_words
FROM (SELECT unnest(regexp_split_to_array(text, '[ \\t\\r\\n]+')) AS w FROM documents) WHERE w <> '' GROUP BY 1"""
APPEND_TABLE_SQL = """
SELECT run_id, target, job_id, job_id_given, guard, units, layout, batchsize, isolation, on_duplicate, source,
       requested_by, requested_at FROM load_runs"""
APPEND_BATCHED_SQL = """
SELECT outcome, count(*) AS n_rows, CAST(sum(unit_id) AS BIGINT) AS key_sum FROM unit_attempts GROUP BY outcome"""
APPEND_TYPED_SQL = f"""
SELECT {", ".join(SCALAR_COLUMNS)} FROM typed_rows WHERE {_NAN_FREE}"""
APPEND_NULLS_SQL = """
UNPIVOT (SELECT count(*) FILTER (WHERE c_byte IS NULL) AS c_byte, count(*) FILTER (WHERE c_short IS NULL) AS c_short,
  count(*) FILTER (WHERE c_int IS NULL) AS c_int, count(*) FILTER (WHERE c_long IS NULL) AS c_long,
  count(*) FILTER (WHERE c_float IS NULL) AS c_float, count(*) FILTER (WHERE c_double IS NULL) AS c_double,
  count(*) FILTER (WHERE c_bool IS NULL) AS c_bool, count(*) FILTER (WHERE c_string IS NULL) AS c_string,
  count(*) FILTER (WHERE c_binary IS NULL) AS c_binary, count(*) FILTER (WHERE c_ts IS NULL) AS c_ts,
  count(*) FILTER (WHERE c_ntz IS NULL) AS c_ntz, count(*) FILTER (WHERE c_date IS NULL) AS c_date,
  count(*) FILTER (WHERE c_decimal IS NULL) AS c_decimal, count(*) FILTER (WHERE a_int IS NULL) AS a_int,
  count(*) FILTER (WHERE a_float IS NULL) AS a_float, count(*) FILTER (WHERE a_str IS NULL) AS a_str,
  count(*) FILTER (WHERE a_dec IS NULL) AS a_dec FROM typed_rows)
ON COLUMNS(*) INTO NAME column_name VALUE n_null"""
APPEND_ARRAYS_SQL = "SELECT id, a_int, a_float, a_str, a_dec FROM typed_rows"
APPEND_ISOLATION_SQL = """
SELECT iso AS isolation, count(*) AS n_rows
FROM session_log CROSS JOIN (VALUES ('NONE'), ('READ_COMMITTED'), ('SERIALIZABLE')) v(iso) GROUP BY 1"""
WORD_LINES_SQL = "SELECT file_name, line_no, value FROM word_lines"
STAR_KEYS = {"region": "r_regionkey", "nation": "n_nationkey", "supplier": "s_suppkey", "customer": "c_custkey", "part": "p_partkey",
             "orders": "o_orderkey", "lineitem": "l_orderkey"}
STAR_TABLES = list(STAR_KEYS)
STAR_SCHEMA_TOTALS_SQL = " UNION ALL ".join(f"""
SELECT 'sales' AS schema_name, '{table}' AS table_name, count(*) AS n_rows, CAST(sum({key}) AS BIGINT) AS key_sum,
       CAST(coalesce(sum(len(list_filter(v, lambda x: x IS NULL))), 0) AS BIGINT) AS n_nulls
FROM (SELECT CAST({key} AS BIGINT) AS {key}, list_value(*COLUMNS(*)) AS v FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM {table}))
UNION ALL SELECT 'archive', '{table}', 0, NULL, 0""" for table, key in STAR_KEYS.items())
APPEND_UNCHECKED_SQL = """
SELECT job_id, partition_id FROM session_log UNION ALL SELECT job_id, partition_id FROM session_log"""
ID_AND_LONG_SQL = "SELECT id, c_long FROM typed_rows"
UNIT_ROW_COUNTS_SQL = """
SELECT CAST(u.unit_id AS INTEGER) AS unit_id, CAST(count(w.line_no) AS BIGINT) AS row_count
FROM range(7) u(unit_id) LEFT JOIN word_lines w ON ((w.line_no % 7) + 7) % 7 = u.unit_id GROUP BY u.unit_id"""
UNSTORABLE_VALUES_QUARANTINE_SQL = """
SELECT id, nan_columns FROM (
  SELECT id, list_sort(list_filter([
    CASE WHEN coalesce(list_bool_or(list_transform(a_float, lambda x: coalesce(isnan(x), false))), false)
         THEN 'a_float' END,
    CASE WHEN coalesce(isnan(c_double), false) THEN 'c_double' END,
    CASE WHEN coalesce(isnan(c_float), false) THEN 'c_float' END], lambda x: x IS NOT NULL)) AS nan_columns
  FROM typed_rows)
WHERE len(nan_columns) > 0"""
