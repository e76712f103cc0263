"""Loads that readers see whole or not at all.

Rows go to ``<table>_rows`` with the job that brought them. ``<table>`` is a view of the jobs listed in
``<table>_published``, and a job is listed once its last unit is stored. That is one small insert, however large the load.
"""

from __future__ import annotations

from contextlib import closing
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadonce.operators.load import append, create_table, named, read_table
from loadonce.sources.databases import Database, database
from loadonce.sources.tables import write_table

JOB_COLUMN = "load_job"


def create_published_table(url: str | Database, table: str, schema: T.StructType) -> None:
    """Create ``table``, a view for readers, and the two tables behind it, unless they exist."""
    db = database(url)
    rows, published = f"{table}_rows", f"{table}_published"
    create_table(db, rows, schema, [(JOB_COLUMN, "TEXT")])
    with closing(db.connect()) as conn:
        if db.find(conn, published) is None:
            db.execute(conn, "CREATE TABLE IF NOT EXISTS {} ({} TEXT NOT NULL UNIQUE)", names=[named(published), JOB_COLUMN])
        if db.find(conn, table) is None:
            columns = ", ".join(["{}"] * len(schema))
            db.execute(conn, f"CREATE VIEW {{}} AS SELECT {columns} FROM {{}} WHERE {{}} IN (SELECT {{}} FROM {{}})",
                       names=[named(table), *schema.names, named(rows), JOB_COLUMN, JOB_COLUMN, named(published)])
        db.commit(conn)


def append_whole(df: DataFrame, url: str | Database, table: str, job_id: str, *, units: int, **options: Any) -> None:
    """Append ``df`` to a table made by :func:`create_published_table`; readers see its rows once all units are stored.

    A load that fails stays hidden. Run again with the same job id, it keeps the units already stored, loads the others and
    then shows all of them. ``options`` are those of :func:`~loadonce.operators.load.append`.
    """
    db = database(url)
    append(df.withColumn(JOB_COLUMN, F.lit(job_id)), db, f"{table}_rows", guard="ledger", job_id=job_id, units=units, **options)
    with closing(db.connect()) as conn:
        try:
            db.execute(conn, "INSERT INTO {} ({}) VALUES (?)", [job_id], [db.find(conn, f"{table}_published"), JOB_COLUMN])
            db.commit(conn)
        except Exception as err:
            db.rollback(conn)
            if not db.is_unique_violation(err):  # listed by an earlier run
                raise


def read_published(spark: SparkSession, url: str | Database, table: str, schema: T.StructType) -> DataFrame:
    """The rows of all jobs published by now, read in parallel. Jobs published later do not appear in part."""
    jobs = write_table(spark, read_table(spark, url, f"{table}_published", f"{JOB_COLUMN} string"), "published-jobs")
    rows = read_table(spark, url, f"{table}_rows", T.StructType([*schema.fields, T.StructField(JOB_COLUMN, T.StringType())]))
    return rows.join(jobs, JOB_COLUMN, "left_semi").select(*schema.names)
