"""Loading event streams whose producers send some events again, each event once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loadonce.operators.load import append, create_table
from loadonce.plans.words import DEMO_UNITS
from loadonce.sources.databases import Database
from loadonce.streaming.attempts import file_stream, stream_id

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def row_digest(schema: T.StructType) -> Column:
    """Digest that rows share if they are equal in every column: nulls equal each other, NaN equals NaN, and 0 equals -0."""
    values = [F.col(f"`{f.name}`") + F.lit(0.0) if isinstance(f.dataType, (T.FloatType, T.DoubleType)) else F.col(f"`{f.name}`") for f in schema]
    return F.unhex(F.sha2(F.to_json(F.array(*[value.cast("string") for value in values])), 256))


def load_distinct_events(spark: SparkSession, source: str, schema: T.StructType, url: str | Database, table: str, checkpoint: str,
                         files_per_batch: int | None = None) -> StreamingQuery:
    """Start (or resume) a stream that loads event files of scalar columns into ``table``, equal rows once however far apart they arrive.

    The query's state has a digest of every event so far, since a repeat may come at any time. It is kept on the executors'
    disks and in the checkpoint, so a batch costs what it holds, not what came before it. Each micro-batch is a guarded job
    that a replay after a crash repeats, so nothing is stored twice.
    """
    create_table(url, table, schema)

    def load(batch: DataFrame, batch_id: int) -> None:
        kept = batch.withColumn("unit of the event", F.xxhash64("digest of the event")).drop("digest of the event").persist()
        try:
            append(kept, url, table, guard="ledger", job_id=f"{stream_id(spark, checkpoint)}-{batch_id}", units=DEMO_UNITS,
                   unit_column="unit of the event")
        finally:
            kept.unpersist()

    events = file_stream(spark, source, schema, files_per_batch).withColumn("digest of the event", row_digest(schema))
    query = (events.dropDuplicates(["digest of the event"]).writeStream.foreachBatch(load)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        return query.start()  # takes over the session's settings as they are now
    finally:
        spark.conf.set(STATE_STORE, before)


# --- reference SQL (DuckDB, tables registered as views under their names) ----

DISTINCT_EVENTS_SQL = "SELECT DISTINCT * FROM events"
