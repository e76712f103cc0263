"""Reports over the task-attempt log that executors write while loading units.

The log has one row per attempt at one unit of one load request, with about 1%
of rows logged twice and some logged late.  Every report first reduces it to
distinct attempts ``(run_id, unit_id, attempt)``.

Plan shape: the log is hash-partitioned once on ``run_id``.  That single
exchange satisfies the de-duplication on ``(run_id, unit_id, attempt)``, the
per-unit grouping on ``(run_id, unit_id)`` and the join with the requests on
``run_id``, so Spark adds no further shuffle for them.  ``run_id`` is never a
hot key (a request has at most units x attempts rows); ``target`` is, with
about a fifth of all jobs, so per-target work is either a partial aggregate
(combined map-side) or salted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadonce.functions.text import error_class, fold, redact_passwords
from loadonce.sources import tables

ATTEMPT_KEY = ["run_id", "unit_id", "attempt"]
ATTEMPT_COLUMNS = ["run_id", "unit_id", "attempt", "executor_id", "host", "started_at", "ended_at", "rows_sent",
                   "batches", "outcome", "error", "logged_at"]
# Salt buckets for per-target top-k; bounds one task's share of a hot target.
TOPK_SALT = 64


def distinct_attempts(attempts: DataFrame, where: str | None = None) -> DataFrame:
    """One row per ``(run_id, unit_id, attempt)`` among the attempts that meet ``where``.

    Copies are equal in every column, so the condition can go first: the scan
    then skips what no report row needs and less is shuffled.
    """
    if where is not None:
        attempts = attempts.where(where)
    return attempts.repartition("run_id").dropDuplicates(ATTEMPT_KEY)


def requests(runs: DataFrame, columns: list[str]) -> DataFrame:
    """Load requests once per ``run_id`` (a request logged twice is one request)."""
    return runs.select("run_id", *columns).dropDuplicates(["run_id"])


def is_outcome(name: str) -> Column:
    return F.coalesce(F.col("outcome") == name, F.lit(False))


#: Attempts that committed, in the form that a Parquet scan can filter by; and those whose end was logged too.
COMMITTED = "outcome = 'committed'"
COMMITTED_AND_ENDED = "outcome = 'committed' AND ended_at IS NOT NULL"


def duration_ms(start: str = "started_at", end: str = "ended_at") -> Column:
    """Milliseconds between two timestamps, as a double (microsecond precision kept)."""
    return (F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))) / F.lit(1000.0)


def committed_durations(runs: DataFrame, attempts: DataFrame) -> DataFrame:
    """Committed, ended attempts with their request's target as given and ``duration_ms``."""
    att = distinct_attempts(attempts, COMMITTED_AND_ENDED).withColumn("duration_ms", duration_ms())
    return att.join(requests(runs, ["target"]), "run_id")


# --- cleaning ---------------------------------------------------------------


def clean_attempt_log(attempts: DataFrame) -> DataFrame:
    return distinct_attempts(attempts.select(*ATTEMPT_COLUMNS))


def attempt_log_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The attempt log with each attempt once, late rows kept, written as a table."""
    clean = clean_attempt_log(tables.read(spark, data_dir, "unit_attempts", ATTEMPT_COLUMNS))
    return tables.write_table(spark, clean, "attempt_log_clean")


# --- per request --------------------------------------------------------------


def summarise_runs(runs: DataFrame, attempts: DataFrame) -> DataFrame:
    committed = is_outcome("committed")
    per_unit = (distinct_attempts(attempts).groupBy("run_id", "unit_id").agg(
        F.max(committed.cast("int")).alias("c"),
        F.max(is_outcome("duplicate").cast("int")).alias("d"),
        F.max(is_outcome("failed").cast("int")).alias("f"),
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("attempt") > 0, 1)).alias("r"),
        F.count(F.when(F.col("outcome").isNull(), 1)).alias("l"),
        F.sum(F.when(committed, F.col("rows_sent"))).alias("rows")))
    per_run = per_unit.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("units_attempted"),
        F.sum("c").cast("bigint").alias("units_committed"),
        F.count(F.when((F.col("d") == 1) & (F.col("c") == 0), 1)).alias("units_skipped"),
        F.sum("f").cast("bigint").alias("units_failed"),
        F.sum("n").alias("attempts"),
        F.sum("r").alias("retries"),
        F.sum("l").alias("lost"),
        F.sum("rows").alias("rows_committed"))
    counts = ["units_attempted", "units_committed", "units_skipped", "units_failed", "attempts", "retries", "lost",
              "rows_committed"]
    out = runs.select("run_id").distinct().join(per_run, "run_id", "left")
    return out.select("run_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load request: units attempted, committed, skipped, failed; attempts, retries, lost, rows stored."""
    return summarise_runs(tables.read(spark, data_dir, "load_runs", ["run_id"]),
                          tables.read(spark, data_dir, "unit_attempts", ATTEMPT_COLUMNS))


def throughput(attempts: DataFrame) -> DataFrame:
    att = distinct_attempts(attempts, COMMITTED_AND_ENDED)
    per_run = att.groupBy("run_id").agg(
        F.coalesce(F.sum("rows_sent"), F.lit(0)).cast("bigint").alias("rows_committed"),
        ((F.unix_micros(F.max("ended_at")) - F.unix_micros(F.min("started_at"))) / F.lit(1e6)).alias("wall_seconds"))
    return per_run.withColumn(
        "rows_per_second",
        F.when(F.col("wall_seconds") != 0, F.col("rows_committed") / F.col("wall_seconds")))


def run_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows committed per second of wall time, per load request."""
    return throughput(tables.read(spark, data_dir, "unit_attempts", ATTEMPT_COLUMNS))


def double_stores(runs: DataFrame, attempts: DataFrame) -> DataFrame:
    """Units of unguarded requests committed more than once and the extra rows stored."""
    guard = fold(F.col("guard"))
    unguarded = requests(runs, ["target", "guard"]).where(F.col("guard").isNull() | (guard == "none"))
    att = distinct_attempts(attempts, COMMITTED)
    first = F.min(F.struct(F.col("ended_at"), F.col("attempt"), F.coalesce(F.col("rows_sent"), F.lit(0))
                           .alias("rows")))
    per_unit = att.groupBy("run_id", "unit_id").agg(
        F.count(F.lit(1)).alias("commits"),
        F.coalesce(F.sum("rows_sent"), F.lit(0)).alias("total"),
        first.alias("first"))
    out = per_unit.where(F.col("commits") > 1).join(unguarded.select("run_id", "target"), "run_id")
    return out.select("run_id", "unit_id", "target", "commits",
                      (F.col("total") - F.col("first.rows")).cast("bigint").alias("extra_rows"))


def double_stored_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units of unguarded requests committed more than once, with the extra rows that stored."""
    return double_stores(tables.read(spark, data_dir, "load_runs", ["run_id", "target", "guard"]),
                         tables.read(spark, data_dir, "unit_attempts", ATTEMPT_COLUMNS))


# --- per target -------------------------------------------------------------


def duration_stats(runs: DataFrame, attempts: DataFrame) -> DataFrame:
    """Count, lower median and maximum of committed attempt durations per target.

    Durations are counted per value, then per second. Running totals over a
    target's seconds show which second holds the middle attempt, and only the
    durations in that second (at most a million different ones, as timestamps
    have microseconds) are ranked. No task holds a whole target.
    """
    values = committed_durations(runs, attempts).groupBy("target", "duration_ms").agg(F.count(F.lit(1)).alias("n"))
    values = values.withColumn("second", F.floor(F.col("duration_ms") / 1000))
    seconds = values.groupBy("target", "second").agg(F.sum("n").alias("n"), F.max("duration_ms").alias("longest"))
    of_target = Window.partitionBy("target")
    seconds = seconds.select(
        "target", "second", F.sum("n").over(of_target.orderBy("second")).alias("upto"), F.col("n").alias("inside"),
        F.sum("n").over(of_target).alias("n_attempts"), F.max("longest").over(of_target).alias("max_ms"))
    middle = F.ceil(F.col("n_attempts") / 2)
    seconds = seconds.where((F.col("upto") >= middle) & (F.col("upto") - F.col("inside") < middle))
    ranked = values.join(seconds, ["target", "second"]).withColumn(
        "rank", F.col("upto") - F.col("inside") + F.sum("n").over(of_target.orderBy("duration_ms")))
    return ranked.where(F.col("rank") >= middle).groupBy("target").agg(
        F.first("n_attempts").alias("n_attempts"), F.min("duration_ms").alias("median_ms"), F.first("max_ms").alias("max_ms"))


def unit_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target: committed unit attempts, exact median and maximum duration in milliseconds."""
    return duration_stats(tables.read(spark, data_dir, "load_runs", ["run_id", "target"]),
                          tables.read(spark, data_dir, "unit_attempts", ATTEMPT_COLUMNS))


def duration_quantiles(runs: DataFrame, attempts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th duration percentiles per target (rank error below 1/accuracy)."""
    att = committed_durations(runs, attempts)
    q = F.percentile_approx("duration_ms", [0.5, 0.9, 0.99], accuracy)
    out = att.groupBy("target").agg(F.count(F.lit(1)).alias("n_attempts"), q.alias("q"))
    return out.select("target", "n_attempts", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p90_ms"),
                      F.col("q")[2].alias("p99_ms"))


def approx_unit_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target: approximate p50, p90 and p99 of committed unit-attempt durations."""
    return duration_quantiles(tables.read(spark, data_dir, "load_runs", ["run_id", "target"]),
                              tables.read(spark, data_dir, "unit_attempts", ATTEMPT_COLUMNS))


def top_per_group(df: DataFrame, group: str, order: list[Column], k: int, salt_of: Column) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, ranked 1..k.

    Two rounds: the top ``k`` within each (group, salt) bucket, then the top
    ``k`` among those survivors.  A hot group is spread over ``TOPK_SALT``
    tasks and the final round sees at most ``k * TOPK_SALT`` rows per group.
    """
    salted = df.withColumn("_salt", F.pmod(salt_of, F.lit(TOPK_SALT)))
    w1 = Window.partitionBy(group, "_salt").orderBy(*order)
    local = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(group).orderBy(*order)
    return local.withColumn("rank", F.row_number().over(w2)).where(F.col("rank") <= k)


def slowest(runs: DataFrame, attempts: DataFrame, k: int = 20) -> DataFrame:
    att = committed_durations(runs, attempts)
    order = [F.col("duration_ms").desc(), F.col("run_id"), F.col("unit_id"), F.col("attempt")]
    top = top_per_group(att, "target", order, k, F.xxhash64("run_id", "unit_id", "attempt"))
    return top.select("target", F.col("rank").cast("int"), "run_id", "unit_id", "attempt", "duration_ms", "rows_sent")


def slowest_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target, the 20 slowest committed unit attempts."""
    return slowest(tables.read(spark, data_dir, "load_runs", ["run_id", "target"]),
                   tables.read(spark, data_dir, "unit_attempts", ATTEMPT_COLUMNS))


def retry_histogram(runs: DataFrame, attempts: DataFrame) -> DataFrame:
    per_unit = distinct_attempts(attempts).groupBy("run_id", "unit_id").agg(F.count(F.lit(1)).alias("tries"))
    per_unit = per_unit.join(requests(runs, ["target"]), "run_id")
    return per_unit.groupBy("target", "tries").agg(F.count(F.lit(1)).alias("units"))


def unit_retry_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target, how many units took one, two, ... attempts."""
    return retry_histogram(tables.read(spark, data_dir, "load_runs", ["run_id", "target"]),
                           tables.read(spark, data_dir, "unit_attempts", ATTEMPT_COLUMNS))


def peak_concurrency(runs: DataFrame, attempts: DataFrame, bucket_seconds: int = 600) -> DataFrame:
    """Largest number of attempts open at one instant per target, and when it was first reached.

    A sweep over +1 (start) and -1 (end) events.  Events are first summed per
    (target, instant), then the running total is computed as a two-level prefix
    sum: within (target, time bucket) windows, plus the totals of the earlier
    buckets of the target.  No task ever holds a whole target.
    """
    att = distinct_attempts(attempts, "ended_at IS NOT NULL")
    att = att.join(requests(runs, ["target"]).withColumn("target", fold(F.col("target"))), "run_id")
    events = att.select("target", F.explode(F.array(
        F.struct(F.unix_micros("started_at").alias("t"), F.lit(1).alias("d")),
        F.struct(F.unix_micros("ended_at").alias("t"), F.lit(-1).alias("d")))).alias("e"))
    bucket_micros = bucket_seconds * 1_000_000
    net = (events.groupBy("target", F.col("e.t").alias("t")).agg(F.sum("e.d").alias("d"))
           .withColumn("b", F.floor(F.col("t") / F.lit(bucket_micros))))
    local = net.withColumn("run", F.sum("d").over(Window.partitionBy("target", "b").orderBy("t")))
    totals = net.groupBy("target", "b").agg(F.sum("d").alias("bt"))
    offsets = totals.withColumn(
        "off", F.coalesce(F.sum("bt").over(Window.partitionBy("target").orderBy("b")
                                           .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    level = local.join(offsets.select("target", "b", "off"), ["target", "b"]).withColumn(
        "open", F.col("run") + F.col("off"))
    best = level.groupBy("target").agg(F.max("open").alias("peak"),
                                       F.min(F.struct(-F.col("open"), F.col("t"))).alias("first"))
    return best.select("target", F.col("peak").cast("bigint"),
                       F.when(F.col("peak") > 0, F.timestamp_micros(F.col("first.t"))).alias("first_peak_at"))


def peak_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target, the most unit attempts writing at one instant (each holds one connection)."""
    return peak_concurrency(tables.read(spark, data_dir, "load_runs", ["run_id", "target"]),
                            tables.read(spark, data_dir, "unit_attempts", ATTEMPT_COLUMNS))


# --- errors and hosts ---------------------------------------------------------


def classify_errors(attempts: DataFrame) -> DataFrame:
    att = distinct_attempts(attempts, "error IS NOT NULL").withColumn("error_class", error_class(F.col("error")))
    return att.groupBy("error_class").agg(
        F.count(F.lit(1)).alias("n_attempts"), F.countDistinct("run_id").alias("n_runs"),
        F.min("started_at").alias("first_seen"), F.max("started_at").alias("last_seen"))


def error_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed attempts grouped by the error class on the first line of their error text."""
    return classify_errors(tables.read(spark, data_dir, "unit_attempts", ATTEMPT_COLUMNS))


def redacted_errors(attempts: DataFrame) -> DataFrame:
    att = distinct_attempts(attempts, "error IS NOT NULL")
    return att.select(*ATTEMPT_KEY, redact_passwords(F.col("error")).alias("error_redacted"))


def redact_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged error texts with every password value masked, written as a table."""
    redacted = redacted_errors(tables.read(spark, data_dir, "unit_attempts", ATTEMPT_COLUMNS))
    return tables.write_table(spark, redacted, "redacted_errors")


def host_failures(attempts: DataFrame) -> DataFrame:
    failed = F.col("outcome").isNull() | F.col("outcome").isin("rolled_back", "failed")
    out = distinct_attempts(attempts).groupBy("host").agg(
        F.count(F.lit(1)).alias("attempts"), F.count(F.when(failed, 1)).alias("failures"))
    return out.withColumn("failure_rate", F.col("failures") / F.col("attempts"))


def host_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per executor host: attempts, failed/rolled back/lost attempts, and their share."""
    return host_failures(tables.read(spark, data_dir, "unit_attempts", ATTEMPT_COLUMNS))


def late_logs(attempts: DataFrame, min_delay_seconds: float = 3600.0) -> DataFrame:
    att = distinct_attempts(attempts)
    ref = F.coalesce(F.col("ended_at"), F.col("started_at"))
    delay = (F.unix_micros(F.col("logged_at")) - F.unix_micros(ref)) / F.lit(1e6)
    return att.select(*ATTEMPT_KEY, delay.alias("delay_seconds")).where(F.col("delay_seconds") > min_delay_seconds)


def late_attempt_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt log rows that arrived more than an hour after the attempt ended."""
    return late_logs(tables.read(spark, data_dir, "unit_attempts", ATTEMPT_COLUMNS))


def row_totals(targets: DataFrame, runs: DataFrame, attempts: DataFrame) -> DataFrame:
    """Committed attempts, rows and jobs per registered target (unmatched attempts on a null target)."""
    att = distinct_attempts(attempts, COMMITTED).select("run_id", "rows_sent")
    att = att.join(requests(runs, ["target", "job_id"]), "run_id", "left")
    reg = targets.select(F.col("target").alias("registered"), fold(F.col("target")).alias("key"))
    att = att.join(reg, fold(F.col("target")) == F.col("key"), "left")
    per = att.groupBy("registered").agg(
        F.count(F.lit(1)).alias("committed"),
        F.coalesce(F.sum("rows_sent"), F.lit(0)).cast("bigint").alias("rows"),
        F.countDistinct("target", "job_id").alias("jobs"))
    everyone = targets.select(F.col("target").alias("registered"))
    out = everyone.join(per, "registered", "full")
    return out.select(F.col("registered").alias("target"),
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("committed", "rows", "jobs")])


def target_row_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registered target, the rows its table should hold according to the attempt log."""
    return row_totals(tables.read(spark, data_dir, "load_targets", ["target"]),
                      tables.read(spark, data_dir, "load_runs", ["run_id", "target", "job_id"]),
                      tables.read(spark, data_dir, "unit_attempts", ATTEMPT_COLUMNS))


# --- reference SQL (DuckDB, tables registered as views under their names) ----

_ATTEMPTS = "(SELECT DISTINCT * FROM unit_attempts)"
_REQUESTS = "(SELECT DISTINCT ON (run_id) * FROM load_runs)"
_DURATIONS = f"""(SELECT r.target, a.*, (epoch_us(a.ended_at) - epoch_us(a.started_at)) / 1000.0 AS duration_ms
  FROM {_ATTEMPTS} a JOIN {_REQUESTS} r USING (run_id)
  WHERE a.outcome = 'committed' AND a.ended_at IS NOT NULL)"""

ATTEMPT_LOG_CLEAN_SQL = f"SELECT {', '.join(ATTEMPT_COLUMNS)} FROM {_ATTEMPTS}"
RUN_REPORT_SQL = f"""
WITH a AS {_ATTEMPTS},
u AS (SELECT run_id, unit_id, bool_or(outcome = 'committed') AS c, bool_or(outcome = 'duplicate') AS d,
             bool_or(outcome = 'failed') AS f FROM a GROUP BY ALL),
per AS (SELECT run_id, count(*) AS units_attempted, count(*) FILTER (WHERE c) AS units_committed,
               count(*) FILTER (WHERE d AND NOT coalesce(c, false)) AS units_skipped,
               count(*) FILTER (WHERE f) AS units_failed FROM u GROUP BY run_id),
att AS (SELECT run_id, count(*) AS attempts, count(*) FILTER (WHERE attempt > 0) AS retries,
               count(*) FILTER (WHERE outcome IS NULL) AS lost,
               CAST(coalesce(sum(rows_sent) FILTER (WHERE outcome = 'committed'), 0) AS BIGINT) AS rows_committed
        FROM a GROUP BY run_id)
SELECT r.run_id, coalesce(units_attempted, 0) AS units_attempted, coalesce(units_committed, 0) AS units_committed,
       coalesce(units_skipped, 0) AS units_skipped, coalesce(units_failed, 0) AS units_failed,
       coalesce(attempts, 0) AS attempts, coalesce(retries, 0) AS retries, coalesce(lost, 0) AS lost,
       coalesce(rows_committed, 0) AS rows_committed
FROM (SELECT DISTINCT run_id FROM load_runs) r LEFT JOIN per USING (run_id) LEFT JOIN att USING (run_id)"""
DOUBLE_STORED_UNITS_SQL = f"""
WITH c AS (SELECT a.*, r.target FROM {_ATTEMPTS} a JOIN {_REQUESTS} r USING (run_id)
           WHERE a.outcome = 'committed' AND (r.guard IS NULL OR lower(trim(r.guard)) = 'none'))
SELECT run_id, unit_id, any_value(target) AS target, count(*) AS commits,
       CAST(coalesce(sum(rows_sent), 0) - coalesce(arg_min(rows_sent, (ended_at, attempt)), 0) AS BIGINT) AS extra_rows
FROM c GROUP BY run_id, unit_id HAVING count(*) > 1"""
UNIT_DURATION_STATS_SQL = f"""
WITH d AS (SELECT target, duration_ms, row_number() OVER (PARTITION BY target ORDER BY duration_ms) AS rk,
                  count(*) OVER (PARTITION BY target) AS n FROM {_DURATIONS})
SELECT target, any_value(n) AS n_attempts, min(duration_ms) FILTER (WHERE rk >= ceil(n * 0.5)) AS median_ms,
       max(duration_ms) AS max_ms FROM d GROUP BY target"""
SLOWEST_UNITS_SQL = f"""
SELECT * FROM (SELECT target, CAST(row_number() OVER (PARTITION BY target
                 ORDER BY duration_ms DESC, run_id, unit_id, attempt) AS INTEGER) AS rank,
               run_id, unit_id, attempt, duration_ms, rows_sent FROM {_DURATIONS}) WHERE rank <= 20"""
RUN_THROUGHPUT_SQL = f"""
SELECT run_id, CAST(coalesce(sum(rows_sent), 0) AS BIGINT) AS rows_committed,
       (epoch_us(max(ended_at)) - epoch_us(min(started_at))) / 1e6 AS wall_seconds,
       CASE WHEN max(ended_at) <> min(started_at)
            THEN coalesce(sum(rows_sent), 0) / ((epoch_us(max(ended_at)) - epoch_us(min(started_at))) / 1e6) END
         AS rows_per_second
FROM {_ATTEMPTS} WHERE outcome = 'committed' AND ended_at IS NOT NULL GROUP BY run_id"""
UNIT_RETRY_HISTOGRAM_SQL = f"""
SELECT target, tries, count(*) AS units FROM (
  SELECT r.target, a.run_id, a.unit_id, count(*) AS tries FROM {_ATTEMPTS} a JOIN {_REQUESTS} r USING (run_id)
  GROUP BY ALL) GROUP BY target, tries"""
PEAK_CONNECTIONS_SQL = f"""
WITH a AS (SELECT lower(regexp_replace(r.target, '^\\s+|\\s+$', '', 'g')) AS target, a.started_at, a.ended_at
           FROM {_ATTEMPTS} a JOIN {_REQUESTS} r USING (run_id) WHERE a.ended_at IS NOT NULL),
e AS (SELECT target, started_at AS t, 1 AS d FROM a UNION ALL SELECT target, ended_at AS t, -1 AS d FROM a),
n AS (SELECT target, t, sum(d) AS d FROM e GROUP BY target, t),
o AS (SELECT target, t, sum(d) OVER (PARTITION BY target ORDER BY t) AS open FROM n)
SELECT target, CAST(max(open) AS BIGINT) AS peak,
       CASE WHEN max(open) > 0 THEN arg_min(t, (-open, t)) END AS first_peak_at FROM o GROUP BY target"""
ERROR_CLASSES_SQL = f"""
SELECT regexp_replace(split_part(regexp_extract(error, '^[^\\r\\n]*'), ':', 1), '^\\s+|\\s+$', '', 'g') AS error_class,
       count(*) AS n_attempts, count(DISTINCT run_id) AS n_runs, min(started_at) AS first_seen,
       max(started_at) AS last_seen
FROM {_ATTEMPTS} WHERE error IS NOT NULL GROUP BY 1"""
REDACT_ERRORS_SQL = f"""
SELECT run_id, unit_id, attempt, regexp_replace(error, '(?i)(password=)[^&;\\s]*', '\\1***', 'g') AS error_redacted
FROM {_ATTEMPTS} WHERE error IS NOT NULL"""
HOST_FAILURE_RATES_SQL = f"""
SELECT host, count(*) AS attempts,
       count(*) FILTER (WHERE outcome IS NULL OR outcome IN ('rolled_back', 'failed')) AS failures,
       count(*) FILTER (WHERE outcome IS NULL OR outcome IN ('rolled_back', 'failed')) / count(*) AS failure_rate
FROM {_ATTEMPTS} GROUP BY host"""
LATE_ATTEMPT_LOGS_SQL = f"""
SELECT run_id, unit_id, attempt,
       (epoch_us(logged_at) - epoch_us(coalesce(ended_at, started_at))) / 1e6 AS delay_seconds
FROM {_ATTEMPTS} WHERE (epoch_us(logged_at) - epoch_us(coalesce(ended_at, started_at))) / 1e6 > 3600"""
TARGET_ROW_TOTALS_SQL = f"""
WITH c AS (SELECT a.rows_sent, r.target AS given, r.job_id, t.target AS registered
           FROM {_ATTEMPTS} a LEFT JOIN {_REQUESTS} r USING (run_id)
           LEFT JOIN load_targets t ON lower(regexp_replace(t.target, '^\\s+|\\s+$', '', 'g'))
                                     = lower(regexp_replace(r.target, '^\\s+|\\s+$', '', 'g'))
           WHERE a.outcome = 'committed'),
per AS (SELECT registered, count(*) AS committed, CAST(coalesce(sum(rows_sent), 0) AS BIGINT) AS rows,
               count(DISTINCT (given, job_id)) FILTER (WHERE given IS NOT NULL AND job_id IS NOT NULL) AS jobs
        FROM c GROUP BY registered)
SELECT t.target, coalesce(committed, 0) AS committed, coalesce(rows, 0) AS rows, coalesce(jobs, 0) AS jobs
FROM load_targets t LEFT JOIN per ON per.registered = t.target
UNION ALL SELECT NULL, committed, rows, jobs FROM per WHERE registered IS NULL"""
