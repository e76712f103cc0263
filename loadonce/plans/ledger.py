"""Reports and maintenance jobs over load requests and the marker ledger.

A guarded *job* is ``(target, job_id)`` exactly as the request spelled it; its
first request (earliest ``requested_at``, then smallest ``run_id``) pins the unit
count and layout that every rerun must repeat.

Plan shape: requests are reduced to one row per ``run_id``, then to one row per
job with a partial aggregate (``min`` of a struct), so a target holding a large
share of all jobs is combined map-side before the shuffle.  Joins between jobs,
markers and attempts are keyed on ``(target, job_id[, unit_id])``, which spreads
a hot target over many tasks.  The registered-target list has a fixed size and
is joined on a folded name; Spark broadcasts it only when its measured size is
under ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadonce.functions.text import fold, has_password, redact_passwords, strip
from loadonce.plans.attempt_log import ATTEMPT_COLUMNS, COMMITTED, distinct_attempts
from loadonce.sources import tables

JOB_KEY = ["target", "job_id"]
MARKER_KEY = ["target", "job_id", "unit_id"]
MARKER_COLUMNS = ["target", "job_id", "unit_id", "row_count", "committed_at"]
LEVELS = ["NONE", "READ_UNCOMMITTED", "READ_COMMITTED", "REPEATABLE_READ", "SERIALIZABLE"]
# Target of the earlier sink's demo load, to which its legacy markers belong.
LEGACY_TARGET = "warehouse.public.words"


def guarded_requests(runs: DataFrame) -> DataFrame:
    """Requests (once per ``run_id``) whose guard, trimmed and lower-cased, is ``ledger``."""
    return runs.dropDuplicates(["run_id"]).where(fold(F.col("guard")) == "ledger")


def pinned_jobs(runs: DataFrame) -> DataFrame:
    """One row per guarded job: pinned ``units`` from its first request and its number of requests."""
    first = F.min(F.struct("requested_at", "run_id", "units")).alias("first")
    jobs = guarded_requests(runs).groupBy(*JOB_KEY).agg(first, F.count(F.lit(1)).alias("requests"))
    return jobs.select(*JOB_KEY, F.col("first.units").alias("units"), "requests")


def in_range(unit: Column, units: Column) -> Column:
    return (unit >= 0) & (unit < units)


# --- job completeness ---------------------------------------------------------


def status_of_jobs(runs: DataFrame, ledger: DataFrame) -> DataFrame:
    jobs = pinned_jobs(runs)
    markers = (ledger.join(jobs.select(*JOB_KEY, "units"), JOB_KEY)
               .where(in_range(F.col("unit_id"), F.col("units")))
               .groupBy(*JOB_KEY).agg(F.count(F.lit(1)).alias("markers"),
                                      F.sum("row_count").alias("rows_committed"),
                                      F.max("committed_at").alias("last_commit")))
    out = jobs.join(markers, JOB_KEY, "left")
    n = F.coalesce(F.col("markers"), F.lit(0))
    return out.select(*JOB_KEY, F.col("units").cast("int"), F.col("requests").cast("bigint"),
                      n.cast("bigint").alias("markers"), F.col("rows_committed").cast("bigint"),
                      (n == F.col("units")).alias("complete"), "last_commit")


def job_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ledger-guarded job: pinned units, requests, markers in range, rows, completeness, last commit."""
    return status_of_jobs(tables.read(spark, data_dir, "load_runs"),
                          tables.read(spark, data_dir, "load_ledger", MARKER_COLUMNS))


def units_to_load(runs: DataFrame, ledger: DataFrame) -> DataFrame:
    jobs = pinned_jobs(runs).where(F.col("units") > 0)
    wanted = jobs.select(*JOB_KEY, F.explode(F.sequence(F.lit(0), F.col("units") - 1)).alias("unit_id"))
    return wanted.join(ledger.select(*MARKER_KEY), MARKER_KEY, "left_anti").select(
        *JOB_KEY, F.col("unit_id").cast("int"))


def missing_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """The resume list: units of guarded jobs that have no marker yet, written to the shared folder."""
    out = units_to_load(tables.read(spark, data_dir, "load_runs"),
                        tables.read(spark, data_dir, "load_ledger", MARKER_COLUMNS))
    return tables.write_table(spark, out, "missing_units")


def backlog(runs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per incomplete guarded job: units still to load and the rows they are likely to hold.

    ``est_rows_left`` is the missing units times the mean row count of the job's
    committed units (null when none has a count yet).
    """
    status = status_of_jobs(runs, ledger).where(~F.col("complete"))
    counted = (ledger.join(pinned_jobs(runs).select(*JOB_KEY, "units"), JOB_KEY)
               .where(in_range(F.col("unit_id"), F.col("units")) & F.col("row_count").isNotNull())
               .groupBy(*JOB_KEY).agg(F.avg("row_count").alias("mean_unit_rows")))
    out = status.join(counted, JOB_KEY, "left")
    left = (F.col("units") - F.col("markers")).cast("bigint")
    return out.select(*JOB_KEY, "units", "markers", left.alias("units_left"), "mean_unit_rows",
                      F.round(left * F.col("mean_unit_rows")).cast("bigint").alias("est_rows_left"), "last_commit")


def resume_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incomplete guarded jobs with the units and estimated rows a resume still has to load."""
    return backlog(tables.read(spark, data_dir, "load_runs"),
                   tables.read(spark, data_dir, "load_ledger", MARKER_COLUMNS))


def strays(runs: DataFrame, ledger: DataFrame) -> DataFrame:
    jobs = pinned_jobs(runs).select(*JOB_KEY, "units", F.lit(True).alias("known"))
    out = ledger.join(jobs, JOB_KEY, "left")
    reason = (F.when(F.col("known").isNull(), "no_request")
              .when(~in_range(F.col("unit_id"), F.col("units")), "out_of_range"))
    return out.select(*MARKER_KEY, "row_count", reason.alias("reason")).where(F.col("reason").isNotNull())


def stray_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger markers that belong to no guarded request or lie outside their job's pinned unit range."""
    return strays(tables.read(spark, data_dir, "load_runs"),
                  tables.read(spark, data_dir, "load_ledger", MARKER_COLUMNS))


def conflicts(runs: DataFrame) -> DataFrame:
    given = runs.where(F.col("job_id_given")).dropDuplicates(["run_id"])
    first = given.groupBy(*JOB_KEY).agg(F.min(F.struct("requested_at", "run_id", "units", "layout")).alias("f"))
    out = given.join(first, JOB_KEY).where(F.col("run_id") != F.col("f.run_id"))
    differs = ~F.col("units").eqNullSafe(F.col("f.units")) | ~F.col("layout").eqNullSafe(F.col("f.layout"))
    return out.where(differs).select("run_id", *JOB_KEY, "units", "layout",
                                     F.col("f.units").alias("pinned_units"), F.col("f.layout").alias("pinned_layout"))


def layout_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun requests whose unit count or layout differs from what their job's first request pinned."""
    return conflicts(tables.read(spark, data_dir, "load_runs"))


# --- request options ----------------------------------------------------------


def check_options(runs: DataFrame) -> DataFrame:
    """Normalised options and the named problems of each request (``valid`` when there are none)."""
    runs = runs.dropDuplicates(["run_id"])
    iso = F.coalesce(F.upper(strip(F.col("isolation"))), F.lit("READ_UNCOMMITTED"))
    iso_ok = iso.isin(*LEVELS)
    size = F.coalesce(F.col("batchsize"), F.lit(1000))
    size_ok = size >= 1
    dup = F.coalesce(F.lower(strip(F.col("on_duplicate"))), F.lit("skip"))
    dup_ok = dup.isin("skip", "error")
    guard = F.coalesce(strip(F.col("guard")), F.lit("none"))
    guard_l = F.lower(guard)
    custom = guard.rlike(r"^(?i:custom):[A-Za-z_][A-Za-z0-9_.]*:[A-Za-z_][A-Za-z0-9_]*$")
    guard_ok = guard_l.isin("none", "ledger") | custom
    guard_n = F.when(guard_l.isin("none", "ledger"), guard_l).when(
        custom, F.concat(F.lit("custom:"), F.substring_index(guard, ":", -2)))
    problems = F.array_compact(F.array(
        F.when(~iso_ok, F.lit("bad_isolation")),
        F.when(~size_ok, F.lit("bad_batchsize")),
        F.when(~dup_ok, F.lit("bad_on_duplicate")),
        F.when(~guard_ok, F.lit("bad_guard")),
        F.when(guard_ok & (guard_l != "none") & iso_ok & (iso == "NONE"), F.lit("guard_without_transaction")),
        F.when(guard_ok & (guard_l == "none") & F.coalesce(F.col("job_id_given"), F.lit(False)),
               F.lit("job_id_without_guard"))))
    return runs.select(
        "run_id", F.when(iso_ok, iso).alias("isolation"), F.when(size_ok, size).cast("int").alias("batchsize"),
        F.when(dup_ok, dup).alias("on_duplicate"), guard_n.alias("guard"),
        F.array_sort(problems).alias("problems"), (F.size(problems) == 0).alias("valid"))


def run_option_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated, normalised options per request; invalid requests are also written to a quarantine table."""
    checked = check_options(tables.read(spark, data_dir, "load_runs"))
    out = tables.write_table(spark, checked, "run_option_check")
    tables.write_table(spark, out.where(~F.col("valid")), "run_option_quarantine")
    return out


# --- ledger maintenance -------------------------------------------------------


def merge_markers(ledger: DataFrame, new: DataFrame) -> DataFrame:
    """Insert markers whose key the ledger lacks; existing markers stay as they are."""
    fresh = new.join(ledger.select(*MARKER_KEY), MARKER_KEY, "left_anti")
    return ledger.select(*MARKER_COLUMNS).unionByName(fresh.select(*MARKER_COLUMNS))


def committed_markers(runs: DataFrame, attempts: DataFrame) -> DataFrame:
    """One marker per unit committed by a guarded request, from its earliest committed attempt."""
    att = distinct_attempts(attempts, COMMITTED)
    att = att.join(guarded_requests(runs).select("run_id", *JOB_KEY), "run_id")
    first = F.min(F.struct("ended_at", "run_id", "attempt", "rows_sent")).alias("f")
    per = att.groupBy(*MARKER_KEY).agg(first)
    return per.select(*MARKER_KEY, F.col("f.rows_sent").alias("row_count"), F.col("f.ended_at").alias("committed_at"))


def ledger_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger after adding a marker for every committed unit of a guarded request that lacks one."""
    runs = tables.read(spark, data_dir, "load_runs")
    attempts = tables.read(spark, data_dir, "unit_attempts", ATTEMPT_COLUMNS)
    ledger = tables.read(spark, data_dir, "load_ledger", MARKER_COLUMNS)
    return tables.write_table(spark, merge_markers(ledger, committed_markers(runs, attempts)), "load_ledger")


def mismatches(runs: DataFrame, attempts: DataFrame, ledger: DataFrame) -> DataFrame:
    done = committed_markers(runs, attempts).select(*MARKER_KEY, F.col("row_count").alias("attempt_rows"))
    marks = ledger.select(*MARKER_KEY, F.col("row_count").alias("marker_rows"), F.lit(True).alias("_m"))
    both = marks.join(done.withColumn("_a", F.lit(True)), MARKER_KEY, "full")
    issue = (F.when(F.col("_a").isNull(), "marker_without_attempt")
             .when(F.col("_m").isNull(), "attempt_without_marker")
             .when(F.col("marker_rows").isNotNull() & ~F.col("marker_rows").eqNullSafe(F.col("attempt_rows")),
                   "count_differs"))
    return both.select(*MARKER_KEY, "marker_rows", "attempt_rows", issue.alias("issue")).where(
        F.col("issue").isNotNull())


def marker_attempt_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every disagreement between ledger markers and committed attempts of guarded requests."""
    return mismatches(tables.read(spark, data_dir, "load_runs"),
                      tables.read(spark, data_dir, "unit_attempts", ATTEMPT_COLUMNS),
                      tables.read(spark, data_dir, "load_ledger", MARKER_COLUMNS))


def skew_of_jobs(ledger: DataFrame) -> DataFrame:
    per = ledger.where(F.col("row_count").isNotNull()).groupBy(*JOB_KEY).agg(
        F.count(F.lit(1)).alias("markers"), F.sum("row_count").cast("bigint").alias("total_rows"),
        F.max("row_count").cast("bigint").alias("max_rows"))
    per = per.withColumn("mean_rows", F.col("total_rows") / F.col("markers"))
    return per.withColumn("skew", F.when(F.col("mean_rows") != 0, F.col("max_rows") / F.col("mean_rows")))


def unit_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per guarded job: markers, total, largest and mean unit size, and largest over mean."""
    return skew_of_jobs(tables.read(spark, data_dir, "load_ledger", MARKER_COLUMNS))


def registered(targets: DataFrame) -> DataFrame:
    return targets.select(F.col("target").alias("registered_target"), fold(F.col("target")).alias("_key"))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def daily_rows(targets: DataFrame, ledger: DataFrame) -> DataFrame:
    led = ledger.join(registered(targets), fold(F.col("target")) == F.col("_key"), "left")
    day = utc_day(F.col("committed_at"))
    return led.groupBy(F.col("registered_target").alias("target"), day.alias("day")).agg(
        F.count(F.lit(1)).alias("markers"), F.coalesce(F.sum("row_count"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.when(F.col("row_count").isNull(), 1)).alias("null_counts"))


def daily_committed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markers and rows committed per registered target and UTC day."""
    return daily_rows(tables.read(spark, data_dir, "load_targets", ["target"]),
                      tables.read(spark, data_dir, "load_ledger", MARKER_COLUMNS))


def name_variants(targets: DataFrame, runs: DataFrame, ledger: DataFrame) -> DataFrame:
    req = runs.select("run_id", "target").dropDuplicates(["run_id"]).groupBy("target").agg(
        F.count(F.lit(1)).alias("n_requests"))
    mk = ledger.groupBy("target").agg(F.count(F.lit(1)).alias("n_markers"))
    names = req.join(mk, "target", "full").join(targets.select("target"), "target", "left_anti")
    out = names.join(registered(targets), fold(F.col("target")) == F.col("_key"), "left")
    return out.select(F.col("target").alias("target_as_given"), "registered_target",
                      F.coalesce(F.col("n_requests"), F.lit(0)).cast("bigint").alias("n_requests"),
                      F.coalesce(F.col("n_markers"), F.lit(0)).cast("bigint").alias("n_markers"))


def target_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target names in requests and markers that differ from a registered name only by case or spacing."""
    return name_variants(tables.read(spark, data_dir, "load_targets", ["target"]),
                         tables.read(spark, data_dir, "load_runs", ["run_id", "target"]),
                         tables.read(spark, data_dir, "load_ledger", MARKER_COLUMNS))


def redact_urls(targets: DataFrame) -> DataFrame:
    return targets.where(has_password(F.col("url"))).select(
        "target", redact_passwords(F.col("url")).alias("url_redacted"),
        F.lower(F.col("url")).contains("user=").alias("has_user"))


def redact_target_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered targets whose address carries a password, with the password masked."""
    return redact_urls(tables.read(spark, data_dir, "load_targets", ["target", "url"]))


# --- the earlier sink's ledger ------------------------------------------------


def legacy_duplicates(session_log: DataFrame) -> DataFrame:
    per = session_log.groupBy("job_id", "partition_id").agg(F.count(F.lit(1)).alias("copies"))
    return per.where(F.col("copies") > 1)


def legacy_ledger_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy markers stored more than once, which a unique index would have refused."""
    return legacy_duplicates(tables.read(spark, data_dir, "session_log", ["job_id", "partition_id"]))


def legacy_markers(session_log: DataFrame, target: str) -> DataFrame:
    pairs = session_log.select("job_id", "partition_id").distinct()
    return pairs.select(F.lit(target).alias("target"), "job_id", F.col("partition_id").cast("int").alias("unit_id"),
                        F.lit(None).cast("bigint").alias("row_count"),
                        F.lit(None).cast("timestamp").alias("committed_at"))


def legacy_ledger_migrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger after moving the legacy markers of the demo target into it, each marker once."""
    ledger = tables.read(spark, data_dir, "load_ledger", MARKER_COLUMNS)
    legacy = legacy_markers(tables.read(spark, data_dir, "session_log", ["job_id", "partition_id"]), LEGACY_TARGET)
    return tables.write_table(spark, merge_markers(ledger, legacy), "load_ledger")


def legacy_completeness(session_log: DataFrame) -> DataFrame:
    per = session_log.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("markers"), F.countDistinct("partition_id").alias("partitions"),
        F.max("partition_id").cast("int").alias("max_partition"), F.min("partition_id").alias("_lo"))
    gapless = (F.col("partitions") == F.col("max_partition") + 1) & (F.col("_lo") == 0)
    return per.select("job_id", "markers", "partitions", "max_partition", gapless.alias("gapless"))


def legacy_job_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per legacy job: markers, distinct partitions, largest partition and whether they run gaplessly from 0."""
    return legacy_completeness(tables.read(spark, data_dir, "session_log", ["job_id", "partition_id"]))


# --- reference SQL (DuckDB, tables registered as views under their names) ----

_FOLD_SQL = "lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"
_REQUESTS = "(SELECT DISTINCT ON (run_id) * FROM load_runs)"
_JOBS = f"""(SELECT target, job_id, arg_min(units, (requested_at, run_id)) AS units, count(*) AS requests
  FROM {_REQUESTS} WHERE {_FOLD_SQL.format(c="guard")} = 'ledger' GROUP BY target, job_id)"""
_COMMITTED = f"""(SELECT r.target, r.job_id, a.unit_id,
         arg_min(a.rows_sent, (a.ended_at, a.run_id, a.attempt)) AS row_count,
         arg_min(a.ended_at, (a.ended_at, a.run_id, a.attempt)) AS committed_at
  FROM (SELECT DISTINCT * FROM unit_attempts) a JOIN {_REQUESTS} r USING (run_id)
  WHERE a.outcome = 'committed' AND {_FOLD_SQL.format(c="r.guard")} = 'ledger' GROUP BY ALL)"""

JOB_STATUS_SQL = f"""
WITH j AS {_JOBS},
m AS (SELECT l.target, l.job_id, count(*) AS markers, CAST(sum(l.row_count) AS BIGINT) AS rows_committed,
             max(l.committed_at) AS last_commit
      FROM load_ledger l JOIN j USING (target, job_id) WHERE l.unit_id >= 0 AND l.unit_id < j.units GROUP BY ALL)
SELECT j.target, j.job_id, j.units, j.requests, coalesce(m.markers, 0) AS markers, m.rows_committed,
       coalesce(m.markers, 0) = j.units AS complete, m.last_commit
FROM j LEFT JOIN m USING (target, job_id)"""
MISSING_UNITS_SQL = f"""
SELECT j.target, j.job_id, CAST(u.unit_id AS INTEGER) AS unit_id
FROM {_JOBS} j, LATERAL (SELECT unnest(range(j.units)) AS unit_id) u
WHERE NOT EXISTS (SELECT 1 FROM load_ledger l
                  WHERE l.target = j.target AND l.job_id = j.job_id AND l.unit_id = u.unit_id)"""
STRAY_MARKERS_SQL = f"""
SELECT l.target, l.job_id, l.unit_id, l.row_count,
       CASE WHEN j.units IS NULL THEN 'no_request' ELSE 'out_of_range' END AS reason
FROM load_ledger l LEFT JOIN {_JOBS} j USING (target, job_id)
WHERE j.units IS NULL OR l.unit_id < 0 OR l.unit_id >= j.units"""
LAYOUT_CONFLICTS_SQL = """
WITH g AS (SELECT DISTINCT ON (run_id) * FROM load_runs WHERE job_id_given),
f AS (SELECT target, job_id, arg_min(run_id, (requested_at, run_id)) AS first_run,
             arg_min(units, (requested_at, run_id)) AS pinned_units,
             arg_min(layout, (requested_at, run_id)) AS pinned_layout FROM g GROUP BY target, job_id)
SELECT g.run_id, g.target, g.job_id, g.units, g.layout, f.pinned_units, f.pinned_layout
FROM g JOIN f USING (target, job_id)
WHERE g.run_id <> f.first_run
  AND (g.units IS DISTINCT FROM f.pinned_units OR g.layout IS DISTINCT FROM f.pinned_layout)"""
RUN_OPTION_CHECK_SQL = f"""
WITH r AS (SELECT run_id, job_id_given,
     coalesce(upper(regexp_replace(isolation, '^\\s+|\\s+$', '', 'g')), 'READ_UNCOMMITTED') AS iso,
     coalesce(batchsize, 1000) AS size,
     coalesce(lower(regexp_replace(on_duplicate, '^\\s+|\\s+$', '', 'g')), 'skip') AS dup,
     coalesce(regexp_replace(guard, '^\\s+|\\s+$', '', 'g'), 'none') AS g FROM {_REQUESTS}),
v AS (SELECT *, iso IN ('NONE', 'READ_UNCOMMITTED', 'READ_COMMITTED', 'REPEATABLE_READ', 'SERIALIZABLE') AS iso_ok,
             size >= 1 AS size_ok, dup IN ('skip', 'error') AS dup_ok,
             lower(g) IN ('none', 'ledger')
               OR regexp_full_match(g, '(?i:custom):[A-Za-z_][A-Za-z0-9_.]*:[A-Za-z_][A-Za-z0-9_]*') AS guard_ok
      FROM r),
p AS (SELECT *, list_sort(list_filter([
        CASE WHEN NOT iso_ok THEN 'bad_isolation' END, CASE WHEN NOT size_ok THEN 'bad_batchsize' END,
        CASE WHEN NOT dup_ok THEN 'bad_on_duplicate' END, CASE WHEN NOT guard_ok THEN 'bad_guard' END,
        CASE WHEN guard_ok AND lower(g) <> 'none' AND iso = 'NONE' THEN 'guard_without_transaction' END,
        CASE WHEN guard_ok AND lower(g) = 'none' AND coalesce(job_id_given, false) THEN 'job_id_without_guard' END],
        lambda x: x IS NOT NULL)) AS problems FROM v)
SELECT run_id, CASE WHEN iso_ok THEN iso END AS isolation, CAST(CASE WHEN size_ok THEN size END AS INTEGER) AS batchsize,
       CASE WHEN dup_ok THEN dup END AS on_duplicate,
       CASE WHEN lower(g) IN ('none', 'ledger') THEN lower(g)
            WHEN guard_ok THEN 'custom:' || regexp_replace(g, '^[^:]*:', '') END AS guard,
       problems, len(problems) = 0 AS valid FROM p"""
LEDGER_MERGE_SQL = f"""
SELECT target, job_id, unit_id, row_count, committed_at FROM load_ledger
UNION ALL
SELECT c.target, c.job_id, c.unit_id, c.row_count, c.committed_at FROM {_COMMITTED} c
WHERE NOT EXISTS (SELECT 1 FROM load_ledger l
                  WHERE l.target = c.target AND l.job_id = c.job_id AND l.unit_id = c.unit_id)"""
MARKER_ATTEMPT_MISMATCH_SQL = f"""
SELECT coalesce(l.target, c.target) AS target, coalesce(l.job_id, c.job_id) AS job_id,
       coalesce(l.unit_id, c.unit_id) AS unit_id, l.row_count AS marker_rows, c.row_count AS attempt_rows,
       CASE WHEN c.unit_id IS NULL THEN 'marker_without_attempt' WHEN l.unit_id IS NULL THEN 'attempt_without_marker'
            ELSE 'count_differs' END AS issue
FROM load_ledger l FULL JOIN {_COMMITTED} c
  ON l.target = c.target AND l.job_id = c.job_id AND l.unit_id = c.unit_id
WHERE c.unit_id IS NULL OR l.unit_id IS NULL
   OR (l.row_count IS NOT NULL AND l.row_count IS DISTINCT FROM c.row_count)"""
UNIT_SKEW_SQL = """
SELECT target, job_id, count(*) AS markers, CAST(sum(row_count) AS BIGINT) AS total_rows,
       max(row_count) AS max_rows, sum(row_count) / count(*) AS mean_rows,
       CASE WHEN sum(row_count) <> 0 THEN max(row_count) / (sum(row_count) / count(*)) END AS skew
FROM load_ledger WHERE row_count IS NOT NULL GROUP BY target, job_id"""
DAILY_COMMITTED_ROWS_SQL = f"""
SELECT t.target, DATE '1970-01-01' + CAST(floor(epoch_us(l.committed_at) / 86400000000) AS INTEGER) AS day,
       count(*) AS markers, CAST(coalesce(sum(l.row_count), 0) AS BIGINT) AS rows,
       count(*) FILTER (WHERE l.row_count IS NULL) AS null_counts
FROM load_ledger l LEFT JOIN load_targets t ON {_FOLD_SQL.format(c="t.target")} = {_FOLD_SQL.format(c="l.target")}
GROUP BY ALL"""
TARGET_NAME_VARIANTS_SQL = f"""
WITH n AS (SELECT target FROM load_runs UNION SELECT target FROM load_ledger)
SELECT n.target AS target_as_given, t.target AS registered_target,
       (SELECT count(DISTINCT run_id) FROM load_runs r WHERE r.target = n.target) AS n_requests,
       (SELECT count(*) FROM load_ledger l WHERE l.target = n.target) AS n_markers
FROM n LEFT JOIN load_targets t ON {_FOLD_SQL.format(c="t.target")} = {_FOLD_SQL.format(c="n.target")}
WHERE n.target NOT IN (SELECT target FROM load_targets)"""
REDACT_TARGET_URLS_SQL = """
SELECT target, regexp_replace(url, '(?i)(password=)[^&;\\s]*', '\\1***', 'g') AS url_redacted,
       contains(lower(url), 'user=') AS has_user
FROM load_targets WHERE contains(lower(url), 'password=')"""
LEGACY_LEDGER_DUPLICATES_SQL = """
SELECT job_id, partition_id, count(*) AS copies FROM session_log GROUP BY ALL HAVING count(*) > 1"""
LEGACY_LEDGER_MIGRATE_SQL = f"""
SELECT target, job_id, unit_id, row_count, committed_at FROM load_ledger
UNION ALL
SELECT DISTINCT '{LEGACY_TARGET}' AS target, s.job_id, s.partition_id AS unit_id, CAST(NULL AS BIGINT) AS row_count,
       CAST(NULL AS TIMESTAMPTZ) AS committed_at
FROM session_log s WHERE NOT EXISTS (SELECT 1 FROM load_ledger l
  WHERE l.target = '{LEGACY_TARGET}' AND l.job_id = s.job_id AND l.unit_id = s.partition_id)"""
LEGACY_JOB_COMPLETENESS_SQL = """
SELECT job_id, count(*) AS markers, count(DISTINCT partition_id) AS partitions, max(partition_id) AS max_partition,
       count(DISTINCT partition_id) = max(partition_id) + 1 AND min(partition_id) = 0 AS gapless
FROM session_log GROUP BY job_id"""

# Units and likely rows a resume of each incomplete job still has to load.
RESUME_BACKLOG_SQL = f"""
WITH j AS {_JOBS},
m AS (SELECT l.target, l.job_id, count(*) AS markers, avg(l.row_count) AS mean_unit_rows,
             max(l.committed_at) AS last_commit
      FROM load_ledger l JOIN j USING (target, job_id) WHERE l.unit_id >= 0 AND l.unit_id < j.units GROUP BY ALL)
SELECT j.target, j.job_id, j.units, coalesce(m.markers, 0) AS markers,
       CAST(j.units - coalesce(m.markers, 0) AS BIGINT) AS units_left, m.mean_unit_rows,
       CAST(round((j.units - coalesce(m.markers, 0)) * m.mean_unit_rows) AS BIGINT) AS est_rows_left, m.last_commit
FROM j LEFT JOIN m USING (target, job_id) WHERE coalesce(m.markers, 0) <> j.units"""
