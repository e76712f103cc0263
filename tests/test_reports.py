"""Reports over word lines, requests, attempts and the ledger, compared with reference SQL in DuckDB."""

import pytest
from pyspark.sql import functions as F

from loadonce.plans import attempt_log, ledger, words
from tests.compare import diff

CASES = [
    (words.rebalance, words.REBALANCE_SQL),
    (words.word_lengths, words.WORD_LENGTHS_SQL),
    (words.top_words, words.TOP_WORDS_SQL),
    (words.distinct_word_count, words.DISTINCT_WORD_COUNT_SQL),
    (words.word_file_profile, words.WORD_FILE_PROFILE_SQL),
    (words.non_bmp_words, words.NON_BMP_WORDS_SQL),
    (words.repeated_line_deliveries, words.REPEATED_LINE_DELIVERIES_SQL),
    (words.text_lines, words.TEXT_LINES_SQL),
    (attempt_log.attempt_log_clean, attempt_log.ATTEMPT_LOG_CLEAN_SQL),
    (attempt_log.run_report, attempt_log.RUN_REPORT_SQL),
    (attempt_log.double_stored_units, attempt_log.DOUBLE_STORED_UNITS_SQL),
    (attempt_log.unit_duration_stats, attempt_log.UNIT_DURATION_STATS_SQL),
    (attempt_log.slowest_units, attempt_log.SLOWEST_UNITS_SQL),
    (attempt_log.run_throughput, attempt_log.RUN_THROUGHPUT_SQL),
    (attempt_log.unit_retry_histogram, attempt_log.UNIT_RETRY_HISTOGRAM_SQL),
    (attempt_log.peak_connections, attempt_log.PEAK_CONNECTIONS_SQL),
    (attempt_log.error_classes, attempt_log.ERROR_CLASSES_SQL),
    (attempt_log.redact_errors, attempt_log.REDACT_ERRORS_SQL),
    (attempt_log.host_failure_rates, attempt_log.HOST_FAILURE_RATES_SQL),
    (attempt_log.late_attempt_logs, attempt_log.LATE_ATTEMPT_LOGS_SQL),
    (attempt_log.target_row_totals, attempt_log.TARGET_ROW_TOTALS_SQL),
    (ledger.marker_attempt_mismatch, ledger.MARKER_ATTEMPT_MISMATCH_SQL),
    (ledger.daily_committed_rows, ledger.DAILY_COMMITTED_ROWS_SQL),
    (ledger.unit_skew, ledger.UNIT_SKEW_SQL),
    (ledger.job_status, ledger.JOB_STATUS_SQL),
    (ledger.missing_units, ledger.MISSING_UNITS_SQL),
    (ledger.resume_backlog, ledger.RESUME_BACKLOG_SQL),
    (ledger.stray_markers, ledger.STRAY_MARKERS_SQL),
    (ledger.layout_conflicts, ledger.LAYOUT_CONFLICTS_SQL),
    (ledger.run_option_check, ledger.RUN_OPTION_CHECK_SQL),
    (ledger.ledger_merge, ledger.LEDGER_MERGE_SQL),
    (ledger.legacy_ledger_duplicates, ledger.LEGACY_LEDGER_DUPLICATES_SQL),
    (ledger.legacy_ledger_migrate, ledger.LEGACY_LEDGER_MIGRATE_SQL),
    (ledger.legacy_job_completeness, ledger.LEGACY_JOB_COMPLETENESS_SQL),
    (ledger.target_name_variants, ledger.TARGET_NAME_VARIANTS_SQL),
    (ledger.redact_target_urls, ledger.REDACT_TARGET_URLS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, odd, query, sql):
    assert diff(query(spark, odd), sql, odd) is None


def test_merges_are_idempotent(spark, odd):
    from loadonce.sources import tables

    runs = tables.read(spark, odd, "load_runs")
    attempts = tables.read(spark, odd, "unit_attempts", attempt_log.ATTEMPT_COLUMNS)
    base = tables.read(spark, odd, "load_ledger", ledger.MARKER_COLUMNS)
    once = ledger.merge_markers(base, ledger.committed_markers(runs, attempts))
    twice = ledger.merge_markers(once, ledger.committed_markers(runs, attempts))
    assert once.count() == twice.count()
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_approximate_word_quantiles_are_within_rank_error(spark, odd):
    from pyspark.sql import functions as F

    from loadonce.functions.text import utf16_length

    got = words.approx_word_length_quantiles(spark, odd).first()
    lengths = sorted(r[0] for r in words.word_lines(spark, odd, ["value"]).select(
        utf16_length(F.col("value"))).collect())
    n = len(lengths)
    assert got.n_lines == n and got.max_len == lengths[-1]
    for q, v in [(0.5, got.p50), (0.9, got.p90), (0.99, got.p99), (0.999, got.p999)]:
        below = sum(1 for x in lengths if x < v)
        at_most = sum(1 for x in lengths if x <= v)
        assert v in lengths
        assert below <= (q + 0.001) * n and at_most >= (q - 0.001) * n


def test_approximate_distinct_words_within_five_percent(spark, odd):
    got = words.approx_distinct_words(spark, odd).first()
    exact = words.word_lines(spark, odd, ["value"]).distinct().count()
    assert abs(got.n_distinct_estimate - exact) <= 0.05 * exact


def test_approximate_duration_quantiles_within_rank_error(spark, odd):
    got = {r.target: r for r in attempt_log.approx_unit_duration_quantiles(spark, odd).collect()}
    from loadonce.sources import tables

    runs = tables.read(spark, odd, "load_runs", ["run_id", "target"])
    att = tables.read(spark, odd, "unit_attempts", attempt_log.ATTEMPT_COLUMNS)
    per = {}
    for r in attempt_log.committed_durations(runs, att).select("target", "duration_ms").collect():
        per.setdefault(r.target, []).append(r.duration_ms)
    assert set(per) == set(got)
    for target, ds in per.items():
        ds.sort()
        n = len(ds)
        assert got[target].n_attempts == n
        for q, v in [(0.5, got[target].p50_ms), (0.9, got[target].p90_ms), (0.99, got[target].p99_ms)]:
            ranks = [i + 1 for i, d in enumerate(ds) if d == v]
            assert ranks and any(abs(rk - q * n) <= 0.01 * n + 1 for rk in ranks)


def test_median_of_an_even_count_is_the_lower_one(spark):
    # made-up attempts for the test: 1, 1, 2.5 and 9 seconds for one target, one attempt for another
    runs = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "run_id bigint, target string")
    ends = [(1, 0, "00:00:01"), (1, 1, "00:00:01"), (1, 2, "00:00:02.5"), (1, 3, "00:00:09"), (2, 0, "00:00:04")]
    attempts = spark.createDataFrame([(r, u, 0, "committed", f"2026-01-01 {t}") for r, u, t in ends],
                                     "run_id bigint, unit_id int, attempt int, outcome string, ended_at string")
    attempts = attempts.select("run_id", "unit_id", "attempt", "outcome", F.col("ended_at").cast("timestamp"),
                               F.lit("2026-01-01 00:00:00").cast("timestamp").alias("started_at"))
    got = attempt_log.duration_stats(runs, attempts).collect()
    assert sorted(tuple(r) for r in got) == [("a", 4, 1000.0, 9000.0), ("b", 1, 4000.0, 4000.0)]


@pytest.mark.parametrize("query,column", [(attempt_log.error_classes, "error"), (attempt_log.run_throughput, "outcome")])
def test_attempts_are_filtered_in_the_scan(spark, small, query, column):
    plan = query(spark, small)._jdf.queryExecution().executedPlan().toString()
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert any(f"IsNotNull({column})" in line for line in pushed)


def test_line_numbers_are_counted_in_groups_of_neighbours(spark):
    # made-up lines: repeated, negative, far apart and missing numbers
    numbers = [0, 1, 1, 63, 64, 127, 128, -1, -64, -65, -65, 2**40, 2**62, None, None]
    lines = spark.createDataFrame([("a", n, "x") for n in numbers] + [("b", None, "")], "file_name string, line_no bigint, value string")
    found = words.file_profile(lines)
    assert {r.file_name: (r.n_lines, r.n_repeated) for r in found.collect()} == {"a": (15, 4), "b": (1, 1)}
    # No group for every single line, which a task would have to keep in memory.
    assert "distinct line_no" not in found._jdf.queryExecution().toString()
    near = spark.range(6400).selectExpr("'a' AS file_name", "id AS line_no", "'x' AS value")
    assert words.file_profile(near).first().n_repeated == 0
