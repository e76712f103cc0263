"""Word files: reading them as text, assigning load units and profiling their lines.

The demo load reads word files line by line and stores each line with its
length in UTF-16 code units.  These jobs read the word-line table (one row per
line) or the text files themselves.

Plan shape: one word holds about a tenth of all lines, so every count by value
is a partial aggregate (combined map-side before the shuffle) and never a
window or a collect over the hot value.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadonce.functions.text import code_points, fold, has_astral, utf16_length
from loadonce.session import scratch_dir
from loadonce.sources import tables

WORD_COLUMNS = ["file_name", "line_no", "value"]
# Units of the demo load: it committed each of 7 partitions in its own transaction.
DEMO_UNITS = 7


def word_lines(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return tables.read(spark, data_dir, "word_lines", columns or WORD_COLUMNS)


# --- text files -------------------------------------------------------------


def write_word_files(lines: DataFrame, folder: str) -> None:
    """Write one text file per ``file_name``, its lines in ``line_no`` order, each ending in a line feed.

    Rows of one file go to one task (a text file is written by one writer), and
    each task sorts its rows, spilling to disk as needed.
    """
    (lines.select("file_name", "line_no", "value")
     .repartition("file_name").sortWithinPartitions("file_name", "line_no")
     .select("file_name", "value")
     .write.partitionBy("file_name").option("lineSep", "\n").text(folder))


def text_lines_of(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line of every text file under ``folder``, column ``value``.

    Lines end at a line feed, a carriage return plus line feed, or a lone
    carriage return; nothing else is trimmed, split or dropped.
    """
    return (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.txt")
            .text(folder).select("value"))


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the word-line table as one text file per word file, then read the folder back as lines."""
    folder = os.path.join(scratch_dir(spark), "word_files")
    write_word_files(word_lines(spark, data_dir), folder)
    return text_lines_of(spark, folder)


# --- units --------------------------------------------------------------------


def unit_of_line(units: int = DEMO_UNITS) -> Column:
    """The demo's unit expression: a row's line number modulo the unit count."""
    return F.pmod(F.col("line_no"), F.lit(units)).cast("int")


def rebalanced(df: DataFrame, units: int, unit: Column) -> DataFrame:
    """``df`` with column ``unit_id`` in exactly ``units`` partitions, partition ``i`` holding unit ``i``."""
    return df.withColumn("unit_id", F.pmod(unit, F.lit(units)).cast("int")).repartitionById(units, "unit_id")


def unit_sizes(df: DataFrame, units: int) -> DataFrame:
    """Rows per unit of a rebalanced frame, every unit listed; fails if a row sits in another unit's partition."""
    pid = F.spark_partition_id()
    per = df.groupBy(pid.alias("pid"), "unit_id").agg(F.count(F.lit(1)).alias("n_rows"))
    checked = per.select(
        F.when(F.col("pid") == F.col("unit_id"), F.col("unit_id"))
        .otherwise(F.raise_error(F.lit("a row sits in the partition of another unit"))).cast("int").alias("unit_id"),
        "n_rows")
    all_units = df.sparkSession.range(units).select(F.col("id").cast("int").alias("unit_id"))
    out = all_units.join(checked, "unit_id", "left")
    return out.select("unit_id", F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"))


def rebalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word lines spread over 7 units by line number modulo 7; rows per unit."""
    df = rebalanced(word_lines(spark, data_dir), DEMO_UNITS, F.col("line_no"))
    return unit_sizes(df, DEMO_UNITS)


# --- lengths and counts -------------------------------------------------------


def lengths_of_words(lines: DataFrame) -> DataFrame:
    per = lines.groupBy(F.col("value").alias("word")).agg(F.count(F.lit(1)).alias("n_lines"))
    return per.select("word", utf16_length(F.col("word")).alias("len"), "n_lines")


def word_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct line value with its UTF-16 length and the number of lines carrying it."""
    return lengths_of_words(word_lines(spark, data_dir, ["value"]))


def most_frequent(lines: DataFrame, k: int = 100) -> DataFrame:
    per = lines.groupBy(F.col("value").alias("word")).agg(F.count(F.lit(1)).alias("n_lines"))
    order = [F.col("n_lines").desc(), F.col("word").asc()]
    top = per.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "word", "n_lines")


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent line values, ranked by count and then by value."""
    return most_frequent(word_lines(spark, data_dir, ["value"]))


def distinct_counts(lines: DataFrame) -> DataFrame:
    return lines.agg(F.count(F.lit(1)).alias("n_lines"), F.countDistinct("value").alias("n_distinct"),
                     F.countDistinct(fold(F.col("value"))).alias("n_distinct_folded"))


def distinct_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, distinct values and distinct values after trimming and lower-casing."""
    return distinct_counts(word_lines(spark, data_dir, ["value"]))


def approx_distinct(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    return lines.agg(F.count(F.lit(1)).alias("n_lines"),
                     F.approx_count_distinct("value", rsd).cast("bigint").alias("n_distinct_estimate"))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and a HyperLogLog++ estimate of distinct values (about 1% relative error)."""
    return approx_distinct(word_lines(spark, data_dir, ["value"]))


def file_profile(lines: DataFrame) -> DataFrame:
    """What each file's lines are like.

    Distinct line numbers are counted as bits, 64 neighbours to a group. A group for each number would make a task keep
    nearly all of its input in memory.
    """
    v, number = F.col("value"), F.col("line_no")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), number.bitwiseAND(63).cast("int"))
    near = lines.groupBy("file_name", F.shiftright(number, 6).alias("block")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(v == "", 1)).alias("n_empty"),
        F.count(F.when((v != "") & v.rlike(r"^[ \t]+$"), 1)).alias("n_blank"),
        F.max(utf16_length(v)).cast("int").alias("max_len"),
        F.count(F.when(has_astral(v), 1)).alias("n_astral"),
        F.bit_or(bit).alias("numbers"))
    per = near.groupBy("file_name").agg(
        *[F.sum(c).alias(c) for c in ("n_lines", "n_empty", "n_blank", "n_astral")], F.max("max_len").alias("max_len"),
        F.coalesce(F.sum(F.bit_count("numbers")), F.lit(0)).alias("distinct"))
    return per.select("file_name", "n_lines", "n_empty", "n_blank", "max_len", "n_astral",
                      (F.col("n_lines") - F.col("distinct")).alias("n_repeated"))


def word_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word file: lines, empty and blank lines, longest line, lines above U+FFFF, repeated deliveries."""
    return file_profile(word_lines(spark, data_dir))


def astral_words(lines: DataFrame) -> DataFrame:
    per = lines.where(has_astral(F.col("value"))).groupBy(F.col("value").alias("word")).agg(
        F.count(F.lit(1)).alias("n_lines"))
    return per.select("word", utf16_length(F.col("word")).alias("utf16_len"),
                      code_points(F.col("word")).alias("code_points"), "n_lines")


def non_bmp_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values holding characters above U+FFFF, whose UTF-16 length exceeds their character count."""
    return astral_words(word_lines(spark, data_dir, ["value"]))


def length_quantiles(lines: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Approximate p50/p90/p99/p99.9 of UTF-16 line length (rank error at most 1/accuracy) and the exact maximum."""
    n = utf16_length(F.col("value"))
    q = F.percentile_approx(n, [0.5, 0.9, 0.99, 0.999], accuracy)
    out = lines.agg(F.count(F.lit(1)).alias("n_lines"), q.alias("q"), F.max(n).alias("max_len"))
    return out.select("n_lines", *[F.col("q")[i].cast("int").alias(name)
                                   for i, name in enumerate(["p50", "p90", "p99", "p999"])],
                      F.col("max_len").cast("int"))


def approx_word_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles and the maximum of line length, for sizing target columns and batches."""
    return length_quantiles(word_lines(spark, data_dir, ["value"]))


def repeated_deliveries(lines: DataFrame) -> DataFrame:
    per = lines.groupBy("file_name", "line_no").agg(F.first("value").alias("value"),
                                                    F.count(F.lit(1)).alias("copies"))
    return per.where(F.col("copies") > 1)


def repeated_line_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of a file delivered more than once (same file and line number), with their copy counts."""
    return repeated_deliveries(word_lines(spark, data_dir))


# --- reference SQL (DuckDB, tables registered as views under their names) ----

# Length of ``value`` in UTF-16 code units: characters, plus one for each above U+FFFF.
UTF16_LENGTH_SQL = "(length({c}) + length(regexp_replace({c}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))"
_LEN = UTF16_LENGTH_SQL.format(c="value")
_FOLD = "lower(regexp_replace(value, '^\\s+|\\s+$', '', 'g'))"

TEXT_LINES_SQL = "SELECT value FROM word_lines"
REBALANCE_SQL = """
SELECT CAST(u.unit_id AS INTEGER) AS unit_id, CAST(count(w.line_no) AS BIGINT) AS n_rows
FROM range(7) u(unit_id) LEFT JOIN word_lines w ON ((w.line_no % 7) + 7) % 7 = u.unit_id
GROUP BY u.unit_id"""
WORD_LENGTHS_SQL = f"""
SELECT value AS word, CAST({_LEN} AS INTEGER) AS len, count(*) AS n_lines FROM word_lines GROUP BY value"""
TOP_WORDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_lines DESC, word) AS INTEGER) AS rank, word, n_lines
FROM (SELECT value AS word, count(*) AS n_lines FROM word_lines GROUP BY value)
ORDER BY n_lines DESC, word LIMIT 100"""
DISTINCT_WORD_COUNT_SQL = f"""
SELECT count(*) AS n_lines, count(DISTINCT value) AS n_distinct, count(DISTINCT {_FOLD}) AS n_distinct_folded
FROM word_lines"""
WORD_FILE_PROFILE_SQL = f"""
SELECT file_name, count(*) AS n_lines, count(*) FILTER (WHERE value = '') AS n_empty,
       count(*) FILTER (WHERE value <> '' AND regexp_full_match(value, '[ \\t]+')) AS n_blank,
       CAST(max({_LEN}) AS INTEGER) AS max_len,
       count(*) FILTER (WHERE regexp_matches(value, '[\\x{{10000}}-\\x{{10FFFF}}]')) AS n_astral,
       count(*) - count(DISTINCT line_no) AS n_repeated
FROM word_lines GROUP BY file_name"""
NON_BMP_WORDS_SQL = f"""
SELECT value AS word, CAST({_LEN} AS INTEGER) AS utf16_len, CAST(length(value) AS INTEGER) AS code_points,
       count(*) AS n_lines
FROM word_lines WHERE regexp_matches(value, '[\\x{{10000}}-\\x{{10FFFF}}]') GROUP BY value"""
REPEATED_LINE_DELIVERIES_SQL = """
SELECT file_name, line_no, any_value(value) AS value, count(*) AS copies
FROM word_lines GROUP BY file_name, line_no HAVING count(*) > 1"""
