"""Dealing documents to shards of bounded size by extendible hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadonce.llm.common import ready, written

#: Bits by which the directory is looked at more closely than equal shards would need.
SPARE_BITS = 6
#: Columns added on the way, named so that no column of the documents clashes.
CELL, DEPTH = "hash prefix of the row", "hash bits of the shard"


def _prefix(code: Column, bits: int) -> Column:
    """The first ``bits`` bits of a 64-bit code."""
    return F.shiftrightunsigned(code, 64 - bits) if bits else F.lit(0).cast("bigint")


def split_buckets(cells: DataFrame, bits: int, above: int, limit: int) -> DataFrame:
    """(cell, depth): the fewest hash bits, over ``above``, that give a bucket of at most ``limit`` bytes.

    ``cells(CELL, bytes)`` has the bytes of each prefix of ``bits`` bits. A bucket splits in two only while it is too
    large, so neighbouring cells can have different depths. Cells that are too large themselves are left out.
    """
    depths = F.explode(F.sequence(F.lit(above), F.lit(bits))).alias(DEPTH)
    buckets = cells.select(CELL, "bytes", depths).withColumn("bucket", F.expr(f"shiftright(`{CELL}`, {bits} - `{DEPTH}`)"))
    small = buckets.groupBy(DEPTH, "bucket").agg(F.sum("bytes").alias("held")).where(F.col("held") <= limit)
    return buckets.join(small, [DEPTH, "bucket"]).groupBy(CELL).agg(F.min(DEPTH).alias(DEPTH))


def assign(docs: DataFrame, size: Column, limit: int, id_column: str = "doc_id", shard_column: str = "shard") -> DataFrame:
    """``docs`` with the shard of each row, such that no shard's sizes add up to more than ``limit``.

    A shard is named by its bits: all ids whose hash begins with them are in it, and "" is a single shard for
    everything. Rows that repeat an id, null included, are told apart by further bits of their own, so they split too
    when one shard cannot hold them. A row above the limit gets a shard to itself. A null size counts as 0; a column
    already called ``shard_column`` is replaced.

    Only sums per hash prefix are shuffled, and the directory has a few entries a shard. ``docs`` is written once to
    the shared folder, so drop the columns that are not needed first.
    """
    ready(docs.sparkSession)
    code, weight = "code of the row", "size of the row"
    high = F.xxhash64(F.col(id_column)).bitwiseAND(F.lit(-1 << 32))
    low = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 32)
    rows = docs.drop(shard_column).withColumns({code: high.bitwiseOR(low), weight: F.coalesce(size.cast("bigint"), F.lit(0))})
    rows = written(rows, "hashed")
    total = rows.agg(F.sum(weight)).first()[0] or 0
    bits, above, parts = min(64, max(total // limit, 1).bit_length() + SPARE_BITS), 0, []
    name = F.substring(F.lpad(F.bin(code), 64, "0"), F.lit(1), F.col(DEPTH))
    columns = [c for c in docs.columns if c != shard_column]
    while True:
        rows = rows.withColumn(CELL, _prefix(F.col(code), bits))
        cells = written(rows.groupBy(CELL).agg(F.sum(weight).alias("bytes")), "cells")
        directory = written(split_buckets(cells, bits, above, limit), "directory")
        parts.append(rows.join(directory, CELL).select(*columns, name.alias(shard_column)))
        full = cells.join(directory, CELL, "left_anti").select(CELL)
        if full.isEmpty():
            break
        rows = rows.join(full, CELL, "left_semi")
        if bits == 64:
            parts.append(rows.select(*columns, F.lpad(F.bin(code), 64, "0").alias(shard_column)))
            break
        above, bits = bits + 1, min(64, bits + 8)
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found


def write_shards(docs: DataFrame, path: str, size: Column, limit: int, id_column: str = "doc_id") -> None:
    """Write ``docs`` as Parquet with one folder, and one file in it, for each shard of at most ``limit`` bytes."""
    assign(docs, size, limit, id_column).repartition("shard").write.partitionBy("shard").parquet(path)
