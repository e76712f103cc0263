"""What the text operators share: bounded Arrow batches, stable splits of documents, written intermediate tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadonce.session import ensure_ready, shared_folder

#: Text handled at once inside a task; a longer document is handled alone.
BATCH_BYTES = 4 << 20


def id_remainder(column: str, divisor: int) -> Column:
    """CRC-32 of the id written as text, modulo ``divisor``: a split that stays the same in every run."""
    return F.pmod(F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")), F.lit(divisor))


def small_batches(batches: Iterator[pa.RecordBatch], column: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that ``column`` holds at most ``limit`` bytes in each, or a single longer value."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = batch.column(column)
        lengths = np.nan_to_num(np.asarray(pc.binary_length(sizes).to_numpy(zero_copy_only=False), dtype=float))
        start, held = 0, 0.0
        for row, length in enumerate(lengths):
            if held and held + length > limit:
                yield batch.slice(start, row - start)
                start, held = row, 0.0
            held += length
        yield batch.slice(start)


def in_chunks(texts: Iterable[bytes | None], score: Callable[[list[bytes]], np.ndarray], limit: int = BATCH_BYTES // 2) -> np.ndarray:
    """``score`` over lists of texts of about ``limit`` bytes, put together again; a null text counts as empty."""
    out, held, size = [np.zeros(0)], [], 0
    for text in texts:
        held.append(text or b"")
        size += len(held[-1])
        if size >= limit:
            out.append(score(held))
            held, size = [], 0
    return np.concatenate([*out, score(held)] if held else out)


def written(df: DataFrame, name: str, group_rows: int | None = None, folder: str | None = None) -> DataFrame:
    """Write ``df`` to a fresh folder in ``folder``, by default the cluster's shared checkpoint folder, and read it back.

    Cuts the lineage: what is lost with an executor is read again, not computed again. Readers hold a row group at a
    time, so tables whose rows take megabytes need few rows in each: ``group_rows``.
    """
    spark = df.sparkSession
    path = f"{folder or shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    writer = df.write.option("parquet.block.row.count.limit", group_rows) if group_rows else df.write
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function like :func:`written` for tables that nothing reads after the block, which deletes them at its end."""
    folder = f"{shared_folder(spark)}/passing-{uuid.uuid4().hex}"
    try:
        yield lambda df, name: written(df, name, folder=folder)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def ready(spark: SparkSession) -> SparkSession:
    """Make this package importable on the executors."""
    ensure_ready(spark)
    return spark
