"""Reading the operational tables (word files, requests, attempts, ledgers) from a folder of Parquet files,
and writing results as Parquet tables.

Every reader selects only the columns its caller names, so the Parquet scan
reads no other column.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from loadonce.session import shared_folder


def read(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Table ``name`` stored as ``<data_dir>/<name>.parquet``, projected to ``columns``."""
    df = spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
    return df.select(*columns) if columns else df


def write_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder under the shared checkpoint folder and read it back.

    The written table cuts the lineage: a lost executor costs a re-read, not a
    recomputation of the whole plan.
    """
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
