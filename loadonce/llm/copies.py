"""Exact copies of texts, found by merging sorted runs of digests between partitions, round after round."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadonce.llm.common import written

#: Runs that one node merges in a round.
FAN_IN = 16
#: What makes two texts equal: the digest, verified by the length and a second, independent hash.
IDENTITY = ["digest", "n_bytes", "check"]


def _merge(runs: DataFrame, keys: list[str], largest: bool) -> DataFrame:
    """Each digest once per run: the row that stays so far, and how many rows it stands for."""
    row = F.struct(F.col("stays.known"), F.col("stays.id"), F.col("stays.place"))
    return runs.groupBy(*keys, *IDENTITY).agg((F.max if largest else F.min)(row).alias("stays"), F.sum("size").alias("size"))


def _digit(number: Column, position: int) -> Column:
    return F.pmod(F.floor(number / F.lit(FAN_IN ** position)), F.lit(FAN_IN)).cast("int")


def merge_runs(runs: DataFrame, partitions: int, largest: bool) -> DataFrame:
    """Merge the runs of all ``partitions`` until every digest is held once.

    Nodes are numbered in digits of base ``FAN_IN``. In round r a node passes each digest to the node that differs from
    it in digit r alone, which becomes the digest's own digit. So every node hears from ``FAN_IN`` nodes at most, merges
    their runs in order, and keeps one row for each digest; after the last digit all runs of a digest have met. However
    many copies a text has, a node gets it ``FAN_IN`` times in a round. Spark's sorter spills runs that exceed memory.
    """
    rounds = 1
    while FAN_IN ** rounds < partitions:
        rounds += 1
    nodes = FAN_IN ** rounds
    home = F.pmod(F.xxhash64("digest"), F.lit(nodes)).cast("int")
    runs = runs.withColumn("node", F.pmod("part", F.lit(nodes)).cast("int")).drop("part")
    for position in range(rounds):
        moved = F.col("node") + (_digit(home, position) - _digit(F.col("node"), position)) * FAN_IN ** position
        runs = _merge(runs.withColumn("node", moved.cast("int")).repartitionById(nodes, F.col("node")), ["node"], largest)
    return runs.drop("node")


def find_copies(docs: DataFrame, keep: str = "smallest", id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, keep_id, group_size, kept, digest): for every row the row that stays of all those with the same text.

    The row with the ``smallest`` or ``largest`` id stays; one with a null id only where no other has the text, and of
    rows that repeat an id just one. A null text counts as empty, and nothing else about a text is changed before it is
    compared. ``digest`` is the SHA-256 of its UTF-8 bytes. No rows give no rows; other columns are not read.

    Texts are read once and only their digests are shuffled. Every partition first makes a run of its own digests, so a
    text with very many copies is sent once by each. What stays goes back the same way, from the merged runs to the
    partitions and from there to their rows.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep the smallest or the largest id, not {keep!r}")
    largest = keep == "largest"
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
                       F.octet_length(text).alias("n_bytes"), F.xxhash64(text).alias("check"),
                       F.monotonically_increasing_id().alias("place"))
    # A place holds the partition in its upper bits; written down, both stay what they are.
    rows = written(rows, "text-digests").withColumn("part", F.shiftright("place", 33).cast("int"))
    known = F.col("id").isNotNull() if largest else F.col("id").isNull()
    first = rows.select("part", *IDENTITY, F.lit(1).cast("bigint").alias("size"), F.struct(
        known.alias("known"), "id", (-F.col("place") if largest else F.col("place")).alias("place")).alias("stays"))
    runs = written(_merge(first, ["part"], largest), "digest-runs")
    partitions = (runs.agg(F.max("part")).first()[0] or 0) + 1
    merged = merge_runs(runs, partitions, largest).withColumnRenamed("size", "group_size")
    back = runs.select("part", *IDENTITY).join(merged, IDENTITY)
    found = rows.join(back, ["part", *IDENTITY])
    return found.select(F.col("id").alias(id_column), F.col("stays.id").alias("keep_id"), "group_size",
                        (F.abs("stays.place") == F.col("place")).alias("kept"), "digest")
