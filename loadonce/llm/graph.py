"""Connected components of an undirected graph of 64-bit nodes, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadonce.llm.common import written


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``; the component is its smallest node.

    Each round points a node's larger neighbours at its smallest neighbour, then does the same with the smaller ones,
    so that every component shrinks to a star around its smallest node in a logarithmic number of rounds. A round is
    two grouped minimums and joins on the node; each round's links are written, so that a lost executor costs a read.
    A node with very many neighbours meets one row in the join, which Spark can split.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    links, before = written(links, "links"), None
    while (now := _state(links)) != before and now[0]:
        before = now
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # The smallest node of a star keeps its link through its neighbours, which the line above points at it.
        large = large.where("a != b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))))
        links = written(small.select("col.a", F.col("col.low").alias("b")).where("a != b").distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _state(links: DataFrame) -> tuple[int, int]:
    row = links.agg(F.count("*").alias("n"), F.coalesce(F.bit_xor(F.xxhash64("a", "b")), F.lit(0)).alias("x")).first()
    return row.n, row.x
