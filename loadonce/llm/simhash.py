"""Near-duplicate documents by SimHash fingerprints and a hierarchical index in Gray order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadonce.llm.common import ready, written
from loadonce.llm.graph import components

#: Fingerprints compared inside one index node at most; a fuller node is split on further bits.
NODE_SIZE = 1024
#: Children of a node of the index that a task builds over its fingerprints.
FAN_OUT = 8


def fingerprint_of(text: bytes | None, shingle_words: int) -> int:
    """64 majority bits over the XXH64 hashes (seed 42) of the text's word shingles; 0 for a text without words.

    A-Z are lower-cased and words end at ASCII white space, which is what ``bytes`` methods do without arguments.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), 42) for s in zip(*(words[i:] for i in range(size)))),
                         dtype="<u8", count=len(words) - size + 1)
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The fingerprint of a text column as a bigint that holds the 64 bits."""

    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint_of(t, shingle_words) for t in texts), dtype=np.uint64, count=len(texts))
        return pd.Series(found.view(np.int64))

    return simhash(text.cast("string").cast("binary"))


def gray_rank(patterns: np.ndarray) -> np.ndarray:
    """Position of each 64-bit pattern in Gray order, where neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        patterns = patterns ^ (patterns >> np.uint64(shift))
    return patterns


def close_links(groups: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect, inside each group, all fingerprints at most ``distance`` bits apart.

    The group's fingerprints are sorted in Gray order, so that neighbours share most bits. Each upper node keeps the
    bits that everything below it has in common; two nodes whose common bits already differ too often are dropped with
    all their members. Returned are links from each member to the first one of its connected part, not all pairs.
    """
    order = np.lexsort((gray_rank(prints), groups))
    groups, prints = groups[order], prints[order]
    levels, ones, zeros = [], prints, ~prints
    while True:
        begins = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
        place = np.arange(len(groups)) - np.repeat(begins, np.diff(np.r_[begins, len(groups)]))
        starts = np.flatnonzero(place % FAN_OUT == 0)
        if len(starts) == len(groups):
            break
        levels.append((ones, zeros, starts, np.diff(np.r_[starts, len(groups)])))
        ones, zeros = np.bitwise_and.reduceat(ones, starts), np.bitwise_and.reduceat(zeros, starts)
        groups = groups[starts]
    a = b = np.arange(len(groups))
    for depth, (ones, zeros, starts, sizes) in reversed(list(enumerate(levels))):
        many = sizes[a] * sizes[b]
        pair = np.repeat(np.arange(len(a)), many)
        turn = np.arange(len(pair)) - np.repeat(np.cumsum(many) - many, many)
        width = sizes[b][pair]
        a, b = starts[a][pair] + turn // width, starts[b][pair] + turn % width
        ahead = a < b if depth == 0 else a <= b
        a, b = a[ahead], b[ahead]
        near = np.bitwise_count((ones[a] & zeros[b]) | (zeros[a] & ones[b])) <= distance
        a, b = a[near], b[near]
    if not levels:
        a = b = a[:0]
    first = np.arange(len(prints))
    while len(a):
        before, low = first.copy(), np.minimum(first[a], first[b])
        np.minimum.at(first, a, low)
        np.minimum.at(first, b, low)
        first = first[first]
        if np.array_equal(first, before):
            break
    linked = np.flatnonzero(first != np.arange(len(prints)))
    return prints[linked], prints[first[linked]]


def _masks(distance: int) -> list[int]:
    """Bits fixed in each node of the upper index: node i has children i * (distance + 1) + 1 and the ones after it.

    Two patterns in a node that differ in at most ``distance`` of its free bits agree on one of distance + 1 parts
    of them, and so meet again in that child. Splitting ends where the free bits cannot hold more than a full node.
    """
    masks = level = [0]
    while any(64 - mask.bit_count() > NODE_SIZE.bit_length() - 1 for mask in level):
        free = [[bit for bit in range(64) if not mask >> bit & 1] for mask in level]
        level = [mask | sum(1 << bit for bit in bits[part::distance + 1])
                 for mask, bits in zip(level, free) for part in range(distance + 1)]
        masks = masks + level
    return masks


def fingerprint_classes(prints: DataFrame, distance: int) -> DataFrame:
    """(fingerprint, class) for every fingerprint linked to another one; a class holds all that links reach.

    ``prints`` has distinct fingerprints. Upper nodes of the index are Spark groups of fingerprints that share a masked
    bit pattern; only nodes with too many members are split on further bits, so no task gets an unbounded group.
    """
    masks, parts = _masks(distance), distance + 1
    signed = F.array(*(F.lit(m - (1 << 64) if m >> 63 else m) for m in masks))

    def below(nodes: DataFrame) -> DataFrame:
        children = F.explode(F.sequence(F.col("node") * parts + 1, F.col("node") * parts + parts))
        rows = nodes.select("fingerprint", children.alias("node"))
        pattern = F.col("fingerprint").bitwiseAND(F.element_at(signed, F.col("node") + 1))
        return rows.withColumn("pattern", F.xxhash64("node", pattern))

    level, whole = below(prints.select("fingerprint", F.lit(0).alias("node"))), []
    while True:
        full = level.groupBy("pattern").count().where(F.col("count") > NODE_SIZE).select("pattern")
        full = written(full, "full-nodes")
        if full.isEmpty():
            whole.append(level)
            break
        whole.append(level.join(full, "pattern", "left_anti"))
        level = written(below(level.join(full, "pattern", "left_semi")), "index-level")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns, found = np.empty(0, np.int64), np.empty(0, np.uint64)

        def links(end: int) -> pa.RecordBatch:
            a, b = close_links(patterns[:end], found[:end], distance)
            return pa.RecordBatch.from_pydict({"a": a.view(np.int64), "b": b.view(np.int64)})

        for batch in batches:
            for part in (batch.slice(at, 4 * NODE_SIZE) for at in range(0, batch.num_rows, 4 * NODE_SIZE)):
                patterns = np.concatenate([patterns, part.column("pattern").to_numpy()])
                found = np.concatenate([found, part.column("fingerprint").to_numpy().view(np.uint64)])
                end = int(np.searchsorted(patterns, patterns[-1]))  # the last pattern may go on in the next batch
                if end:
                    yield links(end)
                    patterns, found = patterns[end:], found[end:]
        if len(found):
            yield links(len(found))

    nodes = whole[0]
    for more in whole[1:]:
        nodes = nodes.unionByName(more)
    nodes = nodes.select("pattern", "fingerprint").repartition("pattern").sortWithinPartitions("pattern")
    found = components(nodes.mapInArrow(search, "a bigint, b bigint"))
    return found.select(F.col("node").alias("fingerprint"), F.col("component").alias("class"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 2, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked; ``component_id`` is the smallest id
    that links reach, the document's own included. Null texts count as empty, and all texts without words are linked.
    Rows with a null id take part; a component of nothing else has a null ``component_id``. Other columns are ignored.
    """
    ready(docs.sparkSession)
    prints = written(docs.select(F.col(id_column).alias("id"), fingerprint(F.col(text_column), shingle_words).alias("fingerprint")),
                     "fingerprints")
    smallest = prints.groupBy("fingerprint").agg(F.min("id").alias("id"))
    classes = smallest.join(fingerprint_classes(smallest, distance), "fingerprint", "left").withColumn(
        "class", F.coalesce("class", "fingerprint"))
    classes = written(classes, "fingerprint-classes")
    ids = classes.groupBy("class").agg(F.min("id").alias("component_id"))
    named = classes.join(ids, "class").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")


def one_of_each(docs: DataFrame, shingle_words: int = 3, distance: int = 2, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest id, with all its columns.

    A null id comes last. Of rows that repeat both id and text one stays.
    """
    spark = ready(docs.sparkSession)
    mark = "fingerprint of the text"
    marked = written(docs.withColumn(mark, fingerprint(F.col(text_column), shingle_words)), "fingerprinted")
    marked_id = F.struct(F.col(id_column).isNull().alias("without"), F.col(id_column).alias("id"))
    smallest = marked.groupBy(F.col(mark).alias("fingerprint")).agg(F.min(marked_id).alias("first"))
    classes = smallest.join(fingerprint_classes(smallest, distance), "fingerprint", "left")
    kept = classes.groupBy(F.coalesce("class", "fingerprint")).agg(F.min(F.struct("first", "fingerprint")).alias("keep"))
    kept = kept.select(F.col("keep.first.id").alias("kept id"), F.col("keep.fingerprint").alias("kept fingerprint"))
    same = F.col(mark).eqNullSafe(F.col("kept fingerprint")) & F.col(id_column).eqNullSafe(F.col("kept id"))
    return marked.join(kept, same, "left_semi").dropDuplicates([id_column, mark]).select(*docs.columns)
