"""How far the words of each source stray from those of its language and of every other source."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadonce.llm.common import ready, small_batches, written

#: ASCII letters in lower case and every byte above ASCII stay; all other bytes part two terms.
TERM_BYTES = bytes(b if b > 0x7F or chr(b).isalpha() else 0x20 for b in range(256)).lower()
PIECE_BYTES = 1 << 20
#: Distinct terms a task holds before it passes its counts on.
HELD_TERMS = 1 << 20
#: Entries of the term-major index that one task reads at once: more than the least only where there would be more
#: results than entries. And results that it returns at once.
LEAST_ENTRIES, MOST_ENTRIES = 1 << 16, 1 << 20
BLOCK_RESULTS = 1 << 22


def _pieces(text: bytes) -> Iterator[list[bytes]]:
    """The terms of ``text``, in lists of about a megabyte, so that a very long text is never held as words at once."""
    text, start = text.translate(TERM_BYTES), 0
    while start < len(text):
        end = text.find(b" ", start + PIECE_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term and texts holding it, summed over what a task reads of each source."""
    held: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    size = 0

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), (times, texts) in held.items():
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(times), pa.string()), "source": pa.array([source] * len(times), pa.string()),
                "term": pa.array(list(times), pa.binary()), "n": pa.array(times.values(), pa.int64()),
                "texts": pa.array([texts[t] for t in times], pa.int64())})

    for batch in small_batches(batches, "text"):
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
            times, texts = held.setdefault((lang, source), (Counter(), Counter()))
            size -= len(times)
            distinct: set[bytes] = set()
            for words in _pieces(text):
                times.update(words)
                distinct.update(words)
            texts.update(distinct)
            size += len(times)
            if size > HELD_TERMS:
                yield from counted()
                held, size = {}, 0
    yield from counted()


def share(count: Column, total: Column, terms: Column, smoothing: int) -> Column:
    """1 + floor(10^9 (count + smoothing) / (total + smoothing * terms)), exact in 64 bits.

    Long division in three steps of a thousand keeps each product small, however many words a source holds.
    """
    whole = total + smoothing * terms
    rest, out = count + smoothing, F.lit(0).cast("bigint")
    for _ in range(3):
        rest = rest * 1000
        out = out * 1000 + F.call_function("div", rest, whole)
        rest = rest % whole
    return out + 1


def distances(terms: np.ndarray, rows: np.ndarray, p: np.ndarray, floor: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Sum of absolute differences over a block of terms, between each of the ``asked`` sources and every later one.

    Entry i of the index says that source ``rows[i]`` holds term ``terms[i]`` with share ``p[i]``; entries are sorted by
    term. ``floor`` has the share of a term that a source lacks, ascending, so that a later source's is never lower.

    |x - y| is x + y less twice the smaller. One source after the other scatters its terms through the index into one
    dense row of sums, one for each peer. It first takes every peer to lack the term, which needs no index: sorted
    shares and their running sums answer it for all peers at once. Where the index shows that a peer holds the term,
    the sum is put right. All sums stay below 2^53, where doubles are exact.
    """
    n_terms = int(terms[-1]) + 1 if len(terms) else 0
    starts = np.searchsorted(terms, np.arange(n_terms + 1))
    held = np.bincount(rows, minlength=len(floor))
    total = np.bincount(rows, weights=p, minlength=len(floor)).astype(np.int64) + (n_terms - held) * floor
    by_row = np.argsort(rows, kind="stable")
    row_starts = np.searchsorted(rows[by_row], np.arange(len(floor) + 1))
    out = np.zeros((len(asked), len(floor)), np.int64)
    for line, row in enumerate(asked):
        mine = by_row[row_starts[row]:row_starts[row + 1]]
        shares = np.sort(p[mine])
        running = np.concatenate([[0], np.cumsum(shares)])
        below = np.searchsorted(shares, floor)
        smaller = (n_terms - len(mine)) * floor[row] + running[below] + (len(mine) - below) * floor
        sizes = starts[terms[mine] + 1] - starts[terms[mine]]
        own = np.repeat(p[mine], sizes)
        entries = np.arange(len(own)) + np.repeat(starts[terms[mine]] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes)
        peers = rows[entries]
        smaller += np.bincount(peers, weights=np.minimum(own, p[entries]) - np.minimum(own, floor[peers]),
                               minlength=len(floor)).astype(np.int64)
        out[line] = total[row] + total - 2 * smaller
    return out


def _pairs(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value) for every two sources of a language, both ways round."""
    entries, most = kept.count(), groups.groupBy("lang").count().agg(F.max("count")).first()[0] or 0
    in_block = min(max(LEAST_ENTRIES, most ** 2), MOST_ENTRIES)
    blocks, parts = -(-max(entries, 1) // in_block), -(-max(most, 1) ** 2 // BLOCK_RESULTS)
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1).cast("bigint")))
    index = kept.select("lang", "source", "term", "p", F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block"),
                        every(parts).alias("part"))
    peers = groups.select("lang", "source", "floor", every(blocks).alias("block")).select("*", every(parts).alias("part"))

    def meet(key: tuple, held: pa.Table, peers: pa.Table) -> pa.Table:
        names = np.array(peers["source"].to_pylist(), dtype=object)
        floor = peers["floor"].to_numpy()
        order = np.lexsort((np.arange(len(names)), floor))
        names, floor = names[order], floor[order]
        place = {name: i for i, name in enumerate(names)}
        rows = np.array([place[s] for s in held["source"].to_pylist()], np.int64)
        terms = np.unique(np.array(held["term"].to_pylist(), dtype=object), return_inverse=True)[1].astype(np.int64)
        by_term = np.argsort(terms, kind="stable")
        asked = np.arange(key[2].as_py(), len(names), parts)
        found = distances(terms[by_term], rows[by_term], held["p"].to_numpy()[by_term], floor, asked)
        line, other = np.nonzero(np.arange(len(names))[None, :] > asked[:, None])
        return pa.table({"lang": pa.array([key[0].as_py()] * len(line), pa.string()),
                         "a": pa.array(names[asked[line]], pa.string()), "b": pa.array(names[other], pa.string()),
                         "value": pa.array(found[line, other], pa.int64())})

    keys = ("lang", "block", "part")
    met = index.groupBy(*keys).cogroup(peers.groupBy(*keys)).applyInArrow(meet, "lang string, a string, b string, value bigint")
    summed = met.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                             F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    return summed.select("lang", both.alias("pair"), "value").select("lang", "pair.source", "pair.item", "value")


def audit(docs: DataFrame, min_texts: int = 30, smoothing: int = 5, top_terms: int = 50, text_column: str = "text",
          lang_column: str = "lang", source_column: str = "source") -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source's words apart.

    A term is a run of ASCII letters and characters beyond ASCII; only A to Z are put in lower case. A language's
    vocabulary is the terms that at least ``min_texts`` of its texts hold. A source's share of a term is smoothed and
    counted in billionths, see :func:`share`. Part ``pair`` has, for every other source of the language, the sum of
    the differences of their shares. Part ``term`` has the ``top_terms`` terms whose share exceeds the language's most.
    Ranks start at 1 with the highest value; ties go to the item that comes first by its bytes.

    A null text, language or source counts as empty. Repeated rows count each time. A source without any known term has
    the same share of each; without a vocabulary all its values are 0. No rows give no rows. Other columns are not read.

    Counts are summed inside each task before they are shuffled, so a source with most of the texts costs no more than
    others. The index of terms is dealt out in blocks of bounded size.
    """
    ready(docs.sparkSession)
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    rows = docs.select(text(lang_column).alias("lang"), text(source_column).alias("source"), text(text_column).cast("binary").alias("text"))
    counted = rows.mapInArrow(_count_terms, "lang string, source string, term binary, n bigint, texts bigint")
    # A row without a term stands for each source, also for one that has no other.
    sources = docs.select(text(lang_column).alias("lang"), text(source_column).alias("source")).distinct()
    counts = written(counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts")), "term-counts")
    known = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("texts").alias("texts")).where(
        F.col("texts") >= min_texts).drop("texts")
    kept = written(counts.drop("texts").join(known, ["lang", "term"]), "known-term-counts")

    vocabulary = kept.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = sources.join(totals, ["lang", "source"], "left").join(vocabulary, "lang", "left").na.fill(0)
    # Without a vocabulary there is nothing to share out; any divisor will do.
    groups = groups.withColumn("floor", F.when(F.col("terms") > 0, share(
        F.lit(0), F.col("total"), F.greatest("terms", F.lit(1)), smoothing)).otherwise(0))
    groups = written(groups, "source-totals")

    kept = kept.join(groups, ["lang", "source"])
    shares = kept.select("lang", "source", "term", share(F.col("n"), F.col("total"), F.col("terms"), smoothing).alias("p"),
                         share(F.col("lang_n"), F.col("lang_total"), F.col("terms"), smoothing).alias("q"))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    above = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"),
                                         (F.col("p") - F.col("q")).alias("value"))
    above = above.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_terms)
    pairs = _pairs(shares, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    return pairs.withColumn("rank", F.row_number().over(best)).unionByName(above)
