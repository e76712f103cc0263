"""Text quality as perplexity under an interpolated modified Kneser-Ney model of trusted text.

The model predicts UTF-8 bytes, so it has no unknown words and treats all languages alike. Its counts are Spark tables
joined on n-grams and contexts; documents are scored against one shard of the finished table at a time, so that
neither the driver nor a task ever holds more than a shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadonce.llm.common import id_remainder, in_chunks, ready, small_batches, written

ORDER = 5
#: Entries of the model that a task holds at once, 16 bytes each before hashing.
SHARD_ENTRIES = 4_000_000


def _tag(length: int) -> int:
    """A leading one before an n-gram's bytes tells n-grams of different lengths apart."""
    return 1 << 8 * length


def windows(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """The last ``order`` bytes at each byte as one number, line feeds standing before each text, and the text's index."""
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    lead = b"\n" * (order - 1)
    data = np.frombuffer(b"".join(lead + t for t in texts), dtype=np.uint8)
    code = np.zeros(len(data), dtype=np.int64)
    for back in range(min(order, len(data))):
        code[back:] |= data[:len(data) - back].astype(np.int64) << 8 * back
    owner = np.repeat(np.arange(len(texts)), lengths)
    return code[np.arange(len(owner)) + (owner + 1) * (order - 1)], owner


def count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """(gram, n) over the binary column ``text``, counted in each task before the counts are shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            codes, _ = windows(batch.column("text").to_pylist(), order)
            grams, n = np.unique(codes, return_counts=True)
            yield pa.RecordBatch.from_pydict({"gram": grams | _tag(order), "n": n.astype(np.int64)})

    return texts.mapInArrow(count, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))


def kneser_ney(counts: DataFrame, order: int) -> DataFrame:
    """(backoff, gram, value): log2 probability of each seen n-gram, and log2 weight of each context for unseen ones.

    Below the highest order an n-gram counts the different bytes seen before it. Each order joins its n-grams with
    their contexts' totals and with the next lower order, all sharded by the joined n-gram.
    """
    grams = {order: written(counts, "ngrams")}
    for length in range(order - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND(_tag(length) - 1).bitwiseOR(F.lit(_tag(length)))
        grams[length] = written(grams[length + 1].groupBy(shorter.alias("gram")).agg(F.count("*").alias("n")), "ngrams")
    parts, lower = [], None
    for length in range(1, order + 1):
        table = grams[length]
        seen = table.agg(*(F.coalesce(F.sum((F.col("n") == i).cast("long")), F.lit(0)) for i in (1, 2, 3, 4))).first()
        n1, n2, n3, n4 = (max(n, 1) for n in seen)
        share = n1 / (n1 + 2 * n2)
        cut = [min(max(i - (i + 1) * share * b / a, 0.1), i - 0.1) for i, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
        discount = F.when(F.col("n") == 1, cut[0]).when(F.col("n") == 2, cut[1]).otherwise(cut[2])
        table = table.withColumn("discount", discount).withColumn("context", F.shiftright("gram", 8))
        totals = table.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("discount") / F.sum("n")).alias("rest"))
        table = table.join(totals, "context")
        if lower is None:
            below = F.lit(1 / 256)
        else:
            table = table.withColumn("suffix", F.col("gram").bitwiseAND(_tag(length - 1) - 1).bitwiseOR(F.lit(_tag(length - 1))))
            table, below = table.join(lower, "suffix"), F.col("lower")
        p = (F.col("n") - F.col("discount")) / F.col("total") + F.col("rest") * below
        lower = written(table.select(F.col("gram").alias("suffix"), p.alias("lower")), "probabilities")
        parts += [lower.select(F.lit(False).alias("backoff"), F.col("suffix").alias("gram"), F.log2("lower").alias("value")),
                  totals.select(F.lit(True).alias("backoff"), F.col("context").alias("gram"), F.log2("rest").alias("value"))]
    model = parts[0]
    for part in parts[1:]:
        model = model.union(part)
    return written(model, "kneser-ney")


class HashTable:
    """Numbers to values by open addressing, looked up for whole arrays at a time."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = max(4, (2 * len(keys)).bit_length())
        self.keys, self.values = np.full(1 << self.bits, -1, np.int64), np.zeros(1 << self.bits, np.float32)
        slot = self._slot(keys)
        while len(keys):
            free = self.keys[slot] == -1
            self.keys[slot[free]] = keys[free]
            mine = self.keys[slot] == keys
            self.values[slot[mine]] = values[mine]
            keys, values, slot = keys[~mine], values[~mine], (slot[~mine] + 1) & ((1 << self.bits) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Values (0 where a key is missing), and which keys were found."""
        slot = self._slot(keys)
        held = self.keys[slot]
        found, value = held == keys, self.values[slot]
        left = np.flatnonzero(~found & (held != -1))
        while len(left):
            slot[left] = (slot[left] + 1) & ((1 << self.bits) - 1)
            held = self.keys[slot[left]]
            hit = held == keys[left]
            found[left[hit]], value[left[hit]] = True, self.values[slot[left[hit]]]
            left = left[~hit & (held != -1)]
        return np.where(found, value, 0), found


def bits(texts: list[bytes], seen: HashTable, backoff: HashTable, order: int, shard: int = 0, shards: int = 1) -> np.ndarray:
    """Bits that the model needs for each text, of the bytes whose contexts belong to ``shard``."""
    codes, owner = windows(texts, order)
    if shards > 1:
        mine = _shard_of(codes >> 8, shards) == shard
        codes, owner = codes[mine], owner[mine]
    logs, left = np.zeros(len(codes)), np.arange(len(codes))
    for length in range(order, 0, -1):
        code = codes[left] & (_tag(length) - 1) | _tag(length)
        value, found = seen.get(code)
        logs[left] += value
        left, code = left[~found], code[~found]
        logs[left] += backoff.get(code >> 8)[0]
    logs[left] -= 8
    return np.bincount(owner, weights=-logs, minlength=len(texts))


def _shard_of(context: np.ndarray, shards: int) -> np.ndarray:
    return (context & 0xFFFF) % shards


def _bits_column(tables: Broadcast, order: int, shard: int, shards: int) -> Callable[[Column], Column]:
    @F.pandas_udf("double")
    def needed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        seen, backoff = (HashTable(*table) for table in tables.value)
        for texts in batches:
            yield pd.Series(in_chunks(texts, lambda part: bits(part, seen, backoff, order, shard, shards)))

    return needed


def add_bits(docs: DataFrame, model: DataFrame, order: int, text: Column, name: str, shard_entries: int = SHARD_ENTRIES) -> DataFrame:
    """``docs`` with the bits that the model needs for ``text`` in column ``name``.

    N-grams are dealt to shards by the last two bytes of their context, which they share with all that they back off to;
    the at most 2^16 + 2^9 shorter entries are in every shard. One shard takes one pass over the documents.
    """
    shards = -(-max(model.count(), 1) // shard_entries)
    context = F.when(F.col("backoff"), F.col("gram")).otherwise(F.shiftright("gram", 8))
    docs = docs.withColumn(name, F.lit(0.0))
    for shard in range(shards):
        part = model.where((context < _tag(2)) | (F.pmod(context.bitwiseAND(0xFFFF), F.lit(shards)) == shard))
        rows = part.toArrow()
        weights = rows.column("backoff").to_numpy().astype(bool)
        grams, values = rows.column("gram").to_numpy(), rows.column("value").to_numpy().astype(np.float32)
        shared = docs.sparkSession.sparkContext.broadcast([(grams[~weights], values[~weights]), (grams[weights], values[weights])])

        docs = docs.withColumn(name, F.col(name) + _bits_column(shared, order, shard, shards)(text))
        if shards > 1:
            docs = written(docs, "scored")
    return docs


def _held_out() -> Column:
    """Trusted documents that set thresholds and so take no part in training: a fifth, by a hash of the id."""
    return id_remainder("trusted id", 5) == 0


def _ids(trusted: DataFrame, id_column: str) -> DataFrame:
    return trusted.select(F.col(id_column).alias("trusted id")).where("`trusted id` is not null").distinct()


def add_perplexity(docs: DataFrame, trusted: DataFrame, order: int = ORDER, name: str = "perplexity", id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """``docs`` with the perplexity per byte of each whole text under a model of the trusted documents among them.

    ``trusted`` has the ids of documents known to be good; a fifth of them is left for ``judge``. An empty or null text
    has no perplexity. Every row is kept; a column already called ``name`` is replaced.
    """
    ready(docs.sparkSession)
    text = F.coalesce(F.col(text_column).cast("string"), F.lit("")).cast("binary")
    # Ids of trusted documents grow with the corpus, so they meet the texts in a shuffle at any size.
    good = _ids(trusted, id_column).where(~_held_out()).hint("shuffle_hash")
    known = docs.select(F.col(id_column).alias("trusted id"), text.alias("text")).join(good, "trusted id", "left_semi")
    model = kneser_ney(count_ngrams(known.select("text"), order), order)
    spent, size = "bits of the text", F.octet_length(text)
    scored = add_bits(docs, model, order, text, spent)
    return scored.withColumn(name, F.when(size > 0, F.pow(F.lit(2.0), F.col(spent) / size))).drop(spent)


def judge(scored: DataFrame, trusted: DataFrame, quantile: float = 0.999, perplexity: str = "perplexity", threshold: str = "threshold",
          accepted: str = "accepted", id_column: str = "doc_id", lang_column: str = "lang") -> DataFrame:
    """``scored`` with its language's threshold and whether the document's perplexity is within it.

    A language's threshold is the ``quantile`` of the perplexities of its trusted documents that the model has not
    seen. A few documents do not show that quantile: the fewer there are, the more counts their median times the same
    quantile of perplexity over median in all languages, where that is higher. Languages without any trusted documents,
    null among them, take the threshold over all languages. Documents without a
    perplexity are accepted, as is everything when nothing is trusted. ``scored`` is read twice, so write it first.
    """
    heard = scored.select(F.col(id_column).alias("trusted id"), F.col(lang_column).alias("of"), F.col(perplexity).alias("x"))
    heard = heard.join(_ids(trusted, id_column).where(_held_out()), "trusted id", "left_semi").where("x is not null")
    limit = F.percentile_approx("x", F.lit(quantile), F.lit(10000))
    overall = heard.agg(limit).first()[0]
    by_lang = heard.where("of is not null").groupBy(F.col("of").alias("lang of the limit")).agg(
        limit.alias("own"), F.percentile_approx("x", F.lit(0.5), F.lit(10000)).alias("middle"), F.count("*").alias("n"))
    spread = heard.join(by_lang, F.col("of") == F.col("lang of the limit")).select((F.col("x") / F.col("middle")).alias("x")).agg(limit).first()[0]
    few = 1 - F.least(F.lit(1.0), F.col("n") * (1 - quantile))
    shared = F.greatest(F.col("middle") * F.lit(spread).cast("double") - F.col("own"), F.lit(0.0))
    by_lang = by_lang.select("lang of the limit", (F.col("own") + few * shared).alias("limit of the lang"))
    most = F.coalesce("limit of the lang", F.lit(overall).cast("double"))
    columns = [c for c in scored.columns if c not in (threshold, accepted)]
    return scored.join(by_lang, F.col(lang_column) == F.col("lang of the limit"), "left").select(
        *(F.col(f"`{c}`") for c in columns), most.alias(threshold),
        F.coalesce(F.col(f"`{perplexity}`") <= most, F.lit(True)).alias(accepted))
