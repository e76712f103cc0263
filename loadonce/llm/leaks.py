"""Benchmark items that training documents contain, edited copies included: shared word n-grams propose, alignment decides."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadonce.llm.common import ready, small_batches, written

SEED_WORDS = 3
#: Bytes of benchmark text that a task holds at once; a larger benchmark takes several passes over the documents.
SLICE_BYTES = 16 << 20
#: ASCII letters in lower case and digits stay; white space and other ASCII characters part words.
WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


class Items:
    """Benchmark items as word numbers, with their word n-grams as seeds."""

    def __init__(self, ids: list[int | None], texts: list[bytes]):
        all_words = [text.translate(WORDS).split() for text in texts]
        kept = [i for i, w in enumerate(all_words) if len(w) >= SEED_WORDS]
        self.ids, words = [ids[i] for i in kept], [all_words[i] for i in kept]
        self.number = {word: n for n, word in enumerate(sorted({w for item in words for w in item}), 1)}
        self.words = [np.array([self.number[w] for w in item], np.int64) for item in words]
        self.sizes = np.array([len(item) for item in self.words], np.int64)
        found = [(self.codes(item), i) for i, item in enumerate(self.words)]
        codes = np.concatenate([c for (_, c), _ in found]) if found else np.empty(0, np.int64)
        item = np.concatenate([np.full(len(c), i) for (_, c), i in found]) if found else np.empty(0, np.int64)
        place = np.concatenate([p for (p, _), _ in found]) if found else np.empty(0, np.int64)
        order = np.argsort(codes, kind="stable")
        self.seeds, self.item, self.place = codes[order], item[order], place[order]
        self.short: dict[tuple[bytes, ...], list[int | None]] = {}
        for i, w in zip(ids, all_words):
            if 0 < len(w) < SEED_WORDS:
                self.short.setdefault(tuple(w), []).append(i)

    def read(self, words: list[bytes]) -> np.ndarray:
        """The words as numbers, 0 for a word that no item has."""
        number = self.number.get
        return np.array([number(w, 0) for w in words], np.int64)

    def find_short(self, words: list[bytes]) -> list[tuple[int | None, float, int]]:
        """Items too short for a seed, where they first stand in ``words`` unchanged."""
        first: dict[tuple[bytes, ...], int] = {}
        for size in {len(item) for item in self.short}:
            for end, phrase in enumerate(zip(*(words[i:] for i in range(size))), size):
                if phrase in self.short:
                    first.setdefault(phrase, end)
        return [(i, 1.0, end) for phrase, end in first.items() for i in self.short[phrase]]

    def codes(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and codes of the n-grams made of known words only."""
        size = len(words) - SEED_WORDS + 1
        if size < 1:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        places = np.flatnonzero(np.logical_and.reduce([words[i:i + size] > 0 for i in range(SEED_WORDS)]))
        code = np.zeros(len(places), np.int64)
        for i in range(SEED_WORDS):  # XOR and multiply: codes may wrap, and a false match only costs an alignment
            code = (code ^ words[places + i]) * np.int64(0x100000001B3)
        return places, code

    def hits(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every (place in ``words``, seed) with the same n-gram."""
        places, codes = self.codes(words)
        low, high = np.searchsorted(self.seeds, codes), np.searchsorted(self.seeds, codes, side="right")
        many = high - low
        each = np.repeat(np.arange(len(codes)), many)
        return places[each], low[each] + np.arange(len(each)) - np.repeat(np.cumsum(many) - many, many)

    def likely(self, item: np.ndarray, start: np.ndarray, words: int, least: float) -> np.ndarray:
        """Which hits, sorted by item and start, may begin a passage with a similarity of ``least``.

        Such a passage loses at most 1 - ``least`` of the item's words to edits. An edit breaks at most SEED_WORDS - 1
        seeds for each word it costs and moves those after it by as much, so enough seeds are left close together.
        """
        size = self.sizes[item]
        lost = np.floor((1 - least) * size + 1e-9).astype(np.int64)
        key = item * (words + 2 * int(self.sizes.max()) + 1) + start
        near = np.searchsorted(key, key + lost, side="right") - np.arange(len(key))
        return near >= size - SEED_WORDS + 1 - (SEED_WORDS - 1) * lost

    def find(self, text: bytes, least: float) -> list[tuple[int | None, float, int]]:
        """(item id, similarity, end) of the best passage for each item in ``text``; ``end`` counts words up to its last."""
        parted = text.translate(WORDS).split()
        short, words = self.find_short(parted), self.read(parted)
        places, seeds = self.hits(words)
        if not len(places):
            return short
        item, start = self.item[seeds], places - self.place[seeds]
        best: dict[int, tuple[float, int]] = {}
        order = np.lexsort((start, item))
        order = order[self.likely(item[order], start[order], len(words), least)]
        done = (-1, 0)  # item and end of the stretch already aligned, which may lie beyond the text's end
        for i, at in zip(item[order].tolist(), start[order].tolist()):
            size = len(self.words[i])
            slack = size // 3 + 2
            if done[0] == i and at + size <= done[1]:
                continue
            low, done = max(0, at - slack), (i, at + size + 2 * slack)
            similarity, end = align(self.words[i], words[low:done[1]])
            if similarity >= least and similarity > best.get(i, (0.0,))[0]:
                best[i] = (similarity, low + end)
        return short + [(self.ids[i], *found) for i, found in best.items()]


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """Smith-Waterman score of the best local alignment over the item's length, and where it ends in the passage.

    A common word counts 1; a changed, missing or added word costs 1.
    """
    steps = np.arange(len(passage) + 1)
    row, best, end = np.zeros(len(passage) + 1), 0.0, 0
    for word in item:
        new = np.maximum(row - 1, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, 1, -1))
        row = np.maximum.accumulate(new + steps) - steps  # words added to the passage, any number of them
        if (top := int(row.argmax())) and row[top] > best:
            best, end = float(row[top]), top
    return best / len(item), end


def _slices(benchmark: DataFrame, item_column: str, text_column: str) -> Iterator[Broadcast]:
    """The benchmark in parts of bounded size."""
    items = benchmark.select(F.col(item_column).cast("bigint").alias("id"), F.col(text_column).cast("string").cast("binary").alias("text"))
    items = items.where("text is not null")
    slices = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SLICE_BYTES)
    for part in range(slices):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(slices)) == part).collect()
        yield benchmark.sparkSession.sparkContext.broadcast(Items([r.id for r in rows], [bytes(r.text) for r in rows]))


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.6, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """(id, item_id, similarity, end_word) for each benchmark item that a document contains.

    Similarity is the alignment's score over the item's number of words: 1 for an exact copy, 0.6 with every fifth
    word changed. Only the best passage of an item in a
    document is returned; ``end_word`` is the number of words up to its last. Words are runs of letters and digits in
    any case. Items of one or two words have to occur unchanged. Null texts hold nothing, and items without words are in no
    document. Repeated rows and items give repeated results. Other columns are not read.
    """
    spark = ready(docs.sparkSession)
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").cast("binary").alias("text"))
    schema = "id bigint, item_id bigint, similarity double, end_word bigint"
    found = spark.createDataFrame([], schema)
    for shared in _slices(benchmark, item_column, item_text_column):

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches, "text"):
                out = [(doc, *hit) for doc, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist())
                       for hit in shared.value.find(text or b"", least)]
                if out:
                    names = ("id", "item_id", "similarity", "end_word")
                    types = (pa.int64(), pa.int64(), pa.float64(), pa.int64())
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

        found = found.union(rows.mapInArrow(search, schema))
    return found.withColumnRenamed("id", id_column)


def without_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.6, text_column: str = "text",
                  item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """``docs`` without the documents that contain a benchmark item, exactly or edited; all other rows stay as they are."""
    ready(docs.sparkSession)
    parts = list(_slices(benchmark, item_column, item_text_column))
    for shared in parts:

        @F.pandas_udf("boolean")
        def clean(texts: pd.Series) -> pd.Series:
            return pd.Series([not shared.value.find(text or b"", least) for text in texts], dtype=bool)

        docs = docs.where(clean(F.col(text_column).cast("string").cast("binary")))
        if len(parts) > 1:
            docs = written(docs, "without-leaks")
    return docs
