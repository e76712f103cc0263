"""Packing tokenised documents into fixed-length training sequences by the sum-of-squares rule."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadonce.llm.common import ready, small_batches
from loadonce.llm.tokens import encoder

PIECES = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
    T.StructField("doc_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()),
    T.StructField("offset", T.LongType()), T.StructField("ids", T.BinaryType())])
ARROW = pa.schema([("id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
                   ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())])


class LevelPacker:
    """Online packing into windows of ``size`` tokens, tracked by how full the open windows are.

    ``count[level]`` is the number of open windows that hold ``level`` tokens. An item goes to the level that keeps
    the sum of squared counts smallest, which keeps every fill level rare and so lets later items close windows
    exactly. Only the windows' numbers are kept, never their tokens.
    """

    def __init__(self, size: int):
        self.size, self.used = size, 0
        self.count = np.zeros(size + 1, dtype=np.int64)
        self.open: list[list[int]] = [[] for _ in range(size)]

    def new(self) -> int:
        self.used += 1
        return self.used - 1

    def place(self, length: int) -> tuple[int, int]:
        """Window number and offset for an item of ``length`` tokens, 0 < length <= size."""
        if length == self.size:
            return self.new(), 0
        # Moving a window from level h to h + length changes the sum of squares by
        # 2 * (count[h + length] - count[h]) + 2; opening one adds 2 * count[length] + 1. A full window counts nothing.
        last = self.size - length
        change = 2 * (self.count[length:] - self.count[:last + 1]) + 2
        change[last] = 1 - 2 * self.count[last]
        change[0] = 2 * self.count[length] + 1
        usable = self.count[:last + 1] > 0
        usable[0] = True
        # Of equal changes the fullest window wins.
        level = last - int(np.argmin(np.where(usable, change, np.iinfo(np.int64).max)[::-1]))
        window = self.open[level].pop() if level else self.new()
        self.count[level] -= bool(level)
        if level + length < self.size:
            self.open[level + length].append(window)
            self.count[level + length] += 1
        return window, level


def pack(docs: DataFrame, tokenizer: str, size: int = 1024, end_id: int = 0, id_column: str = "doc_id",
         text_column: str = "text") -> DataFrame:
    """Pack all documents, each followed by ``end_id``, into sequences of at most ``size`` tokens.

    Every task packs the documents it reads, so nothing is shuffled and a task run again gives the same sequences.
    A document's full windows become sequences of their own and its rest is placed by the sum-of-squares rule. Rests
    still in open windows when the task ends are cut at will to fill whole sequences; the last few tokens of a task go
    to sequences whose lengths are powers of two, which need no padding.

    Returns one row per piece: id, start (the document's tokens before it), length, doc_tokens (with the end token),
    sequence_id, offset in the sequence, and ids (the piece's tokens, little-endian 32-bit). A null text is empty and
    so a single end token; repeated rows and null ids are packed like any other. Other columns are not read.
    """
    ready(docs.sparkSession)
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"),
                       F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, packer = encoder(tokenizer), LevelPacker(size)
        first = TaskContext.get().partitionId() << 40
        waiting: dict[int, list[tuple]] = {}  # rests in windows that are not full yet
        for batch in small_batches(batches, "text"):
            out: list[tuple] = []
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.array([*encode(text), end_id], dtype="<u4")
                whole = len(ids) // size * size
                out += [(doc, at, size, len(ids), packer.new(), 0, ids[at:at + size].tobytes())
                        for at in range(0, whole, size)]
                if whole < len(ids):
                    window, offset = packer.place(len(ids) - whole)
                    waiting.setdefault(window, []).append(
                        (doc, whole, len(ids) - whole, len(ids), window, offset, ids[whole:].tobytes()))
                    if offset + len(ids) - whole == size:
                        out += waiting.pop(window)
            yield _rows(out, first)
        yield _rows(_cut(waiting, packer, size), first)

    return rows.mapInArrow(run, PIECES)


def _cut(waiting: dict[int, list[tuple]], packer: LevelPacker, size: int) -> list[tuple]:
    """Pour the rests of open windows into full sequences, the last of them into lengths that are powers of two."""
    rests = [piece for pieces in waiting.values() for piece in pieces]
    left, out = sum(piece[2] for piece in rests), []
    room, length, window = 0, 0, 0
    for doc, start, tokens, total, _, _, ids in rests:
        done = 0
        while done < tokens:
            if not room:
                length = room = size if left >= size else 1 << (left.bit_length() - 1)
                left -= length
                window = packer.new()
            take = min(room, tokens - done)
            out.append((doc, start + done, take, total, window, length - room, ids[4 * done:4 * (done + take)]))
            done, room = done + take, room - take
    return out


def _rows(pieces: list[tuple], first: int) -> pa.RecordBatch:
    columns = list(zip(*pieces)) if pieces else [[] for _ in ARROW]
    arrays = [pa.array(c, f.type) for c, f in zip(columns, ARROW)]
    if pieces:
        arrays[4] = pa.array(np.asarray(columns[4], dtype=np.int64) + first)
    return pa.RecordBatch.from_arrays(arrays, schema=ARROW)
