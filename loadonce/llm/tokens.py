"""Tokenizer files as text encoders, and token counts kept in a cache of content digests."""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadonce.llm.common import ready, small_batches, written

#: How byte-level BPE vocabularies of this family cut a text before they merge bytes.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}

Encode = Callable[[str], list[int]]


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves, the others as letters from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _byte_level(spec: dict) -> Encode | None:
    """A faster encoder with the ids of a plain byte-level BPE file, or None if the file asks for anything else."""
    import tiktoken

    model, cut = spec["model"], spec.get("pre_tokenizer") or {}
    added = spec.get("added_tokens") or []
    plain = (model.get("type") == "BPE" and all(cut.get(k) == v for k, v in BYTE_LEVEL.items())
             and not any(spec.get(k) for k in ("normalizer", "truncation", "padding"))
             and not any(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix",
                                                "end_of_word_suffix", "byte_fallback", "ignore_merges"))
             and not any(t[k] for t in added for k in ("single_word", "lstrip", "rstrip", "normalized")))
    if not plain:
        return None
    letters, vocab, special = _byte_of_letter(), model["vocab"], {t["content"]: t["id"] for t in added}
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    order = [vocab[a + b] for a, b in pairs]
    if order != sorted(set(order)):
        return None
    ranks = {bytes(letters[c] for c in word): i for word, i in vocab.items() if word not in special}
    bpe = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    if not special:
        return bpe.encode_ordinary
    marks = re.compile("(" + "|".join(re.escape(t) for t in sorted(special, key=len, reverse=True)) + ")")

    def encode(text: str) -> list[int]:
        if not marks.search(text):
            return bpe.encode_ordinary(text)
        out: list[int] = []
        for part in marks.split(text):
            out += [special[part]] if part in special else bpe.encode_ordinary(part)
        return out

    return encode


def library_encoder(path: str) -> Encode:
    """The tokenizer file as its own library reads it: ``tokenizers`` for .json, ``sentencepiece`` for .model."""
    if path.endswith(".model"):
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@functools.lru_cache(maxsize=4)
def encoder(path: str) -> Encode:
    """Text to token ids, without begin, end or padding tokens; special strings inside a text become their ids.

    Byte-level BPE files go through a faster implementation of the same merges, all others through their library.
    """
    if path.endswith(".json"):
        with open(path, encoding="utf-8") as f:
            if fast := _byte_level(json.load(f)):
                return fast
    return library_encoder(path)


def tokenizer_version(path: str) -> str:
    """Digest of the tokenizer file: another vocabulary never reads this one's counts."""
    with open(path, "rb") as f:
        return hashlib.file_digest(f, "sha256").hexdigest()[:32]


def count_tokens(docs: DataFrame, tokenizer: str, cache: str | None = None, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Tokens of every text, encoding only contents that the cache has not seen with this tokenizer.

    ``cache`` is a folder of (version, digest, n_tokens) rows that all executors reach; each call appends its
    misses, and None counts without an older cache. Texts are told apart by the SHA-256 of their UTF-8 bytes; the
    only normalisation is null to the empty text, as any other could change a count.

    Returns (id, digest, n_bytes, n_tokens), one row per input row, repeated rows and null ids included. Other
    columns of ``docs`` are not read. ``tokenizer`` has to lie at the same path on every executor.
    """
    spark, version = ready(docs.sparkSession), tokenizer_version(tokenizer)
    content = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), content.alias("text"))
    rows = rows.withColumn("digest", F.unhex(F.sha2(F.col("text").cast("binary"), 256)))

    known = None
    if cache and _exists(spark, cache):
        known = spark.read.schema("version string, digest binary, n_tokens bigint").parquet(cache).where(F.col("version") == version).select("digest", "n_tokens")
        known = known.dropDuplicates(["digest"])  # two runs at once may have stored the same content

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Drop copies within the task before texts are shuffled; the digests kept are a small part of its input."""
        seen: set[bytes] = set()
        for batch in batches:
            new = [i for i, d in enumerate(batch.column("digest").to_pylist()) if not (d in seen or seen.add(d))]
            if new:
                yield batch.take(pa.array(new))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids, seen = encoder(tokenizer), set()
        for batch in small_batches(batches, "text"):
            new = [(d, t) for d, t in zip(batch.column("digest").to_pylist(), batch.column("text").to_pylist())
                   if not (d in seen or seen.add(d))]
            yield pa.RecordBatch.from_pydict({"digest": pa.array([d for d, _ in new], pa.binary()),
                                              "n_tokens": pa.array([len(to_ids(t)) for _, t in new], pa.int64())})

    missing = rows.select("digest", "text")
    missing = missing.mapInArrow(distinct, missing.schema).repartition("digest")
    if known is not None:  # meets the texts where they were just sent, so they are not shuffled again
        missing = missing.join(known, "digest", "left_anti")
    counted = missing.mapInArrow(encode, "digest binary, n_tokens bigint")
    if cache:
        before = known
        new = written(counted, "token-counts")
        new.select(F.lit(version).alias("version"), "digest", "n_tokens").write.mode("append").parquet(cache)
        known = new if before is None else before.unionByName(new)
    else:
        known = written(counted, "token-counts")
    sized = rows.select("id", "digest", F.octet_length("text").cast("bigint").alias("n_bytes"))
    return sized.join(known, "digest").select(F.col("id").alias(id_column), "digest", "n_bytes", "n_tokens")


def _exists(spark, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)
