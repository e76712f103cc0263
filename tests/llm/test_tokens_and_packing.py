"""Token ids against the tokenizer libraries, the digest cache, and packed sequences put together again."""

import os
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadonce.llm import packing, tokens

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_LEVEL = os.path.join(FOLDER, "byte_bpe_50k.json")


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.text(max_size=8), st.sampled_from(["<|endoftext|>", "<|endof", "'re", "  ", "\n\n ", " ", "\u0085", "é", "漢字", "Ⅷ²"])), max_size=8).map("".join))
def test_ids_are_the_library_s(text):
    assert tokens.encoder(BYTE_LEVEL)(text) == tokens.library_encoder(BYTE_LEVEL)(text)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_other_kinds_of_tokenizers_go_through_their_library(name):
    path = os.path.join(FOLDER, name)
    assert tokens.encoder(path)("Some text") == tokens.library_encoder(path)("Some text") != []


ROWS = [(1, "One text", 5), (2, "One text", 6), (3, None, 7), (4, "", 8), (None, "no id é", 9), (1, "One text", 5), (6, "long " * 100_000, 1),
        (7, "a<|endoftext|>b", 2)]
SCHEMA = "doc_id bigint, text string, n_tokens int"


def test_counts_with_and_without_a_cache(spark, tmp_path):
    encode = tokens.library_encoder(BYTE_LEVEL)
    docs = spark.createDataFrame(ROWS, SCHEMA)
    want = sorted((str(i), len((t or "").encode()), len(encode(t or ""))) for i, t, _ in ROWS)
    seen = lambda df: sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in df.collect())
    cache = str(tmp_path / "cache")
    assert seen(tokens.count_tokens(docs, BYTE_LEVEL)) == want
    assert seen(tokens.count_tokens(docs.where("doc_id < 4"), BYTE_LEVEL, cache)) == [w for w in want if w[0] in "123"]
    assert spark.read.parquet(cache).count() == 2  # distinct contents
    assert seen(tokens.count_tokens(docs, BYTE_LEVEL, cache)) == want
    assert spark.read.parquet(cache).count() == 5  # only misses are added
    other = os.path.join(FOLDER, "word_bpe_49k.json")
    assert seen(tokens.count_tokens(docs.where("doc_id = 2"), other, cache)) == [("2", 8, len(tokens.encoder(other)("One text")))]
    assert tokens.count_tokens(docs.limit(0), BYTE_LEVEL, cache).count() == 0


def test_what_the_cache_holds_is_not_encoded_again(spark, tmp_path):
    docs, cache = spark.createDataFrame(ROWS[:1], SCHEMA), str(tmp_path / "cache")
    tokens.count_tokens(docs, BYTE_LEVEL, cache)
    marked = spark.read.parquet(cache).withColumn("n_tokens", F.lit(77).cast("bigint"))  # a value that no encoder gives
    marked.write.parquet(str(tmp_path / "marked"))
    assert tokens.count_tokens(docs, BYTE_LEVEL, str(tmp_path / "marked")).first().n_tokens == 77


def check_pieces(pieces, size):
    """Every sequence is gapless from 0, none is over ``size``; returns each document's ids put together."""
    sequences, docs = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        sequences[p.sequence_id].append((p.offset, p.length))
        docs[p.id].append((p.start, p.doc_tokens, np.frombuffer(p.ids, "<u4")))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= size
    fill = [sum(length for _, length in parts) for parts in sequences.values()]
    return docs, fill


def test_packed_documents_come_back_whole(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    pieces = packing.pack(docs, BYTE_LEVEL, 1024).collect()
    found, fill = check_pieces(pieces, 1024)
    encode = tokens.library_encoder(BYTE_LEVEL)
    for r in docs.collect():
        parts, at = sorted(found.pop(r.doc_id), key=lambda p: p[0]), 0
        for start, total, ids in parts:
            assert start == at
            at += len(ids)
        assert np.concatenate([ids for *_, ids in parts]).tolist() == [*encode(r.text or ""), 0] and total == at
    assert not found and all(n & (n - 1) == 0 for n in fill)  # nothing is padded


def test_odd_rows_are_packed_like_any_other(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    pieces = packing.pack(docs, BYTE_LEVEL, 64).collect()
    found, _ = check_pieces(pieces, 64)
    assert set(found) == {1, 2, 3, 4, None, 6, 7}
    assert sum(p.length for p in pieces) == sum(len(tokens.encoder(BYTE_LEVEL)(t or "")) + 1 for _, t, _ in ROWS)
    assert packing.pack(docs.limit(0), BYTE_LEVEL, 64).count() == 0


def test_an_item_goes_where_squares_stay_smallest():
    rng, packer = np.random.default_rng(3), packing.LevelPacker(30)
    windows = defaultdict(int)
    for length in rng.integers(1, 31, 3000).tolist():
        levels = [h for h in range(1, 31 - length) if packer.count[h]]
        if length < 30:
            def squares(h):
                count = packer.count.copy()
                count[h] -= bool(h)
                count[h + length] += h + length < 30
                return int((count[:30] ** 2).sum())
            best = min(squares(h) for h in [0, *levels, *([30 - length] if packer.count[30 - length] else [])])
        window, offset = packer.place(length)
        assert windows[window] == offset
        windows[window] += length
        if length < 30:
            assert int((packer.count[:30] ** 2).sum()) == best
        assert packer.count.sum() == sum(0 < n < 30 for n in windows.values())
    assert len(windows) * 30 <= sum(windows.values()) * 1.03
