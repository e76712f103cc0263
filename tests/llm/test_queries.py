"""The text queries on small made-up tables, value by value."""

import hashlib
import math
import os

import pytest

from loadonce.llm import queries, tokens


@pytest.fixture()
def tables(spark, tmp_path):
    def save(**tables):
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return save


DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars int"


def test_exact_copies(spark, tables):
    folder = tables(documents=([(1, "a", "en", "s", 1), (2, None, "en", "s", 1), (3, "a", "fr", "t", 1), (4, "", "en", "s", 0)], DOCUMENTS))
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    found = queries.exact_copies(spark, folder)
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert {tuple(r) for r in found.collect()} == {
        (1, 3, 2, False, sha("a")), (3, 3, 2, True, sha("a")), (2, 4, 2, False, sha("")), (4, 4, 2, True, sha(""))}


def test_source_divergence(spark, tables):
    rows = [(i, "Word other" if i % 2 else "word", "en", "s" if i < 30 else "t", 1) for i in range(60)]
    found = queries.source_divergence(spark, tables(documents=(rows, DOCUMENTS)))
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    # Both sources use the two words equally often; the language's smoothing weighs less, as it has more words.
    p = lambda n, total: 1 + 10 ** 9 * (n + 5) // (total + 10)
    above = p(15, 45) - p(30, 90)
    assert {tuple(r) for r in found.collect()} == {
        ("en", "s", "pair", "t", 0, 1), ("en", "t", "pair", "s", 0, 1), ("en", "s", "term", "other", above, 1), ("en", "t", "term", "other", above, 1)}


def test_vector_codes(spark, tables):
    rows = [(i, [float(i)] * 4, i % 2) for i in range(3)] + [(9, [2.5, 2.0, 2.0, math.nan], 0)]
    found = queries.vector_codes(spark, tables(embeddings=(rows, "vec_id bigint, embedding array<float>, label int")))
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    books = hashlib.sha256(",".join(["0,1024,2048"] * 4).encode()).hexdigest()
    assert {tuple(r) for r in found.collect()} == {(i, f"{i:02x}" * 4, 0, 0, books) for i in range(3)}


def test_document_token_counts_are_kept_for_later_runs(spark, tables, monkeypatch):
    rows = [(1, "one two", "en", "s", 7), (2, None, "en", "s", 0), (3, "é " * 1100, "fr", "s", 2200)]
    folder = tables(documents=(rows, DOCUMENTS))
    encode = tokens.library_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = {(i, len((t or "").encode()), len(encode(t or "")), len(encode(t or "")) > 1024) for i, t, *_ in rows}
    found = queries.document_token_counts(spark, folder)
    assert found.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"] and {tuple(r) for r in found.collect()} == want

    def fail(path):
        raise AssertionError("a text was encoded again")

    monkeypatch.setattr(tokens, "encoder", lambda path: lambda text: fail(path))
    assert {tuple(r) for r in queries.document_token_counts(spark, folder).collect()} == want
