"""Word counts and base scores against a plain computation; the tree on text with phrases that repeat."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadonce.llm import suffix_tree
from loadonce.llm.common import id_remainder
from loadonce.llm.quality import HashTable


def split(text):
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [w for w in folded.translate({ord(c): " " for c in "\t\n\v\f\r"}).split(" ") if w] + [None]


def test_counts_and_base_scores_on_documents(spark, small, monkeypatch):
    monkeypatch.setattr(suffix_tree, "BLOCK_BYTES", 50_000)  # many blocks
    docs = spark.read.parquet(f"{small}/documents.parquet")
    held_out = lambda doc: zlib.crc32(str(doc).encode()) % 7 == 2
    rows = docs.select("doc_id", "text").collect()
    count = Counter(t for r in rows if not held_out(r.doc_id) for t in split(r.text))
    total, kinds = sum(count.values()), len(count)
    found = suffix_tree.log_probabilities(docs, id_remainder("doc_id", 7) != 2).collect()
    text = {r.doc_id: split(r.text) for r in rows}
    assert len(found) == len(rows)
    for r in found:
        tokens = text[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(count[t] > 0 for t in tokens), total)
        assert r.base == pytest.approx(sum(math.log10((count[t] + 1) / (total + kinds + 1)) for t in tokens))
        assert r.score <= 0
    assert sum(r.score - r.base for r in found if held_out(r.doc_id)) > 0


def tree_of(spark, docs):
    """The suffix tree of documents whose words are numbers, with the count of each word."""
    tokens = np.array([w for d in docs for w in (*d, 0)])
    lengths = np.array([len(d) + 1 for d in docs], np.int32)
    words = np.arange(tokens.max() + 1, dtype=np.uint64)
    block = (0, list(range(len(docs))), [True] * len(docs), bytearray(lengths.tobytes()), bytearray(suffix_tree.packed(tokens)),
             bytearray(words.tobytes()), len(words))
    count = Counter(tokens.tolist())
    tree = suffix_tree.grow(spark.createDataFrame([block], suffix_tree.BLOCKS), len(tokens), len(count)).toArrow()
    return HashTable(tree["key"].to_numpy(), tree["value"].to_numpy()), count, len(tokens), len(count)


@pytest.fixture(scope="module")
def learned(spark):
    """A corpus in which one phrase often follows its first word, and its tree."""
    rng = random.Random(1)
    docs = []
    for _ in range(400):
        words = [rng.randint(10, 60) for _ in range(50)]
        for _ in range(3):
            at = rng.randrange(50)
            words[at:at] = [1, 2, 3, 4]
        docs.append(words)
    return tree_of(spark, docs)


def test_next_word_probabilities_add_up_to_one(learned):
    tree, count, total, kinds = learned
    every = [*count, 999]  # 999 stands for all unseen words
    for history in ([], [1], [1, 2], [17, 1, 2, 3], [20, 30]):
        words = np.array([w for last in every for w in (*history, last)], np.uint64)
        owner = np.repeat(np.arange(len(every)), len(history) + 1)
        root = np.array([(count[int(w)] + 1) / (total + kinds + 1) for w in words])
        p = 10 ** suffix_tree.score(words, owner, root, tree)
        assert p[len(history)::len(history) + 1].sum() == pytest.approx(1, abs=1e-5)


def test_contexts_are_kept_only_where_they_tell_something(spark, learned):
    state = learned[0]
    code = lambda *words: suffix_tree.phrases(np.array(words, np.uint64), len(words))[-1:] ^ suffix_tree.STATE
    assert state.get(code(1))[1].all() and state.get(code(3))[1].all()
    assert not state.get(code(1, 2))[1].any()  # after 2 comes 3, whatever was before
    rng = random.Random(2)
    tree, *_ = tree_of(spark, [[rng.randint(10, 60) for _ in range(5000)] for _ in range(5)])
    assert (tree.keys == -1).all()  # words drawn independently


def test_a_phrase_counts_however_large_the_corpus_is(spark):
    rng = random.Random(3)
    docs = [[rng.randint(10, 2000) for _ in range(1000)] for _ in range(1200)]
    for doc in docs[:8]:
        doc[500:500] = [1, 2, 3]
    tree, *_ = tree_of(spark, docs)
    code = lambda *words: suffix_tree.phrases(np.array(words, np.uint64), len(words))[-1:]
    assert tree.get(code(1) ^ suffix_tree.STATE)[1].all() and tree.get(code(1, 2))[0] == pytest.approx(0.8)  # 8 of 8, and a prior of 2


def test_single_words_are_counted_once(spark, monkeypatch):
    """Their counts serve both the base score and the tree, on repeated rows and rows without text too."""
    counted, count = [], suffix_tree._count_phrases
    monkeypatch.setattr(suffix_tree, "_count_phrases", lambda blocks, length, *rest: counted.append(length) or count(blocks, length, *rest))
    docs = spark.createDataFrame([(i % 3 or None, text) for i, text in enumerate(["a b c", "a b c", "a b", None, "", "a"] * 4)], "doc_id bigint, text string")
    found = suffix_tree.log_probabilities(docs, F.lit(True)).collect()
    assert counted == [2, 3, 4]
    assert len(found) == 24 and {r.train_tokens for r in found} == {60} and all(r.n_known == r.n_tokens for r in found)


def test_word_counts_list_the_frequent_words(spark):
    docs = [[1] * 4 + [2] * 5, [1, 3], [3] * 3]
    blocks = []
    for number, words in enumerate(docs):
        tokens, own = np.unique(words, return_inverse=True)[::-1]
        blocks.append((number, [number], [number < 2], bytearray(np.array([len(words)], np.int32).tobytes()), bytearray(suffix_tree.packed(tokens)),
                       bytearray(own.astype(np.uint64).tobytes()), len(own)))
    counts = suffix_tree._count_words(spark.createDataFrame(blocks, suffix_tree.BLOCKS), 3)
    code = lambda word: int(suffix_tree.phrases(np.array([word], np.uint64), 1)[0])
    assert {(r.gram, r.n) for r in counts.where("gram IS NOT NULL").collect()} == {(code(1), 5), (code(2), 5)}  # 3 is seen once in training
    assert counts.agg(F.sum("tokens"), F.sum("kinds")).first() == (11, 3)


def test_contexts_are_compared_where_their_rows_lie(spark):
    """Rows dealt by context are not shuffled again, and each state's rest stands at one of its words."""
    rows = [(i, 1, 10, 1000, 0.001) for i in range(50)] + [(100, 2, 90, 100, 0.01), (101, 2, 10, 100, 0.1)] + [(200, 3, 5, 1000, 0.005)]
    found = spark.createDataFrame(rows, "gram bigint, context bigint, n bigint, before bigint, p double").repartition("context")
    found = suffix_tree._diverge(found)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    got = {r.gram: r for r in found.collect()}
    assert len(got) == len(rows)
    assert got[200].share == got[200].rest == 0 and got[200].p == 0.005  # as expected without the context
    assert got[100].share == pytest.approx(90 / 102) and got[100].p == pytest.approx(90 / 102 + 2 / 102 * 0.01)
    for state, left in (range(50), 502 / 1002), ((100, 101), 2 / 102):
        assert sorted(got[gram].rest for gram in state)[-2:] == [0, pytest.approx(left)]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, 1), (1, "", 2), (2, "A b\x0bc", 3), (2, "A b\x0bc", 3), (3, "w " * 300_000, 4)],
                                 "doc_id bigint, text string, score int")
    found = suffix_tree.log_probabilities(docs, F.col("doc_id") < 3)
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known) for r in found.collect()) == [(0, 1, 1), (1, 1, 1), (2, 4, 4), (2, 4, 4), (3, 300_001, 1)]
    assert suffix_tree.log_probabilities(docs.limit(0), F.lit(True)).count() == 0
    assert suffix_tree.log_probabilities(docs, F.lit(False)).agg(F.sum("n_known")).first()[0] == 0
