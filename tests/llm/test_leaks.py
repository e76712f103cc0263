"""Planted copies of benchmark items, exact and edited, against clean documents and a plain alignment."""

import random

import numpy as np
import pytest

from loadonce.llm import leaks

WORDS = [a + b + c for a in "bdfglmnprst" for b in "aeiou" for c in ("k", "n", "rt", "ss", "x")]


def plain_alignment(item, passage):
    best, table = 0, np.zeros((len(item) + 1, len(passage) + 1))
    for i, a in enumerate(item, 1):
        for j, b in enumerate(passage, 1):
            table[i, j] = max(0, table[i - 1, j - 1] + (1 if a == b else -1), table[i - 1, j] - 1, table[i, j - 1] - 1)
            best = max(best, table[i, j])
    return best / len(item)


def test_alignment_matches_the_full_table():
    rng = random.Random(2)
    for _ in range(60):
        item, passage = rng.choices(range(1, 6), k=rng.randint(1, 12)), rng.choices(range(6), k=rng.randint(1, 20))
        assert leaks.align(np.array(item), np.array(passage))[0] == pytest.approx(plain_alignment(item, passage))


@pytest.fixture(scope="module")
def planted(spark):
    rng = random.Random(4)
    say = lambda k: rng.choices(WORDS[:60], k=k)
    items = [say(rng.randint(12, 40)) for _ in range(30)]
    rows, want = [], set()
    for doc in range(300):
        words = say(rng.randint(20, 400))
        if doc % 3 == 0:
            item = doc % len(items)
            copy = []
            for at, word in enumerate(items[item]):  # odd documents: an edit every nine words, changed, missing or added
                copy += rng.choice([["EDITED"], [], [word, "added"]]) if doc % 2 and at % 9 == 4 else [word]
            at = rng.randrange(len(words))
            words[at:at] = copy
            want.add((doc, item))
        rows.append((doc, ", ".join(words).upper() if doc % 5 == 0 else " ".join(words), "x"))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, item_id string")
    return docs, spark.createDataFrame([(i, " ".join(w), 1) for i, w in enumerate(items)], "item_id bigint, text string, doc_id int"), want


@pytest.mark.parametrize("slice_bytes", [leaks.SLICE_BYTES, 1500])
def test_planted_copies_are_found_and_nothing_else(planted, monkeypatch, slice_bytes):
    monkeypatch.setattr(leaks, "SLICE_BYTES", slice_bytes)
    docs, benchmark, want = planted
    assert {(r.doc_id, r.item_id) for r in leaks.find_leaks(docs, benchmark).collect()} == want
    kept = leaks.without_leaks(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(300)) - {doc for doc, _ in want}


def test_a_copy_with_every_fifth_word_changed_is_found(spark):
    item = WORDS[:20]
    copy = ["changed" if at % 5 == 0 else word for at, word in enumerate(item)]
    docs = spark.createDataFrame([(1, " ".join(["before", *copy, "after"])), (2, "another text")], "doc_id bigint, text string")
    found = leaks.find_leaks(docs, spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string")).collect()
    assert [(r.doc_id, r.item_id, r.similarity) for r in found] == [(1, 1, pytest.approx(0.65))]


def test_repeated_words_are_aligned_once_for_each_stretch(monkeypatch):
    item, text, calls, real = b"same " * 100, b"same " * 1000, [], leaks.align
    monkeypatch.setattr(leaks, "align", lambda *args: calls.append(1) or real(*args))
    (found,) = leaks.Items([1], [item]).find(text, 0.6)
    assert found[:2] == (1, 1.0) and len(calls) < 30
    (found,) = leaks.Items([1], [b" ".join(w.encode() for w in WORDS[:40])]).find(b"x " * 500 + b" ".join(w.encode() for w in WORDS[:40]), 0.6)
    assert found == (1, 1.0, 540)


def test_items_of_one_or_two_words_are_found_unchanged_only(spark):
    docs = spark.createDataFrame([(1, "Blue, whale blue whale"), (2, "whale blue"), (3, "bluewhale"), (4, "a krill swarm")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "blue whale"), (2, "KRILL"), (3, "blue whale"), (4, " - ")], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id, r.similarity, r.end_word) for r in leaks.find_leaks(docs, items).collect()}
    assert found == {(1, 1, 1.0, 2), (1, 3, 1.0, 2), (4, 2, 1.0, 2)}
    assert {r.doc_id for r in leaks.without_leaks(docs, items).collect()} == {2, 3}


def test_a_search_equals_aligning_every_item_with_every_text():
    rng = random.Random(9)
    for _ in range(150):
        items = [rng.choices(WORDS[:12], k=rng.randint(1, 14)) for _ in range(4)]
        text = rng.choices(WORDS[:12], k=rng.randint(0, 30))
        numbers = {w: n for n, w in enumerate(WORDS)}
        whole = [leaks.align(np.array([numbers[w] for w in item]), np.array([numbers[w] for w in text], int))[0] for item in items]
        found = leaks.Items(list(range(4)), [" ".join(item).encode() for item in items]).find(" ".join(text).encode(), 0.8)
        assert {i: s for i, s, _ in found} == {i: pytest.approx(s) for i, s in enumerate(whole) if s >= 0.8}


def test_an_item_in_every_document_is_still_found(spark):
    item = " ".join(WORDS[:20])
    docs = spark.createDataFrame([(i, f"w{i} {item} z{i}") for i in range(50)], "doc_id bigint, text string")
    found = leaks.find_leaks(docs, spark.createDataFrame([(1, item)], "item_id bigint, text string")).collect()
    assert len(found) == 50 and all(r.similarity == 1 and r.end_word == 21 for r in found)


def test_odd_rows(spark):
    item = " ".join(WORDS[:20])
    docs = spark.createDataFrame([(None, item), (1, None), (2, ""), (3, item), (3, item), (4, "a " * 200_000 + item)], "doc_id bigint, text string")
    items = spark.createDataFrame([(None, None), (5, ""), (6, "a b"), (None, item)], "item_id bigint, text string")
    assert sorted(str(r.doc_id) for r in leaks.find_leaks(docs, items).collect()) == ["3", "3", "4", "None"]
    assert {r.doc_id for r in leaks.without_leaks(docs, items).collect()} == {1, 2}
    assert leaks.find_leaks(docs.limit(0), items).count() == leaks.find_leaks(docs, items.limit(0)).count() == 0
    assert leaks.without_leaks(docs, items.limit(0)).count() == 6
