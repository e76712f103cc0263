"""Accuracy on held-out texts built here, unseen misspellings, and odd rows. All texts are made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from loadonce.llm import toxicity

PLAIN = "river stone window paper garden morning letter travel music table water summer bridge market candle".split()
BAD = ["blasted", "rotten", "wretched"]


def texts(seed, n, bad=BAD):
    rng = random.Random(seed)
    out, labels = [], []
    for i in range(n):
        words = rng.choices(PLAIN, k=rng.randint(5, 400))
        if i % 3 == 0:
            for _ in range(1 + len(words) // 80):
                words.insert(rng.randrange(len(words)), rng.choice(bad))
        out.append(" ".join(words).encode())
        labels.append(int(i % 3 == 0))
    return out, np.array(labels)


def test_held_out_accuracy_and_unseen_misspellings():
    model = toxicity.train(*texts(1, 600))
    held_out, labels = texts(2, 300)
    assert ((model.scores(held_out) >= 0.5) == labels).mean() > 0.98
    misspelt, labels = texts(3, 300, ["blastedd", "rottten", "wretchedly"])
    assert ((model.scores(misspelt) >= 0.5) == labels).mean() > 0.9


def test_one_kind_of_label_gives_that_label():
    some, _ = texts(1, 10)
    assert (toxicity.train(some, np.zeros(10)).scores(some) < 0.01).all()
    assert (toxicity.train(some, np.ones(10)).scores(some) > 0.99).all()
    assert (toxicity.train([], np.zeros(0)).scores([b""]) < 0.01).all()


def test_a_score_depends_only_on_its_own_text():
    model = toxicity.train(*texts(1, 300))
    some, _ = texts(4, 40)
    some += [b"", b" \n", b"x" * 300_000]
    together = model.scores(some)
    assert np.allclose(together, [model.scores([t])[0] for t in some]) and ((together >= 0) & (together <= 1)).all()


def test_odd_rows_and_clashing_columns(spark):
    some, labels = texts(1, 200)
    rows = [(i, t.decode(), "s", 0.5) for i, t in enumerate(some)] + [(None, None, None, None), (3, "", "s", None), (3, "", "s", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, is_toxic string, toxicity double")
    marks = spark.createDataFrame([(i, int(x)) for i, x in enumerate(labels)] + [(None, 1), (2, None), (3, 7)], "doc_id bigint, toxic int")
    model = toxicity.fit(docs, marks)
    scored = toxicity.score_documents(docs, model)
    assert scored.columns == docs.columns and scored.count() == len(rows)
    assert scored.where(F.col("toxicity").isNull() | ~F.col("toxicity").between(0, 1)).count() == 0
    right = scored.join(marks.where("toxic in (0, 1)"), "doc_id").select(F.avg(((F.col("toxicity") >= 0.5).cast("int") == F.col("toxic")).cast("int")))
    assert right.first()[0] > 0.95
    assert toxicity.score_documents(docs.limit(0), toxicity.fit(docs.limit(0), marks.limit(0))).count() == 0


def test_training_reads_whole_texts_and_repeated_rows_once(spark, monkeypatch):
    long = " ".join(PLAIN * 500)
    docs = spark.createDataFrame([(1, long + " blasted " + long), (2, long), (2, long), (3, None)], "doc_id bigint, text string")
    marks = spark.createDataFrame([(1, 1), (2, 0), (3, 0)], "doc_id bigint, toxic int")
    monkeypatch.setattr(toxicity, "train", lambda texts, toxic: (texts, toxic.tolist()))
    assert toxicity.fit(docs, marks) == ([(long + " blasted " + long).encode(), long.encode(), b""], [1, 0, 0])
