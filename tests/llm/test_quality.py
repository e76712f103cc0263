"""The Kneser-Ney tables against a direct computation, and what the thresholds keep."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadonce.llm import quality


def plain_model(texts, order):
    """Probability of a byte after a context, straight from the definition of interpolated modified Kneser-Ney."""
    counts = {order: Counter()}
    for text in texts:
        padded = b"\n" * (order - 1) + text
        counts[order].update(padded[i:i + order] for i in range(len(text)))
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(gram[1:] for gram in counts[n + 1])
    cuts = {}
    for n, table in counts.items():
        n1, n2, n3, n4 = (max(1, sum(v == i for v in table.values())) for i in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        cuts[n] = [min(max(i - (i + 1) * y * b / a, 0.1), i - 0.1) for i, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    contexts = {n: defaultdict(list) for n in counts}
    for n, table in counts.items():
        for gram, v in table.items():
            contexts[n][gram[:-1]].append(v)

    def p(context, byte):
        n = len(context) + 1
        below = p(context[1:], byte) if n > 1 else 1 / 256
        after = contexts[n].get(context)
        if not after:
            return below
        v = counts[n][context + byte]
        cut = lambda v: cuts[n][min(v, 3) - 1] if v else 0
        return (v - cut(v) + sum(map(cut, after)) * below) / sum(after)

    return p


@pytest.mark.parametrize("shard_entries", [1_000_000, 300])
def test_bits_match_the_definition(spark, shard_entries):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdé ", k=rng.randint(1, 6)))
    texts = [" ".join(word() for _ in range(40)).encode() for _ in range(20)]
    others = [b"", b"zz top", "abba é\x00\xff".encode("latin-1"), *texts[:3], b"a" * 3000]
    p = plain_model(texts, 4)
    model = quality.kneser_ney(quality.count_ngrams(spark.createDataFrame([(t,) for t in texts], "text binary"), 4), 4)
    docs = spark.createDataFrame([(i, bytearray(t)) for i, t in enumerate(others)], "i int, text binary")
    scored = quality.add_bits(docs, model, 4, F.col("text"), "bits", shard_entries)
    got = {r.i: r.bits for r in scored.collect()}
    for i, text in enumerate(others):
        padded = b"\n" * 3 + text
        want = -sum(math.log2(p(padded[j:j + 3], padded[j + 3:j + 4])) for j in range(len(text)))
        assert got[i] == pytest.approx(want, rel=1e-4, abs=1e-3)


def test_probabilities_add_up_to_one():
    p = plain_model([b"abracadabra", b"abc abc"], 3)
    assert sum(p(b"ab", bytes([b])) for b in range(256)) == pytest.approx(1)


def test_hash_table_finds_what_it_holds():
    rng = np.random.default_rng(1)
    keys = np.unique(rng.integers(0, 2 ** 40, 5000))
    table = quality.HashTable(keys, np.arange(len(keys)))
    asked = np.r_[keys, keys + 1]
    value, found = table.get(asked)
    assert (found == np.isin(asked, keys)).all() and (value[:len(keys)] == np.arange(len(keys))).all()
    assert not quality.HashTable(keys[:0], keys[:0]).get(keys)[1].any()


def test_good_text_is_kept_and_noise_is_not(spark):
    rng = random.Random(9)
    words = "the of river stone window paper garden morning letter travel".split()
    rows = [(i, " ".join(rng.choices(words, k=80)), "en", i) for i in range(300)]
    rows += [(1000 + i, "".join(rng.choices("#%$&QXZ7", k=300)), "en", 0) for i in range(20)]
    rows += [(None, None, None, None), (7, "", "xx", 1), (7, "", "xx", 1), (8, rows[0][1], "xx", 2), (9, rows[1][1], None, 2)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, of int")
    trusted = spark.createDataFrame([(i,) for i in range(200)] + [(None,)], "doc_id bigint")
    judge = lambda docs, trusted: quality.judge(quality.add_perplexity(docs, trusted, order=4), trusted)
    judged = judge(docs, trusted).collect()
    assert len(judged) == len(rows)
    assert not any(r.accepted for r in judged if (r.doc_id or 0) >= 1000)
    assert sum(r.accepted for r in judged if (r.doc_id or 0) < 1000) >= 300
    assert all(r.accepted and r.perplexity is None for r in judged if not r.text)
    assert judge(docs.limit(0), trusted).count() == 0
    assert judge(docs, trusted.limit(0)).where("accepted").count() == len(rows)


def test_a_language_with_few_trusted_documents_keeps_its_clean_ones(spark):
    rng = random.Random(6)
    rows = [(i, lang, middle * math.exp(rng.gauss(0, 0.1))) for i, (lang, middle) in enumerate([("en", 4.0)] * 4000 + [("fr", 7.0)] * 1000)]
    scored = spark.createDataFrame(rows, "doc_id bigint, lang string, perplexity double")
    trusted = spark.createDataFrame([(i,) for i in [*range(3000), *range(4000, 4025)]], "doc_id bigint")
    judged = quality.judge(scored, trusted).where("lang = 'fr'")
    assert judged.where("accepted").count() >= 980
    assert judged.agg(F.max("threshold")).first()[0] < 14  # noise is still told apart
