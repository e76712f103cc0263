"""Divergence of sources against counting and subtracting term by term."""

import random
import re
from collections import Counter, defaultdict

import pytest

from loadonce.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, value int, rank int"


def brute_force(rows, min_texts, top=50):
    groups, texts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        words = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups[lang or "", source or ""].update(words)
        texts[lang or ""].update(set(words))
    out = set()
    share = lambda n, total, terms: 1 + 10 ** 9 * (n + 5) // (total + 5 * terms)
    for lang in {k[0] for k in groups}:
        known = [t for t, n in texts[lang].items() if n >= min_texts]
        counts = {s: {t: c[t] for t in known} for (other, s), c in groups.items() if other == lang}
        counts[None] = {t: sum(c[t] for c in counts.values()) for t in known}
        p = {s: {t: share(n, sum(c.values()), len(known)) for t, n in c.items()} for s, c in counts.items()}
        for s in counts.keys() - {None}:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in known), o.encode(), o) for o in counts if o not in (s, None)]
            terms = [(p[None][t] - p[s][t], t.encode(), t) for t in known if counts[s][t] and p[s][t] > p[None][t]]
            for part, found in ("pair", sorted(pairs)), ("term", sorted(terms)[:top]):
                out |= {(lang, s, part, item, -v, rank) for rank, (v, _, item) in enumerate(found, 1)}
    return out


def audit(spark, rows, **options):
    found = divergence.audit(spark.createDataFrame(rows, SCHEMA).repartition(3), **options)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def made_up_rows(n, seed=3):
    rng = random.Random(seed)
    words = ["The", "the", "ÄRGER", "ärger", "naïve", "x1y", "don't", "über", "z", "语言", "éa", *(f"w{chr(97 + i)}" for i in range(20))]
    out = []
    for i in range(n):
        source = rng.choice(["big", "big", "big", "small", "Small", "ünder", None, f"rare{i % 9}"])
        text = rng.choice([" ", ", ", "\n"]).join(rng.choices(words, weights=[1 + (hash_of(source) + k) % 7 for k in range(len(words))], k=rng.randint(0, 30)))
        out.append((i, rng.choice([text, text, text, None]), rng.choice(["en", "en", "de", None]), source, 1, 2))
    return out


def hash_of(source):
    return sum((source or "").encode())


@pytest.mark.parametrize("sizes", [(1 << 16, 1 << 20, 1 << 22, 1 << 20), (10, 40, 20, 10)])
def test_matches_brute_force(spark, monkeypatch, sizes):
    for name, size in zip(("LEAST_ENTRIES", "MOST_ENTRIES", "BLOCK_RESULTS", "PIECE_BYTES"), sizes):
        monkeypatch.setattr(divergence, name, size)
    rows = made_up_rows(400)
    assert audit(spark, rows, min_texts=12) == brute_force(rows, 12)
    assert audit(spark, rows, min_texts=12, top_terms=2) == brute_force(rows, 12, top=2)


def test_no_vocabulary_no_text_and_no_rows(spark):
    rows = [(1, None, "en", "a", 0, 0), (2, "word word", "en", "b", 0, 0), (2, "word word", "en", "b", 0, 0), (3, "", "fr", None, 0, 0)]
    assert audit(spark, rows) == brute_force(rows, 30) == {("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)}
    assert audit(spark, rows, min_texts=2) == brute_force(rows, 2)
    assert audit(spark, []) == set()


def test_shares_stay_exact_for_very_large_counts(spark):
    count, total, terms = 3 * 10 ** 14 + 7, 10 ** 15 + 1, 12345
    df = spark.createDataFrame([(count, total, terms)], "c bigint, n bigint, v bigint")
    from pyspark.sql import functions as F
    got = df.select(divergence.share(F.col("c"), F.col("n"), F.col("v"), 5)).first()[0]
    assert got == 1 + 10 ** 9 * (count + 5) // (total + 5 * terms)
