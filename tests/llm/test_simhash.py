"""Fingerprints against a plain computation, links and groups against comparing all pairs."""

import random

import numpy as np
import pytest
import xxhash

from loadonce.llm import simhash
from loadonce.llm.graph import components


def plain_fingerprint(text, size=3):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text).translate(
        {ord(c): " " for c in "\t\n\v\f\r"}).split(" ") if w]
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints, distance):
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= distance:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


@pytest.mark.parametrize("text", ["", " \n\t", "One", "one TWO", "a b c", "É É x A  b\x0bC d", "to be or not to be or not to be"])
def test_fingerprint_follows_its_definition(text):
    assert simhash.fingerprint_of(text.encode(), 3) == plain_fingerprint(text)


def flipped(random, value, most):
    for bit in random.sample(range(64), random.randint(0, most)):
        value ^= 1 << bit
    return value


@pytest.mark.parametrize("distance", [0, 1, 2, 4])
def test_close_links_connect_what_all_pairs_connect(distance):
    rng = random.Random(distance)
    seeds = [rng.getrandbits(64) for _ in range(12)]
    prints = sorted({flipped(rng, rng.choice(seeds), 4) for _ in range(300)})
    groups = np.sort(np.array([p % 3 for p in range(len(prints))]))
    a, b = simhash.close_links(groups, np.array(prints, np.uint64), distance)
    links, got = {}, {p: p for p in prints}
    for x, y in zip(a.tolist(), b.tolist()):
        got[x] = y
    for g in range(3):
        part = [p for p, of in zip(prints, groups) if of == g]
        want = plain_groups(part, distance)
        for i, p in enumerate(part):
            links.setdefault((g, want[i]), set()).add(got[p])
    assert all(len(firsts) == 1 for firsts in links.values())
    assert len({next(iter(f)) for f in links.values()}) == len(links)


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(1000, 1040)] + [(1000, 7), (5, 5)]
    found = {r.node: r.component for r in components(spark.createDataFrame(chain + star, "a bigint, b bigint")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(1000, 1040)]}


def test_crowded_nodes_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "NODE_SIZE", 16)
    rng = random.Random(3)
    hot = rng.getrandbits(64)
    prints = sorted({flipped(rng, hot, 6) for _ in range(200)} | {rng.getrandbits(64) for _ in range(50)})
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    rows = spark.createDataFrame([(p,) for p in signed], "fingerprint bigint")
    found = {r.fingerprint: r["class"] for r in simhash.fingerprint_classes(rows, 2).collect()}
    want = plain_groups(prints, 2)
    classes = {}
    for p, w in zip(signed, want):
        classes.setdefault(w, set()).add(found.get(p, p))
    assert all(len(c) == 1 for c in classes.values()) and len({min(c) for c in classes.values()}) == len(classes)


def test_near_duplicates_match_all_pairs_on_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    rows = docs.select("doc_id", "text").collect()
    prints = [plain_fingerprint(r.text or "") for r in rows]
    group = plain_groups(prints, 2)
    smallest = {g: min(r.doc_id for r, of in zip(rows, group) if of == g) for g in set(group)}
    want = {r.doc_id: (p, smallest[g]) for r, p, g in zip(rows, prints, group)}
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == want


def test_odd_rows(spark):
    schema = "doc_id bigint, text string, fingerprint string, component_id int"
    rows = [(3, None, "x", 1), (None, "", None, None), (2, " \n", "y", 2), (9, "some other text here", None, 3),
            (9, "some other text here", "z", 4), (9, "not the same at all, this one", "z", 5), (None, "one more without id", "", 6),
            (4, "word " * 50000, "", 7)]
    docs = spark.createDataFrame(rows, schema)
    found = simhash.near_duplicates(docs)
    assert found.columns == ["doc_id", "fingerprint", "component_id"]
    assert sorted((r.component_id is None, r.component_id or 0) for r in found.collect()) == [
        (False, 2), (False, 2), (False, 2), (False, 4), (False, 9), (False, 9), (False, 9), (True, 0)]
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    texts = sorted((r.text or "")[:30] for r in kept.collect())
    assert texts == sorted([" \n", "some other text here", "not the same at all, this one", "one more without id", ("word " * 6)[:30]])
    assert simhash.near_duplicates(docs.limit(0)).count() == 0 and simhash.one_of_each(docs.limit(0)).count() == 0
