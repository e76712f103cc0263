"""Toxicity of a text from averaged character n-gram embeddings under a linear softmax.

A word's vectors are those of the character n-grams in it, so a misspelling that training never saw shares most of its
vectors with the word it hides. Toxic words are rare in a long text and would vanish in an average over all of it, so
texts are averaged passage by passage and the most toxic passage decides.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadonce.llm.common import in_chunks, ready

BUCKETS = 1 << 17
GRAMS = (3, 4, 5, 6)
START = 1.0
STEP, STEPS = 64, 4  # a passage is four steps of 64 bytes, and starts at every step
#: A passage with fewer n-grams counts as if the others were neutral, so that a few odd letters decide nothing.
LEAST = 400
#: A word repeated on the spot says no more than once; otherwise its own small weight would fill the passage.
REPEATS = re.compile(rb"( [^ ]+)\1+(?= )")
FOLD = bytes(32 if b in b"\t\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))


def folded(text: bytes) -> bytes:
    """Lower-case letters, plain spaces around every word, no immediate repeats."""
    return REPEATS.sub(rb"\1", (b" " + text + b" ").translate(FOLD))


def gram_buckets(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length: the bucket of the n-gram at each byte, and whether it lies within one word.

    The spaces around a word count as its first and last character. ``data`` is folded text along its last axis.
    """
    data = np.concatenate([data, np.full((*data.shape[:-1], max(GRAMS) - 1), 32, np.uint8)], axis=-1)
    width = data.shape[-1] - max(GRAMS) + 1
    code, broken = np.zeros(data.shape[:-1] + (width,), np.uint32), np.zeros(data.shape[:-1] + (width,), bool)
    for at in range(max(GRAMS)):
        letter = data[..., at:at + width]
        code = code * np.uint32(0x01000193) + letter + np.uint32(1)
        if at + 1 in GRAMS:
            yield (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - 17), ~broken
        if at:
            broken = broken | (letter == 32)


@dataclass
class ToxicityModel:
    """``weight[bucket]`` is an n-gram's embedding times the difference of the two softmax rows; its size is fixed."""

    weight: np.ndarray
    bias: float
    slope: float
    shift: float

    def passages(self, texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of every passage of ``texts``, and where each text's passages begin."""
        parts = [folded(text) for text in texts]
        data = np.frombuffer(b"".join(parts), dtype=np.uint8)
        lengths = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
        total, number = np.zeros(len(data)), np.zeros(len(data), np.int64)
        for bucket, inside in gram_buckets(data):
            total += np.where(inside, self.weight[bucket], 0)
            number += inside
        steps = -(-lengths // STEP)
        begins = np.cumsum(steps) - steps
        text = np.repeat(np.arange(len(parts)), steps)
        starts = (np.cumsum(lengths) - lengths)[text] + (np.arange(len(text)) - begins[text]) * STEP
        ends = np.minimum(np.arange(len(text)) + STEPS, (begins + steps)[text])
        sums = [np.r_[0, np.cumsum(np.add.reduceat(x, starts))] for x in (total, number)]
        total, number = (s[ends] - s[:-1] for s in sums)
        return total / np.maximum(number, LEAST) + self.bias, begins

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probability of the toxic label for each whole text."""
        odds, begins = self.passages(texts)
        return 1 / (1 + np.exp(-np.clip(self.slope * np.maximum.reduceat(odds, begins) + self.shift, -500, 500)))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve through labels ``y``, by damped Newton steps."""
    scale = np.std(x) or 1.0
    z, w = np.c_[x / scale, np.ones(len(x))], np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        slope = z.T @ (p - y) / len(y) + 1e-3 * w
        w -= np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z / len(y) + 1e-3 * np.eye(2), slope)
    return max(float(w[0]), 1e-6) / scale, float(w[1])


def train(texts: list[bytes], toxic: np.ndarray, size: int = 8, epochs: int = 12, rate: float = 16,
          seed: int = 7) -> ToxicityModel:
    """Learn embeddings and softmax together from labelled texts.

    The first epochs learn from all passages of a toxic text; later ones only from its passages that look toxic by
    then, as the others are ordinary text. With labels of one kind only, every score is 0 or 1 accordingly.
    """
    toxic = np.asarray(toxic, dtype=float)
    if len(set(toxic.tolist())) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 0.0, 0.0, 30.0 if toxic.any() else -30.0)
    random = np.random.default_rng(seed)
    width = STEP * STEPS
    parts = [folded(text) + b" " * width for text in texts]
    data = np.frombuffer(b"".join(parts), dtype=np.uint8)
    ends = np.cumsum([len(p) for p in parts])
    starts = [np.arange(end - len(p), max(end - len(p) + 1, end - width), width // 2) for end, p in zip(ends, parts)]
    owner, starts = np.repeat(np.arange(len(parts)), [len(s) for s in starts]), np.concatenate(starts)
    vectors = random.normal(0, 0.1, (BUCKETS, size)).astype(np.float32)
    row, bias, seen, row_seen = random.normal(0, 1, size).astype(np.float32), 0.0, np.full(BUCKETS, START, np.float32), 1e-6
    for epoch in range(epochs):
        use = np.ones(len(starts), dtype=bool)
        if epoch >= 2:
            model = ToxicityModel((vectors @ row).astype(np.float32), bias, 1.0, 0.0)
            odds = np.concatenate([_odds(model, data, starts[at:at + 512]) for at in range(0, len(starts), 512)])
            best = np.full(len(parts), -np.inf)
            np.maximum.at(best, owner, odds)
            use = (toxic[owner] == 0) | (odds >= np.minimum(best[owner], 0.0))
        chosen = random.permutation(np.flatnonzero(use))
        # A toxic text weighs the same however long it is, as most passages of a long one are ordinary text.
        weigh = np.where(toxic[owner] == 1, 1 / np.maximum(np.bincount(owner[chosen], minlength=len(parts)), 1)[owner], 1.0)
        total = np.bincount(toxic[owner[chosen]].astype(int), weights=weigh[chosen], minlength=2)
        balance = weigh * (0.5 * len(chosen) / np.maximum(total, 1e-3 * len(chosen)))[toxic[owner].astype(int)]
        step = int(np.clip(len(chosen) // 64, 16, 256))  # few texts still make enough steps
        for at in range(0, len(chosen), step):
            batch = chosen[at:at + step]
            grams = list(gram_buckets(data[starts[batch][:, None] + np.arange(width)]))
            number = np.maximum(sum(inside.sum(axis=1) for _, inside in grams), LEAST)
            weight = np.einsum("be,e->b", vectors, row)  # too little work for the threads that @ would start
            odds = sum(np.where(inside, weight[bucket], 0).sum(axis=1) for bucket, inside in grams) / number + bias
            error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - toxic[owner[batch]]) * balance[batch]
            # All n-grams of a passage share its error, so one number a bucket carries the gradient of both layers.
            pull = np.zeros(BUCKETS)
            for bucket, inside in grams:
                each = np.broadcast_to((error / number)[:, None], bucket.shape)[inside]
                pull += np.bincount(bucket[inside], weights=each, minlength=BUCKETS)
            touched = np.flatnonzero(pull)
            pull = pull[touched].astype(np.float32)
            change = np.einsum("b,be->e", pull, vectors[touched])
            seen[touched] += pull * pull
            vectors[touched] -= np.outer(rate * pull / np.sqrt(seen[touched]), row)
            row_seen += float(change @ change)
            row -= (0.1 * change / math.sqrt(row_seen)).astype(np.float32)
            bias -= 0.05 * float(error.mean())
    model = ToxicityModel((vectors @ row).astype(np.float32), bias, 1.0, 0.0)
    worst = in_chunks(texts, lambda part: np.maximum.reduceat(*model.passages(part)))
    model.slope, model.shift = _logistic(worst, toxic)
    return model


def _odds(model: ToxicityModel, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    grams = list(gram_buckets(data[starts[:, None] + np.arange(STEP * STEPS)]))
    number = np.maximum(sum(inside.sum(axis=1) for _, inside in grams), LEAST)
    return sum(np.where(inside, model.weight[bucket], 0).sum(axis=1) for bucket, inside in grams) / number + model.bias


def fit(docs: DataFrame, labels: DataFrame, per_label: int = 2000, id_column: str = "doc_id",
        text_column: str = "text", label_column: str = "toxic") -> ToxicityModel:
    """Train on a bounded sample of labelled documents: ``per_label`` of each label, by a hash of the id.

    Their texts are used whole, so the driver holds as much as 2 * ``per_label`` documents are long. Of rows that share an
    id and a label one counts. Rows without a label or with any but 0 and 1 are not used; a null text is an empty one.
    """
    wanted = labels.select(F.col(id_column).alias("labelled"), F.col(label_column).cast("int").alias("is_toxic"))
    sample = None
    for label in (0, 1):
        part = wanted.where(F.col("is_toxic") == label).orderBy(F.xxhash64("labelled"), "labelled").limit(per_label)
        sample = part if sample is None else sample.union(part)
    text = F.coalesce(F.col(text_column).cast("string"), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_column).alias("labelled"), text.alias("bytes")).join(F.broadcast(sample), "labelled")
    found = rows.groupBy("labelled", "is_toxic").agg(F.min("bytes").alias("bytes")).collect()
    found.sort(key=lambda r: (r.labelled, r.is_toxic))
    return train([bytes(r.bytes) for r in found], np.array([r.is_toxic for r in found]))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Toxicity from 0 to 1 of a whole text; a null text counts as an empty one."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(in_chunks(texts, model.scores))

    return score(text.cast("string").cast("binary"))


def score_documents(docs: DataFrame, model: ToxicityModel, text_column: str = "text", score_column: str = "toxicity") -> DataFrame:
    """``docs`` with the toxicity of each whole text; a column already called ``score_column`` is replaced."""
    ready(docs.sparkSession)
    return docs.withColumn(score_column, toxicity(F.col(text_column), model))
