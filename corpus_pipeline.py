"""From raw documents to packed training sequences: each stage takes the documents that the one before it kept.

``run(spark, data_dir)`` filters toxic and poor documents, keeps one of each group of near duplicates, removes
documents that contain benchmark items, and packs the rest. Every stage's result is written to the folder that the
cluster shares and read again, so a lost executor never sends the run back further than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadonce.llm import leaks, packing, quality, simhash, toxicity
from loadonce.llm.common import written
from loadonce.sources.tables import read


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity is below one half, learned from the labelled ones among them."""
    model = toxicity.fit(docs, read(spark, data_dir, "labels", ["doc_id", "toxic"]))
    return docs.where(toxicity.toxicity(F.col("text"), model) < 0.5)


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that read like those labelled good in their language."""
    trusted = read(spark, data_dir, "labels", ["doc_id", "quality"]).where("quality = 1")
    measure, limit, good = "perplexity of the text", "limit of the perplexity", "perplexity is within the limit"
    scored = written(quality.add_perplexity(docs, trusted, name=measure), "perplexities")
    return quality.judge(scored, trusted, perplexity=measure, threshold=limit, accepted=good).where(f"`{good}`").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose fingerprints over three-word shingles are linked by at most two bits."""
    return simhash.one_of_each(docs, shingle_words=3, distance=2)


def remove_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark, exact or edited."""
    return leaks.without_leaks(docs, read(spark, data_dir, "benchmark", ["item_id", "text"]))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the documents' token ids in sequences of at most 1024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(docs, tokenizer, 1024).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", keep_good_text),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", remove_benchmark),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``data_dir``; returns the packed sequences."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
