"""The text operators applied with production settings to whole tables: each takes a session and a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadonce.llm import codes, copies, divergence, leaks, packing, pages, quality, shards, simhash, suffix_tree, tokens, toxicity, vectors
from loadonce.llm.common import id_remainder, written
from loadonce.session import shared_folder
from loadonce.sources.tables import read

SEQUENCE_TOKENS = 1024
SHARD_BYTES = 64 << 20


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labelled ones is held out of training, to measure accuracy on."""
    held_out = id_remainder("doc_id", 5) == 0
    docs = read(spark, data_dir, "documents", ["doc_id", "text"])
    model = toxicity.fit(docs, read(spark, data_dir, "labels", ["doc_id", "toxic"]).where(~held_out))
    scored = toxicity.score_documents(docs, model, score_column="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document under a model of the documents labelled good, and whether its language accepts it."""
    docs = read(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    trusted = read(spark, data_dir, "labels", ["doc_id", "quality"]).where("quality = 1")
    return quality.judge(written(quality.add_perplexity(docs, trusted).drop("text"), "perplexities"), trusted)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document contains, with the similarity of the document's best passage."""
    return leaks.find_leaks(read(spark, data_dir, "documents", ["doc_id", "text"]), read(spark, data_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(read(spark, data_dir, "documents", ["doc_id", "text"]), shingle_words=3, distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page and its length in code points."""
    found = pages.extract(read(spark, data_dir, "pages", ["page_id", "url", "html"]))
    return found.withColumn("n_chars", F.char_length("text").cast("bigint"))


def document_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every document, by single words and by a suffix tree; a seventh is held out of training."""
    held_out = id_remainder("doc_id", 7) == 2
    found = suffix_tree.log_probabilities(read(spark, data_dir, "documents", ["doc_id", "text"]), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                        F.col("base").alias("base_score"), "score")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard of every document, by extendible hashing into shards of at most 64 MB of text."""
    docs = read(spark, data_dir, "documents", ["doc_id", "text"])
    sized = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"))
    return shards.assign(sized, F.col("n_bytes"), SHARD_BYTES)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors of highest inner product for every hundredth vector, searched among all others."""
    return vectors.nearest(read(spark, data_dir, "embeddings", ["vec_id", "embedding"]), F.col("vec_id") % 100 == 0, k=10)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one training sequence.

    Counts are kept beside the sessions' own folders in the shared checkpoint folder, so that a later run encodes only
    texts that are new.
    """
    cache = shared_folder(spark).rpartition("/")[0] + "/token-count-cache"
    counts = tokens.count_tokens(read(spark, data_dir, "documents", ["doc_id", "text"]), _tokenizer(), cache)
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of 1024 tokens, each with a checksum of its token ids."""
    pieces = packing.pack(read(spark, data_dir, "documents", ["doc_id", "text"]), _tokenizer(), SEQUENCE_TOKENS)
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source's words stray from its language and from every other source, to find odd or broken sources."""
    return divergence.audit(read(spark, data_dir, "documents", ["text", "lang", "source"]))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the one that stays of all documents with the same text: the latest, by its id."""
    found = copies.find_copies(read(spark, data_dir, "documents", ["doc_id", "text"]), keep="largest")
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector in four bytes, what that costs in precision, also by label, and a digest of the codebooks."""
    coded, books = codes.compress(read(spark, data_dir, "embeddings", ["vec_id", "embedding", "label"]))
    return coded.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
                        F.lit(codes.codebooks_digest(books)).alias("codebooks_sha256"))
