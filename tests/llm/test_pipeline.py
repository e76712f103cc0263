"""The corpus pipeline from documents to sequences, on given tables and on odd ones."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_every_stage_keeps_columns_and_its_decisions_last(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    columns, kept = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, small), "stage")
        assert docs.columns == columns
        now = {r.doc_id for r in docs.select("doc_id").collect()}
        assert now <= kept and len(now) > len(kept) / 2, name
        kept = now
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == kept


def test_whole_run_on_odd_tables(spark, odd):
    assert corpus_pipeline.run(spark, odd).agg(F.max(F.col("offset") + F.col("length"))).first()[0] == 1024


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES], ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stages_on_no_rows_and_on_clashing_columns(spark, small, stage):
    docs = spark.createDataFrame([(None, None, None, None, 1), (1, "", "en", "s", 2), (1, "", "en", "s", 2), (2, "One short text", None, "s", 3)],
                                 "doc_id bigint, text string, lang string, threshold string, fingerprint int")
    for df in (docs, docs.limit(0)):
        found = stage(spark, df, small)
        assert found.count() <= df.count()
        assert found.columns == docs.columns or "sequence_id" in found.columns
