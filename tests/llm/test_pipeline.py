import os

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_stages_keep_the_columns_and_take_effect(spark, base):
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, base)
        assert kept.columns == docs.columns
        assert 0 < kept.count() <= docs.count()


def test_a_document_without_an_id_passes_the_quality_stage(spark, base):
    docs = spark.read.parquet(f"{base}/documents.parquet").selectExpr("nullif(doc_id, 1) AS doc_id", "text", "lang")
    assert corpus_pipeline.keep_good(spark, docs, base).where("doc_id IS NULL").count() == 1


def test_whole_pipeline(spark, base):
    tokens = corpus_pipeline.run(spark, base)
    assert tokens.columns == ["doc_id", "tokens"]
    assert 0 < tokens.count() < 200 and not tokens.where("size(tokens) = 0").count()


def test_no_documents(spark, base):
    docs = spark.read.parquet(f"{base}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, base).count() == 0
