"""The corpus pipeline on tables with nulls and repeated rows."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F


def test_what_is_left_is_encoded_and_restored(spark, odd_dir):
    documents = spark.read.parquet(f"{odd_dir}/documents.parquet")
    rows = corpus_pipeline.run(spark, odd_dir)
    assert 0 < rows.count() < documents.count()
    assert rows.where(~F.col("restored") | F.col("restored").isNull()).count() == 0
    assert rows.join(documents, "doc_id", "left_anti").count() == 0
    assert rows.select("doc_id").distinct().count() == rows.count()


def test_stages_take_a_corpus_without_texts(spark, odd_dir):
    documents = spark.read.parquet(f"{odd_dir}/documents.parquet").select(corpus_pipeline.COLUMNS)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents.where(F.lit(False)), odd_dir).count() == 0
