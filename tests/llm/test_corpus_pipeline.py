"""The pipeline over the smallest tables, the odd ones, and no documents at all."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_the_columns(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
        mixed = corpus_pipeline.run(spark, folder)
        assert mixed.columns == docs.columns
        assert 0 < mixed.count() < docs.count()


def test_empty_table(spark, sf_small):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf_small)
        assert docs.isEmpty()
