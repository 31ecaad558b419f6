"""Blocks of clusters of near copies stay small enough to compare in one task."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventide.llm import near_dedup
from tests.llm.test_corpus_operators import changed, model_components, prose


def test_many_short_sets_are_cut_into_small_blocks(spark):
    short = spark.range(50_000).select(F.lit(22).alias("n_shingles")).agg(near_dedup.cluster_blocks()).first()[0]
    assert 50_000 / short <= near_dedup.BLOCK_SETS
    long = spark.range(100).select(F.lit(40_000).alias("n_shingles")).agg(near_dedup.cluster_blocks()).first()[0]
    assert 100 * 40_000 / long <= near_dedup.BLOCK_ELEMENTS


def test_blocks_of_few_sets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SETS", 5)
    texts = [changed(prose(1, 40), k % 40) + f" {k}" for k in range(50)]
    rows = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(model_components(texts, 4)[1]))
