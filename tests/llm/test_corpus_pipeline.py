"""Stages of the corpus pipeline keep one row of each text, whatever the doc_ids are."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.test_corpus_operators import changed, prose


def test_rows_with_null_and_repeated_ids_are_kept_once(spark, tmp_path):
    a, b, c, d, e = (prose(k, 60) for k in range(20, 25))
    leak = " ".join(f"word{k}" for k in range(20))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, a), (None, a), (None, b), (1, b), (2, c), (2, c), (2, d), (None, changed(d, 59)), (None, e), (3, e), (4, e), (None, leak), (5, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs = corpus_pipeline.drop_exact_copies(spark, docs, str(tmp_path)).checkpoint()
    once = [(None, a), (1, b), (2, c), (2, d), (None, changed(d, 59)), (4, e), (None, leak)]
    assert sorted(map(str, (tuple(r) for r in docs.collect() if r.text))) == sorted(map(str, once))
    assert [r.doc_id for r in docs.collect() if not r.text] == [5]
    docs = corpus_pipeline.drop_near_copies(spark, docs, str(tmp_path)).checkpoint()
    once.remove((None, changed(d, 59)))
    assert sorted(map(str, (tuple(r) for r in docs.collect() if r.text))) == sorted(map(str, once))
    docs = corpus_pipeline.drop_leaks(spark, docs, str(tmp_path))
    once.remove((None, leak))
    assert sorted(map(str, (tuple(r) for r in docs.collect() if r.text))) == sorted(map(str, once))


def test_without_labels_no_document_is_dropped_as_toxic(spark, tmp_path):
    spark.createDataFrame([(1, None)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == 2
