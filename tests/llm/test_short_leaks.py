"""Short benchmark items, and those in scripts without spaces, are found anywhere in a document."""

from __future__ import annotations

from eventide.llm import decontamination


def test_short_items_are_found_inside_documents(spark):
    # questions and documents are made up for the test
    items = [(1, "Who wrote the tall blue book?"), (2, "capital of Atlantis"), (3, "月の裏側には何がありますか"), (4, "one two three four five six seven eight")]
    docs = [(10, "They asked: who wrote the tall blue book? Nobody knew."), (11, "They asked who wrote the small blue book and left."),
            (12, "They asked who wrote a small blue book and left."), (13, "The capital of Atlantis is wet."), (14, "The capital of old Atlantis is wet."),
            (15, "昨日、月の裏側には何がありますかと聞かれました。"), (16, "now nine two three four five six seven eight nine ten"), (17, "who wrote the")]
    found = decontamination.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(10, 1), (11, 1), (13, 2), (15, 3), (16, 4)}


def test_a_stock_phrase_and_scattered_words_are_no_passage(spark):
    item = [f"word{k}" for k in range(40)]
    clean = [w if k in (0, 28, *range(12, 21)) else f"other{k}" for k, w in enumerate(item)]
    docs = spark.createDataFrame([(1, " ".join(clean)), (2, " ".join(item[10:30]))], "doc_id long, text string")
    found = decontamination.contaminated(docs, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert [r.doc_id for r in found.collect()] == [2]
