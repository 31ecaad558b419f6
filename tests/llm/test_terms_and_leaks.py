"""Terms that reveal personal data are judged by their support, and no allowed change of words hides a leak.

All names, addresses and questions are made up for the tests.
"""

from __future__ import annotations

import math
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from eventide.llm import decontamination, disclosure
from tests.llm.test_corpus_operators import prose


def removed(spark, texts: list[str]) -> dict[int, set[str]]:
    rows = disclosure.sanitise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return {r.doc_id: {s.value for s in r.spans if s.kind == "term"} for r in rows}


def test_a_term_of_one_text_is_removed_there_only(spark):
    others = [prose(k, 60) for k in range(100, 300)]
    found = removed(spark, ["Li Quosim writes from l@b.org", "Quosim was here, and Li", *others])
    assert found[0] >= {"Li", "Quosim"}
    assert not any(found[k] for k in range(1, len(others) + 2))


def test_a_term_of_several_texts_is_removed_everywhere(spark):
    others = [prose(k, 60) for k in range(100, 400)]
    found = removed(spark, [*(f"{prose(k, 9)} Quosim writes from q@b.org" for k in range(4)), "Quosim was here", *others])
    assert all("Quosim" in found[k] for k in range(5))


def test_names_in_scripts_without_spaces_are_judged(spark):
    others = [f"彼は{a}と{b}を見た。" for a in "山川空海森林道橋" for b in "犬猫鳥魚馬牛羊虎"]
    found = removed(spark, ["李小明の連絡先は x@b.org です", *others])
    assert any("李小明" in term for term in found[0])
    assert not any(found[k] for k in range(1, len(found)))


def test_terms_of_a_mixed_text(spark):
    row = spark.createDataFrame([("Li 李小明 Tomは a ok OK",)], "t string").select(disclosure.terms(F.col("t")).alias("terms")).first()
    assert set(row.terms) == {"li", "李小", "小明", "tom", "ok"}


@pytest.mark.parametrize("n", range(5, 14))
def test_every_allowed_set_of_changed_words_is_found(spark, n):
    item = [f"word{k}" for k in range(n)]
    same = math.ceil(0.8 * n)
    places = list(combinations(range(n), n - same))
    docs = [(i, " ".join(["before", "it", *(f"other{k}" if k in changed else w for k, w in enumerate(item)), "after", "it"])) for i, changed in enumerate(places)]
    far = [(-1 - i, " ".join(f"other{k}" if k in changed else w for k, w in enumerate(item))) for i, changed in enumerate(combinations(range(n), n - same + 1))]
    found = decontamination.contaminated(spark.createDataFrame(docs + far, "doc_id long, text string"), spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert {r.doc_id for r in found.collect()} == {i for i, _ in docs}


def test_a_benchmark_taken_in_parts_gives_the_same(spark, monkeypatch):
    items = [(k, prose(k, 12 + k)) for k in range(12)]
    docs = [(k, f"{prose(k + 50, 20)} {items[k % 12][1]} {prose(k + 90, 20)}") for k in range(30)] + [(99, None)]
    tables = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    whole = sorted(map(tuple, decontamination.contaminated(*tables).collect()))
    monkeypatch.setattr(decontamination, "BROADCAST_SEEDS", 150)
    assert sorted(map(tuple, decontamination.contaminated(*tables).collect())) == whole
    assert {(d, i) for d, i, *_ in whole} >= {(k, k % 12) for k in range(30)}
    assert decontamination.contaminated(tables[0], tables[1].limit(0)).count() == 0
    assert decontamination.contaminated(tables[0].limit(0), tables[1]).count() == 0
