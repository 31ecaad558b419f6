"""The filter audit against a plain count over all orders, on documents made up for the tests."""

from __future__ import annotations

import random
from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from eventide.llm import filter_audit, queries

WORDS = ["Ab", "cd", "ef", "GHI", "é", "#", "x*y", "|", " "]


def texts() -> list[str | None]:
    rng = random.Random(4)
    made = [" \t".join(rng.choice(WORDS[: rng.choice([1, 3, 5, 9])]) + str(rng.randrange(rng.choice([1, 500]))) for _ in range(rng.choice([0, 3, 199, 200, 260]))) for _ in range(80)]
    return [None, "", " \n", *made, *made[:20], None]


def fails(text: str, earlier: set[str]) -> str:
    words = text.replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    capitals = sum("A" <= c <= "Z" for c in text)
    rules = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 3 * len(text), any(c in text for c in "#$%&*|"), text in earlier]
    return "".join(f for f, failed in zip("ABCDE", rules, strict=True) if failed)


def plain_audit(docs: list[tuple], labels: dict[int, tuple[int, int]]) -> list[tuple]:
    seen: set[str] = set()
    parts = defaultdict(list)
    for doc_id, text, lang in docs:
        parts[lang or ""].append((fails(text or "", seen), labels.get(doc_id, (0, 0))))
        seen.add(text or "")
    out = []
    for part, rows in parts.items():
        totals: Counter[str] = Counter()
        steps = []
        for order in permutations("ABCDE"):
            for at, own in enumerate(order):
                before = set(order[:at])
                removed = [label for failed, label in rows if own in failed and not before & set(failed)]
                totals[own] += len(removed)
                steps.append((part, "".join(order), at + 1, sum(not (before | {own}) & set(f) for f, _ in rows), len(removed),
                              sum(own in f and bool(before & set(f)) for f, _ in rows), sum(f == own for f, _ in rows),
                              sum(x[0] for x in removed), sum(x[1] for x in removed), own))
        out += [(*s[:-1], totals[s[-1]], s[-1]) for s in steps]
    return sorted(out)


def test_report_equals_a_count_over_all_orders(spark, tmp_path):
    docs = [(i, t, [None, "en", "de", "en"][i % 4]) for i, t in enumerate(texts())]
    labels = {i: (i % 3 == 0, i % 5 == 0) for i in range(0, len(docs), 2)}
    rows = [(*d, True, "x") for d in docs]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, A boolean, part string").repartition(4).write.parquet(str(tmp_path / "documents.parquet"))
    marked = [(i, int(q), int(t)) for i, (q, t) in labels.items()]
    spark.createDataFrame([*marked, (None, 1, 1), (1, None, None), marked[0]], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    found = queries.audit_filters(spark, str(tmp_path))
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley", "filter"]
    assert sorted(map(tuple, found.collect())) == plain_audit(docs, labels)


def test_rows_that_share_an_id_or_have_none_count_each(spark):
    rows = [(1, "p", True, False), (1, "p", False, True), (None, "p", True, True), (None, "p", None, False)]
    lists = filter_audit.posting_lists(spark.createDataFrame(rows, "doc_id long, part string, x boolean, y boolean"), ["x", "y"])
    first = {(r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails) for r in filter_audit.audit(lists, "xy").collect()}
    assert first == {("xy", 1): (2, 2, 0, 1), ("xy", 2): (1, 1, 1, 1), ("yx", 1): (2, 2, 0, 1), ("yx", 2): (1, 1, 1, 1)}


def test_an_empty_table_has_no_parts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert filter_audit.audit(filter_audit.posting_lists(filter_audit.text_failures(docs), "ABCDE"), "ABCDE").count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_merged_lists_count_every_id_once(seed):
    rng = random.Random(seed)
    lists = [sorted(rng.sample(range(rng.choice([50, 5000])), rng.choice([0, 1, 40]))) for _ in range(5)]
    want = Counter(sum(1 << k for k, ids in enumerate(lists) if x in ids) for x in set().union(*lists))
    assert filter_audit.memberships(lists) == want
    ids = sorted(rng.sample(range(1000), 60))
    assert all(filter_audit.gallop(ids, at, x) == bisect_left(ids, x) for at in range(60) for x in range(ids[at] + 1, 1001))
