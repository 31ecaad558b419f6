"""SimHash fingerprints and their groups against plain versions, on texts and numbers made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from eventide.llm import simhash
from tests.llm.test_corpus_operators import BASE, EXTRA, changed, prose


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints: list[int], distance: int = 4) -> list[int]:
    """The smallest place that links lead to, for each of the numbers."""
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for k, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= distance and group[i] != group[k]:
                low, high = sorted((group[i], group[k]))
                group = [low if g == high else g for g in group]
    return group


def flipped(value: int, rng: random.Random, bits: int) -> int:
    for bit in rng.sample(range(64), bits):
        value ^= 1 << bit
    return value


def test_groups_equal_all_pairs(spark):
    texts = [None, "", "  \n", "One", "one", "ÀB c\x0bD  e f", BASE, BASE, *(changed(BASE, k) for k in range(60)), prose(8, 3), prose(9, 3000), prose(10, 60)]
    rows = [(i, t, True, "c", 1, "s", "x", 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[6]], f"doc_id long, text string, {EXTRA}").repartition(3)
    found = simhash.similar_documents(docs).collect()
    prints = [plain_fingerprint(t) for t in texts]
    want = [(i, f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, plain_groups(prints), strict=True))]
    assert sorted(map(tuple, found)) == sorted([*want, want[6]])


def test_rows_without_id_and_empty_tables(spark):
    rows = [(None, BASE), (7, BASE), (None, "alone")]
    found = simhash.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(None, 7), (7, 7), (None, None)}
    assert simhash.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_very_long_texts_are_counted_in_parts(monkeypatch):
    monkeypatch.setattr(simhash, "SHINGLES_AT_ONCE", 7)
    text = prose(11, 100)
    assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_index_finds_what_all_pairs_find(monkeypatch):
    monkeypatch.setattr(simhash, "PAIRS_AT_ONCE", 10)
    rng = random.Random(5)
    prints = [rng.getrandbits(64) for _ in range(40)]
    prints += [flipped(rng.choice(prints), rng, rng.choice([1, 3, 4, 5, 6])) for _ in range(400)]
    prints = list(dict.fromkeys(prints))
    a, b = simhash.joined_prints(np.zeros(len(prints), np.int64), np.array(prints, np.uint64), 4)
    assert all((x ^ y).bit_count() for x, y in zip(a.tolist(), b.tolist(), strict=True))
    place = {p: i for i, p in enumerate(prints)}
    label = np.arange(len(prints))
    label = simhash._united(label, np.array([place[x] for x in a.tolist()]), np.array([place[x] for x in b.tolist()]))
    want = plain_groups(prints)
    assert len({(label[place[p]], want[i]) for i, p in enumerate(prints)}) == len(set(want)) == len({label[place[p]] for p in prints})


def test_every_pair_within_the_distance_shares_a_piece():
    rng = random.Random(6)
    for n in (10, 10**9, 10**12):
        masks = simhash.piece_masks(n, 4)
        assert all(n / 2 ** m.bit_count() <= simhash.BUCKET for m in masks)
        for _ in range(300):
            a = rng.getrandbits(64)
            b = flipped(a, rng, 4)
            assert any(a & m == b & m for m in masks)


def test_large_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 10)
    texts = [changed(BASE, k, 2 * k) for k in range(90)] + [prose(k, 40) for k in range(30)]
    found = simhash.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(plain_groups([plain_fingerprint(t) for t in texts])))
