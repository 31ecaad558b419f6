"""Corpus operators against plain models, on small rows made up for the tests.

The rows hold nulls, empty and long texts, copies, repeated rows and extra columns named like results.
"""

from __future__ import annotations

import functools
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from eventide.llm import decontamination, disclosure, edited_counts, exact_dedup, near_dedup, packing, sharding, token_store, toxicity, url_rules
from eventide.llm.encoding import default_vocabulary, encoder
from eventide.llm.words import shingles, text_bytes, word_hashes
from eventide.session import work_dir

WORDS = [a + b for a in ("ba", "lo", "mi", "ter", "un", "Ést") for b in ("ra", "ne", "vo", "s", "tik")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", ".\n"]) for _ in range(n))


def changed(text: str, *places: int) -> str:
    words = text.split(" ")
    for k in places:
        words[k] = f"x{k}"
    return " ".join(words)


BASE = prose(1, 200)
TEXTS = [None, "", " \n ", "one", BASE, BASE, changed(BASE, 9), changed(BASE, 9, 60), changed(BASE, *range(0, 200, 9)), prose(2, 30), prose(3, 5000),
         "don't  stop\t'tis  1,234 <|endoftext|>", "w" * 3000, prose(2, 30)]
EXTRA = "kept boolean, component_id string, keep_id int, shard string, length string, _rank int"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, "c", 1, "s", "x", 0) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[4]], f"doc_id long, text string, {EXTRA}").repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


@functools.cache
def fresh_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_vocabulary())


def ids(text: str | None) -> list[int]:
    return [*fresh_tokenizer().encode(text or "", add_special_tokens=False).ids, 0]


def crc(values: list[int]) -> int:
    return zlib.crc32(np.array(values, "<u4").tobytes())


def test_special_tokens_in_texts_are_single_ids():
    texts = ["<|endoftext|>", "a  <|endoftext|>  b", "x<|endoftext|><|endoftext|>y", "<|endo", "ftext|>", "<|endoftext"]
    found, offsets = encoder(default_vocabulary()).encode(pa.array(texts))
    assert [found[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:], strict=True)] == [ids(t)[:-1] for t in texts]
    assert found[: offsets[1]].tolist() == [50256]


def test_token_store_round_trip(spark, docs, empty):
    path = work_dir(spark, "store")
    token_store.write_store(docs, path, default_vocabulary())
    read = token_store.read_store(spark, path, lambda x: x.tolist(), "array<long>").collect()
    at = 0
    for r in sorted(read, key=lambda r: (r.doc_id, r.start)):
        assert (r.start, r.value) == (at, ids(TEXTS[r.doc_id]))
        at += r.n_tokens
    assert len(read) == len(TEXTS) + 1
    path = work_dir(spark, "store")
    token_store.write_store(empty, path, default_vocabulary())
    assert token_store.read_store(spark, path, len, "long").count() == 0


def test_ids_of_every_width_round_trip():
    values = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    offsets = np.array([0, 0, 5, 9])
    control, data = token_store.pack_ids(values, offsets)
    for k, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
        assert token_store.unpack_ids(control[k].as_py(), data[k].as_py(), b - a).tolist() == values[a:b].tolist()


def test_packing_fills_sequences_without_gaps(docs, empty):
    rows = packing.pack(packing.cut(docs, default_vocabulary(), 256), 256).collect()
    sequences = defaultdict(list)
    for r in rows:
        assert r.ids_crc32 == crc(ids(TEXTS[r.doc_id])[r.start : r.start + r.length])
        assert r.piece == 0 or r.length == 256
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    assert sum(r.length for r in rows) == sum(len(ids(t)) for t in [*TEXTS, BASE])
    assert len(sequences) <= sum(r.length for r in rows) // 256 + 2
    assert packing.pack(packing.cut(empty, default_vocabulary())).count() == 0


def test_fullest_combination_is_the_best():
    rng = random.Random(5)
    for _ in range(100):
        lengths = [rng.randint(1, 20) for _ in range(6)]
        top = max(lengths)
        rest = sorted(lengths)[:-1]
        best = max(s for m in range(1 << len(rest)) if (s := top + sum(x for k, x in enumerate(rest) if m >> k & 1)) <= 30)
        chosen = packing.fullest(Counter(lengths), 30)
        assert sum(chosen) == best and not Counter(chosen) - Counter(lengths)


def test_shards_follow_weights_and_move_few_rows(spark):
    rows = sharding.assign_shards(spark.range(8000).withColumnRenamed("id", "doc_id"), [1, 1, 2]).collect()
    sizes = Counter(r.shard for r in rows)
    assert abs(sizes[2] - 4000) < 250 and abs(sizes[0] - 2000) < 200
    assert all(r.grown_shard in (r.shard, 3) for r in rows)
    for k in sizes:
        assert sorted(r.slot for r in rows if r.shard == k) == list(range(sizes[k]))


def test_exact_copies_within_and_across_loads(spark, docs, empty):
    index = exact_dedup.DigestIndex(spark, work_dir(spark, "index"), 4)
    first = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in index.add(docs).collect()}
    assert first[4] == (5, 3, False) and first[5] == (5, 3, True) and first[0] == (1, 2, False) and first[9] == (13, 2, False)
    again = index.add(spark.createDataFrame([(100, BASE), (101, "new"), (102, "new")], "doc_id long, text string")).collect()
    assert {r.doc_id: (r.keep_id, r.kept) for r in again} == {100: (5, False), 101: (102, False), 102: (102, True)}
    assert index.add(empty).count() == 0


def model_components(texts: list[str | None], width: int) -> tuple[list[int], list[int]]:
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    label = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    label[i] = min(label[i], label[j])
    return [len(s) for s in sets], label


def test_near_copies_match_all_pairs(spark, docs, empty):
    sizes, label = model_components(TEXTS, 4)
    rows = near_dedup.near_duplicates(docs).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        assert (r.n_shingles, r.component_id, r.kept) == (sizes[r.doc_id], label[r.doc_id], label[r.doc_id] == r.doc_id)
    assert near_dedup.near_duplicates(empty).count() == 0


def test_blocks_of_large_groups_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 4)
    monkeypatch.setattr(near_dedup, "BLOCK_ELEMENTS", 700)
    rng = random.Random(8)
    texts = [changed(BASE, *rng.sample(range(200), rng.randint(0, 9))) for _ in range(60)]
    rows = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(model_components(texts, 4)[1]))


def test_signatures_estimate_similarity():
    a, b = prose(6, 3000), prose(7, 900)
    elements, bounds = shingles(*word_hashes(*text_bytes(pa.array([a, a + " " + b]))), 4)
    x, y = set(elements[: bounds[1]].tolist()), set(elements[bounds[1] :].tolist())
    marks = near_dedup.signatures(elements, bounds, 240)
    assert abs((marks[0] == marks[1]).mean() - len(x & y) / len(x | y)) < 0.12


def test_leaks_tolerate_changed_words(spark):
    item = " ".join(f"word{k}" for k in range(40))
    passage = changed(item, 7, 19, 31)
    rows = [(1, f"{prose(1, 50)} {passage} {prose(2, 50)}"), (2, prose(3, 90)), (3, " ".join(item.split()[10:16])), (4, None), (5, ""), (5, ""), (6, item.upper())]
    found = decontamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"),
                                         spark.createDataFrame([(9, item), (8, None), (7, "")], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 9), (6, 9)}


def test_toxicity_is_learnt_from_labels(spark, empty):
    texts = [prose(k, 60) + (" foulword " if k % 4 == 0 else " ") + prose(k + 1000, 20) for k in range(800)]
    docs = spark.createDataFrame([*enumerate(texts), (9000, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(600)] + [(700, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.toxicity(model).alias("s")).collect()}
    assert sum((scores[k] >= 0.5) == (k % 4 == 0) for k in range(600, 800)) >= 195
    assert 0 <= scores[9000] < 0.5
    assert toxicity.train(empty, labels).score(pa.array(["a"])).tolist() == [0.5]


def test_longest_url_rule_decides(spark):
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/")]
    urls = {"http://EXAMPLE.com/en/1?x": ("example.com/en/", "block"), "https://a.www.example.com/en/": ("www.example.com/en/", "allow"),
            "http://notexample.com/en/": ("com/", "allow"), "http://example.com": (None, "allow"), "example.com/en/": (None, "allow"), None: (None, "allow"), "x://": (None, "allow")}
    found = url_rules.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()
    assert {r.url: (r.rule, r.verdict) for r in found} == urls


def test_personal_data_matches_plain_patterns(spark):
    texts = ["1.2.3.4.5.6.7.8 0001.2.3.4 256.1.1.1", "a@b.c_d@e.f é a@b", "+1 (234) 555-1234 +12", "card 4111 1111 1111 1111, 4111111111111112", "9" * 4000, "a." * 9000 + "@b.c", "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.value) for s in r.spans] for r in disclosure.sanitise(rows).collect()}
    assert found[0] == [("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("ip", "0001.2.3.4")]
    assert found[1] == [("email", "a@b.c"), ("email", "_d@e.f")]
    assert found[2] == [("phone", "+1 (234) 555-1234")]
    assert found[3] == [("card", "4111 1111 1111 1111")]
    assert found[4] == found[6] == found[7] == [] and len(found[5]) == 1


def test_terms_that_reveal_an_address_are_removed(spark):
    near = [f"{prose(k, 20)} Zanzibo writes from z@b.org {prose(k + 50, 20)}" for k in range(5)]
    rows = spark.createDataFrame(list(enumerate([*near, *(prose(k, 60) for k in range(100, 300))])), "doc_id long, text string")
    found = disclosure.sanitise(rows).filter("doc_id = 0").first()
    assert "zanzibo" in {s.value.lower() for s in found.spans if s.kind == "term"}
    assert "Zanzibo" not in found.sanitised and "[email]" in found.sanitised


def test_a_name_beside_an_address_of_one_text_is_removed(spark):
    # the name and the address are made up for the test
    texts = [f"{prose(1, 20)} Zanzibo writes from z@b.org {prose(2, 20)}", *(f"{prose(k, 60)} writes from" for k in range(100, 300))]
    found = disclosure.sanitise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: [s.value for s in r.spans if s.kind == "term"] for r in found if r.spans} == {0: ["Zanzibo"]}
    alone = disclosure.sanitise(spark.createDataFrame([(1, texts[0])], "doc_id long, text string")).first()
    assert [s.kind for s in alone.spans] == ["email"]


def test_edited_counts_equal_fresh_counts():
    rng = random.Random(4)
    bits = ["a", "B", " ", "  ", "\n", "'s", "é", "1", ",", " word", "\u0085", "日", "<|endoftext|>", "<|endo", "ftext|>"]
    for _ in range(150):
        text = "".join(rng.choice(bits) for _ in range(rng.choice([0, 30, 400])))
        chars, tokens, _ = encoder(default_vocabulary()).count(pa.array([text]), 32)
        counted = edited_counts.CountedText(text, edited_counts.heap(chars.tolist()), edited_counts.heap(tokens.tolist()), default_vocabulary())
        for _ in range(5):
            start = rng.randrange(len(counted.text) + 2)
            counted.edit(start, start + rng.choice([0, 1, 40]), "".join(rng.choice(bits) for _ in range(rng.choice([0, 1, 9]))))
            assert (counted.tokens[1], counted.chars[1]) == (len(ids(counted.text)) - 1, len(counted.text))


def test_recount_keeps_documents_with_edits(spark, docs):
    once = docs.dropDuplicates(["doc_id"])
    edits = spark.createDataFrame([(0, 1, 0, 0, "new text"), (10, 2, 5, 9, None), (10, 1, 0, 3, " x "), (77, 1, 0, 0, "a")], "doc_id long, seq int, start int, end int, new string")
    trees = edited_counts.count_tokens(once, default_vocabulary())
    rows = edited_counts.recount(once, trees, edits, default_vocabulary()).collect()
    assert {r.doc_id for r in rows} == {0, 10}
    assert all(r.n_tokens == len(ids(r.text)) - 1 and r.n_tokens_before == len(ids(TEXTS[r.doc_id])) - 1 for r in rows)
