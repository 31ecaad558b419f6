"""Passages of benchmark items in a corpus, found by spaced seeds that tolerate changed words.

A seed hashes the words of a window at the positions its mask keeps. Windows of documents are joined with windows of
benchmark items on these hashes, so a match may differ at the other positions. Each hit is then verified on the words
around it. The masks are chosen so that no allowed number of changed words can hide a passage. All of it is built-in
expressions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cache, reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.joins import bounded_broadcast
from eventide.llm.rows import stored

SPAN = 8  # words in a window
LONGEST_KEPT = 6  # words of a window that a seed hashes, at most
REACH = 16  # words before and after a window that are compared as well
STRETCH = 32  # windows that share the words around them
MIN_WORDS = 13  # words that a passage of a long item has at least, changed ones among them
SAME = 0.8  # share of these words that are the item's own
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"  # written without spaces
BROADCAST_SEEDS = 2_000_000  # seeds of a benchmark that every task may hold; a larger one is taken in parts


def words(text: Column) -> Column:
    """The lower-case words of a text: runs of letters and digits. A null text has none.

    In scripts without spaces between words, each letter is one.
    """
    low = F.lower(F.coalesce(text, F.lit("")))
    spaced = F.when(F.regexp_like(low, F.lit(r"[^\x{0}-\x{DFF}]")), F.regexp_replace(low, UNSPACED, " $0 ")).otherwise(low)
    return F.filter(F.split(spaced, r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _kept(n_words: int, n_kept: int) -> list[str]:
    """The masks that keep ``n_kept`` of ``n_words`` words, so that any others may differ."""
    return ["".join("01"[i in kept] for i in range(n_words)) for kept in combinations(range(n_words), n_kept)]


@cache
def masks_for(n_words: int, n_same: int) -> tuple[str, ...]:
    """Masks that find a passage of ``n_words`` words when any ``n_same`` of them are as in the item.

    Whatever the other places are, some mask ignores those in some window of SPAN words. Masks are chosen one after
    the other by how many sets of places they add, and keep as many words as allows it. A passage of one window
    takes all masks that keep ``n_same`` words.
    """
    if n_words <= SPAN:
        return tuple(_kept(n_words, n_same))

    def found(mask: str) -> set[tuple[int, ...]]:
        windows = [{at + i for i, c in enumerate(mask) if c == "1"} for at in range(n_words - SPAN + 1)]
        return {places for places in changes if any(window.isdisjoint(places) for window in windows)}

    changes = list(combinations(range(n_words), n_words - n_same))
    for n_kept in range(LONGEST_KEPT, 0, -1):
        by_mask = {mask: found(mask) for mask in _kept(SPAN, n_kept)}
        left, chosen = set(changes), []
        while left and (best := max(by_mask, key=lambda m: len(by_mask[m] & left))) not in chosen:
            chosen.append(best)
            left -= by_mask[best]
        if not left:
            return tuple(chosen)
    raise ValueError(f"no mask finds {n_words} words of which {n_same} are the same")


def _seeds(rows: DataFrame, key: str, masks: Sequence[str]) -> DataFrame:
    """``key``, ``at``, ``seed``, ``near`` and ``near_at`` for each window of the ``words`` of each row and each mask.

    The window begins at word ``at``. ``near`` holds the hashes of the words around it, from word ``near_at`` on: those
    of a stretch of STRETCH windows and REACH words on both sides, so that a window is verified without its text. Words
    past the end of a text are nulls, so that a short text has windows too.
    """
    def stretch(hashes: Column, begin: Column) -> Column:
        near_at = F.greatest(begin - REACH, F.lit(0))
        return F.struct(begin.alias("begin"), near_at.alias("near_at"), F.slice(hashes, near_at + 1, begin - near_at + STRETCH + SPAN + REACH).alias("near"))

    begins = F.sequence(F.lit(0), F.size("words") - 1, F.lit(STRETCH))
    # the array around the hashes has them computed once for all stretches
    cut = F.transform(F.array(F.transform("words", lambda w: F.hash(w))), lambda h: F.transform(begins, lambda b: stretch(h, b)))
    stretches = rows.select(key, F.inline(cut[0]))
    shifted = [F.slice("near", F.col("begin") - F.col("near_at") + 1 + i, F.lit(STRETCH)).alias(f"w{i}") for i in range(SPAN)]
    stretches = stretches.select(key, "near", "near_at", *shifted, F.sequence("begin", F.col("begin") + F.size(shifted[0]) - 1).alias("at"))
    windows = stretches.select(key, "near", "near_at", F.inline(F.arrays_zip("at", *(f"w{i}" for i in range(SPAN)))))
    hashes = [F.xxhash64(F.lit(int(f"1{m}", 2)), *(f"w{i}" for i, c in enumerate(m) if c == "1")) for m in masks]
    return windows.select(key, "at", "near", "near_at", F.explode(F.array(*hashes)).alias("seed"))


def contaminated(docs: DataFrame, benchmark: DataFrame, min_words: int = MIN_WORDS, same: float = SAME) -> DataFrame:
    """The documents (doc_id, text) that hold a passage of a benchmark item (item_id, text).

    A passage counts if, around a seed, at least ``same`` of ``min_words`` words in a row stand in the document as in the item;
    for a shorter item, of its own words. Returns doc_id, item_id, n_words, the most words found in place, and start,
    the first word of such a passage, with one row for each document and item. Texts without words never match.
    """
    items = benchmark.select("item_id", words(F.col("text")).alias("words")).filter(F.size("words") > 0)
    worded = docs.select("doc_id", words(F.col("text")).alias("words")).filter(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(min_words))
    sizes = {r.n: r.words for r in items.groupBy(length.alias("n")).agg(F.sum(F.size("words")).alias("words")).collect()}
    if not sizes:
        none = F.lit(None).cast(items.schema["item_id"].dataType)
        return docs.limit(0).select("doc_id", none.alias("item_id"), F.lit(0).alias("n_words"), F.lit(0).alias("start"))
    masks = {n: masks_for(n, math.ceil(same * n)) for n in sizes}
    parts = math.ceil(sum(sizes[n] * len(masks[n]) for n in sizes) / BROADCAST_SEEDS)
    if parts > 1:  # the documents are read once for each part of the items
        part = F.pmod(F.xxhash64("item_id", "words"), F.lit(parts))
        found = [stored(_passages(worded, items.filter(part == k), masks, min_words, same), "passages") for k in range(parts)]
        return reduce(DataFrame.union, found).groupBy("doc_id", "item_id").agg(F.max("n_words").alias("n_words"), F.min("start").alias("start"))
    return _passages(worded, items, masks, min_words, same)


def _passages(worded: DataFrame, items: DataFrame, masks: dict[int, tuple[str, ...]], min_words: int, same: float) -> DataFrame:
    """The passages of ``items`` (item_id, words) in ``worded`` (doc_id, words), found by the masks for each length of item."""
    seeds = []
    for n, own in masks.items():
        windows = _seeds(items.filter(F.least(F.size("words"), F.lit(min_words)) == n), "item_id", own)
        seeds.append(windows.filter("at = 0") if n <= SPAN else windows)
    seeds = reduce(DataFrame.union, seeds).select("item_id", F.col("at").alias("item_at"), "seed").distinct()
    hashed = items.select("item_id", F.transform("words", lambda w: F.hash(w)).alias("item_words"))
    every = sorted({mask for own in masks.values() for mask in own})
    hits = _seeds(worded, "doc_id", every).join(F.broadcast(seeds), "seed").join(bounded_broadcast(hashed), "item_id")

    before = F.least(F.col("at"), F.col("item_at"), F.lit(REACH))
    here = F.slice("near", F.col("at") - F.col("near_at") - before + 1, before + SPAN + REACH)
    there = F.slice("item_words", F.col("item_at") - before + 1, before + SPAN + REACH)
    alike = F.zip_with(here, there, lambda a, b: a == b)

    def equal(places: Column) -> Column:
        return F.size(F.filter(places, lambda x: x))

    begins = F.sequence(F.lit(0), F.greatest(F.size("alike") - min_words, F.lit(0)))
    densest = F.array_max(F.transform(begins, lambda i: equal(F.slice("alike", i + 1, F.lit(min_words)))))
    needed = F.ceil(same * F.least(F.size("item_words"), F.lit(min_words)))
    found = hits.select("doc_id", "item_id", alike.alias("alike"), equal(alike).alias("n_words"), (F.col("at") - before).alias("start"), needed.alias("needed"))
    return (found.filter("n_words >= needed").filter(densest >= F.col("needed")).groupBy("doc_id", "item_id")
            .agg(F.max("n_words").alias("n_words"), F.min("start").alias("start")))
