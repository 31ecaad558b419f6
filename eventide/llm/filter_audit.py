"""What each filter of a corpus removes, in every order of applying them, counted from posting lists.

Documents are read once. For each part of the corpus and each range of documents, every filter has the sorted list of
those that fail it, and every label the list of those that carry it. A merge of the lists counts which documents stand in
which of them; all unions and differences that an order of filters needs are sums of these counts.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.rows import join_groups, stored


def text_failures(docs: DataFrame, min_words: int = 200, distinct_percent: int = 50, capital_percent: int = 3, marks: str = "#$%&*|") -> DataFrame:
    """``doc_id``, ``part`` (the language, empty if null) and a boolean for each of five filters that a document fails.

    A: fewer than ``min_words`` words; B: under ``distinct_percent`` of a hundred words are distinct; C: over
    ``capital_percent`` of a hundred characters are A to Z; D: one of ``marks`` occurs; E: a smaller doc_id has the same text. Words are what
    white space parts, and a null text is empty. A row without doc_id never fails E, and makes no other row fail it.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"),
                        F.array_remove(F.split(text, r"[ \x09-\x0D]+"), "").alias("words"))
    capitals = F.length(F.regexp_replace("text", "[^A-Z]+", ""))
    checked = split.select(
        "doc_id", "part", (F.size("words") < min_words).alias("A"),
        (100 * F.size(F.array_distinct("words")) < distinct_percent * F.size("words")).alias("B"),
        (100 * capitals > capital_percent * F.length("text")).alias("C"),
        (F.length(F.translate("text", marks, "")) < F.length("text")).alias("D"), F.sha2("text", 256).alias("digest"))
    checked = stored(checked, "checked-texts")
    copies = checked.groupBy("digest").agg(F.min("doc_id").alias("lowest"), F.count("*").alias("copies"))
    same = F.coalesce(F.col("doc_id") > F.col("lowest"), F.lit(False))
    return join_groups(checked, copies, "digest", "copies").withColumn("E", same).drop("digest", "lowest", "copies")


def posting_lists(rows: DataFrame, marks: Sequence[str]) -> DataFrame:
    """For each ``part`` and range of documents, their number and, for each of the boolean columns ``marks``, a sorted list.

    A list holds the rows where the column is true. Rows are known by numbers that rise with doc_id, so rows that repeat
    one, or have none, count each. Ranges are short, and a large part has many, in many tasks.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch.column("part").dictionary_encode()
            codes, ids = runs.indices.to_numpy(), batch.column("row").to_numpy()
            flags = [batch.column(m).to_numpy(zero_copy_only=False) for m in marks]
            cuts = [0, *(np.flatnonzero(codes[1:] != codes[:-1]) + 1).tolist(), len(codes)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if b > a:
                    lists = [pa.array([ids[a:b][flag[a:b]]], pa.list_(pa.int64())) for flag in flags]
                    yield pa.record_batch([batch.column("part").slice(a, 1), pa.array([b - a]), *lists], ["part", "documents", *marks])

    ordered = rows.repartitionByRange("part", "doc_id").sortWithinPartitions("part", "doc_id")
    numbered = ordered.select("part", F.monotonically_increasing_id().alias("row"), *(F.coalesce(m, F.lit(False)).alias(m) for m in marks))
    return numbered.mapInArrow(build, ", ".join(["part string, documents long", *(f"`{m}` array<long>" for m in marks)]))


def gallop(ids: Sequence[int], at: int, target: int) -> int:
    """The first place after ``at`` whose id is ``target`` or more, found in steps that double; ids[at] is less."""
    step = 1
    while at + step < len(ids) and ids[at + step] < target:
        step *= 2
    return bisect_left(ids, target, at + step // 2, min(at + step, len(ids)))


def memberships(lists: Sequence[Sequence[int]]) -> Counter[int]:
    """How many ids stand in exactly which of some sorted lists; bit k of a key stands for list k.

    The lists are merged at once. Where one list runs on below the next ids of all others, the run is passed by galloping.
    """
    counts: Counter[int] = Counter()
    at = {k: 0 for k, ids in enumerate(lists) if len(ids)}
    while at:
        heads = sorted((lists[k][place], k) for k, place in at.items())
        first = [k for head, k in heads if head == heads[0][0]]
        if len(first) > 1 or len(heads) == 1:
            run = 1 if len(first) > 1 else len(lists[first[0]]) - at[first[0]]
        else:
            run = gallop(lists[first[0]], at[first[0]], heads[1][0]) - at[first[0]]
        counts[sum(1 << k for k in first)] += run
        for k in first:
            at[k] += run
            if at[k] == len(lists[k]):
                del at[k]
    return counts


def audit(lists: DataFrame, filters: Sequence[str], labels: Sequence[str] = ()) -> DataFrame:
    """What every filter removes at its step of every order, for each part of posting lists.

    Returns part, filter_order, step (from 1) and, as numbers of documents: kept after the step; removed in it; redundant,
    failing its filter but removed before; unique_fails, failing no other filter; for each label, how many of the removed
    carry it (``<label>_lost``); shapley, the sum of what the filter removes over all orders; and filter, its name.
    """
    marks = [*filters, *labels]
    every = (1 << len(filters)) - 1

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                counts = memberships([row[m] for m in marks])
                counts[0] = row["documents"] - counts.total()
                yield pa.record_batch([pa.array([row["part"]] * len(counts)), pa.array(list(counts), pa.int32()), pa.array(list(counts.values()))], ["part", "members", "n"])

    lost = [f"{label}_lost" for label in labels]
    numbers = ["kept", "removed", "redundant", "unique_fails", *lost, "shapley"]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                members, n = (np.array([c[x] for c in part["counts"]]) for x in ("members", "n"))
                shares = [math.factorial(len(filters)) // max(1, int(m & every).bit_count()) for m in members]

                @cache
                def step(own: int, before: int) -> list[int]:
                    fails, gone = members & own != 0, members & before != 0
                    removed = fails & ~gone
                    carried = [n[removed & (members >> len(filters) + k & 1 == 1)].sum() for k in range(len(labels))]
                    return [n[~fails & ~gone].sum(), n[removed].sum(), n[fails & gone].sum(), n[members & every == own].sum(), *carried, (n * shares)[fails].sum()]

                rows = []
                for order in permutations(range(len(filters))):
                    name, before = "".join(filters[k] for k in order), 0
                    for at, k in enumerate(order, 1):
                        rows.append([part["part"], name, at, *map(int, step(1 << k, before)), filters[k]])
                        before |= 1 << k
                yield pa.record_batch([pa.array(x, pa.int32() if i == 2 else None) for i, x in enumerate(zip(*rows, strict=True))],
                                      ["part", "filter_order", "step", *numbers, "filter"])

    counted = lists.mapInArrow(merge, "part string, members int, n long").groupBy("part", "members").agg(F.sum("n").alias("n"))
    parts = counted.groupBy("part").agg(F.collect_list(F.struct("members", "n")).alias("counts"))  # as many as there are sets of marks
    return parts.mapInArrow(report, f"part string, filter_order string, step int, {', '.join(f'`{x}` long' for x in numbers)}, filter string")
