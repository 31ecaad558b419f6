"""Documents with similar SimHash fingerprints, found with a hierarchical index in Gray order.

Two fingerprints that differ in few bits are equal in some of the pieces that the bits are cut into, so they share a
bucket. The fingerprints of a bucket are sorted by their rank in the Gray code, where neighbours differ in few bits. Every
eight neighbours have an upper node with the bits that all of them share, and so on up to one node for the bucket. Two
nodes whose shared bits already differ in too many places are passed with all that lies below them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.blocks import across_blocks, within_blocks
from eventide.llm.components import components
from eventide.llm.rows import join_groups, stored

SEED = 42
SHINGLES_AT_ONCE = 100_000  # of one text, which bounds the memory that a very long one takes
FAN = 8  # nodes below an upper node
PAIRS_AT_ONCE = 16_384  # pairs of nodes that are opened together; each gives up to FAN * FAN pairs below
BLOCK = 16_384  # fingerprints that are indexed together at most, about
BUCKET = 4_096  # fingerprints in a bucket if they are spread evenly, at most


def fingerprint(text: str | None, width: int = 4) -> int:
    """The majority, bit by bit, of the hashes of all runs of ``width`` words, repeats included.

    A-Z count as a-z, and words are joined by single spaces. A text of fewer words is one run; without words it is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - width + 1)
    starts, ends = starts[:n], ends[-n:]
    ones = np.zeros(64, np.int64)
    for at in range(0, n, SHINGLES_AT_ONCE):
        runs = zip(starts[at : at + SHINGLES_AT_ONCE].tolist(), ends[at : at + SHINGLES_AT_ONCE].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in runs], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """The place of each number in the Gray code, in which neighbours differ in one bit."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _united(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node that each is joined with, after each of ``a`` was joined with the one of ``b``."""
    while len(a):
        a, b = label[a], label[b]
        apart = a != b
        a, b = np.maximum(a, b)[apart], np.minimum(a, b)[apart]
        np.minimum.at(label, a, b)
        while (label[label] != label).any():
            label = label[label]
    return label


def joined_prints(units: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (a, b) that join all ``prints`` of the same unit that differ in at most ``distance`` bits, directly or through others."""
    order = np.lexsort((gray_rank(prints), units))
    units, prints = units[order], prints[order]
    levels = [(prints, ~prints, np.arange(len(prints)), np.arange(len(prints)) + 1)]  # bits all one, bits all zero, first and last node below
    owner = units
    while (owner[1:] == owner[:-1]).any():
        new = np.concatenate([[True], owner[1:] != owner[:-1]])
        place = np.arange(len(owner)) - np.maximum.accumulate(np.where(new, np.arange(len(owner)), 0))
        begin = np.flatnonzero(place % FAN == 0)
        ones, zeros = levels[-1][:2]
        levels.append((np.bitwise_and.reduceat(ones, begin), np.bitwise_and.reduceat(zeros, begin), begin, np.append(begin[1:], len(owner))))
        owner = owner[begin]
    label = np.arange(len(prints))
    tops = np.arange(len(owner))
    open_pairs = [(len(levels) - 1, tops, tops)]
    while open_pairs:
        level, left, right = open_pairs.pop()
        if level == 0:
            label = _united(label, left, right)
            continue
        if len(left) > PAIRS_AT_ONCE:
            open_pairs += [(level, left[PAIRS_AT_ONCE:], right[PAIRS_AT_ONCE:])]
            left, right = left[:PAIRS_AT_ONCE], right[:PAIRS_AT_ONCE]
        _, _, begin, end = levels[level]
        ones, zeros = levels[level - 1][:2]
        width = end[right] - begin[right]
        n = (end[left] - begin[left]) * width
        pair = np.repeat(np.arange(len(left)), n)
        inner = np.arange(len(pair)) - np.repeat(np.cumsum(n) - n, n)
        a, b = begin[left][pair] + inner // width[pair], begin[right][pair] + inner % width[pair]
        wanted = (a < b) & (label[a] != label[b]) if level == 1 else a <= b
        a, b = a[wanted], b[wanted]
        near = np.bitwise_count(ones[a] & zeros[b] | zeros[a] & ones[b]) <= distance
        if near.any():
            open_pairs.append((level - 1, a[near], b[near]))
    moved = np.flatnonzero(label != np.arange(len(label)))
    return prints[moved], prints[label[moved]]


def piece_masks(n: int, distance: int) -> list[int]:
    """Masks of 64 bits such that two fingerprints that differ in ``distance`` bits are equal under one of them.

    The bits are cut into more pieces than ``distance``, and a mask takes all pieces but so many. For more fingerprints
    there are more pieces, so that masks are longer and a bucket holds at most BUCKET of ``n`` that are evenly spread.
    """
    pieces = distance + 1
    while n >> (64 * (pieces - distance) // pieces) > BUCKET:
        pieces += 1
    cuts = [64 * k // pieces for k in range(pieces + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return [sum(kept) for kept in combinations(parts, pieces - distance)]


def similar_documents(docs: DataFrame, width: int = 4, distance: int = 4) -> DataFrame:
    """Find the groups of documents (doc_id, text) that are linked by fingerprints of at most ``distance`` differing bits.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest doc_id that links lead to. A null
    text is an empty one; all texts without words have fingerprint 0, which is linked like any other. Rows that repeat a doc_id count each.
    A row without one has the component_id of those that it is linked with, null if none of them has one.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(x.as_py(), width) for x in batch.column("text")], np.uint64)
            yield pa.record_batch([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "bits"])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []

        def found(units: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            ends = joined_prints(units, prints, distance)
            return pa.record_batch([pa.array(end.astype(">u8").view("V8").tolist(), pa.binary()) for end in ends], ["a", "b"])

        units, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:  # sorted by unit, and the last unit may go on in the next batch
            units = np.concatenate([units, batch.column("unit").to_numpy()])
            prints = np.concatenate([prints, batch.column("bits").to_numpy().view(np.uint64)])
            whole = int(np.searchsorted(units, units[-1])) if len(units) else 0
            if whole > BLOCK:
                yield found(units[:whole], prints[:whole])
                units, prints = units[whole:], prints[whole:]
        yield found(units, prints)

    def linked(work: DataFrame) -> DataFrame:
        return work.select("unit", "bits").repartition("unit").sortWithinPartitions("unit").mapInArrow(links, "a binary, b binary")

    described = stored(docs.select("doc_id", "text").mapInArrow(describe, "doc_id long, bits long"), "fingerprints")
    node = F.unhex(F.lpad(F.hex("bits"), 16, "0"))
    groups = stored(described.groupBy("bits").agg(F.min("doc_id").alias("lowest"), F.count("*").alias("copies")).withColumn("node", node), "distinct-fingerprints")

    masks = piece_masks(groups.count(), distance)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*(F.xxhash64(F.lit(k), F.col("bits").bitwiseAND(F.lit(m))) for k, m in enumerate(signed)))
    keyed = groups.select("node", "bits", F.explode(keys).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    members = stored(keyed.join(sizes, "key"), "fingerprint-buckets")
    near = components(linked(within_blocks(members)))
    more = across_blocks(members, near)
    if more is not None:
        near = components(linked(more).union(near.toDF("a", "b")))

    named = groups.join(near, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("lowest").alias("component_id"), F.count("*").alias("n"))
    named = stored(join_groups(named, least, "component", "n").select("bits", "copies", "component_id"), "fingerprint-groups")
    return join_groups(described, named, "bits", "copies").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
