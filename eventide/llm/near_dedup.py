"""Near-duplicate documents by SuperMinHash signatures, confirmed on full shingle sets.

Documents with the same shingle set are one node from the start. Nodes whose signatures agree in a band share a
bucket; those of a bucket whose signatures are alike as a whole belong to one cluster, with all they lead to. Then the
full sets of each cluster are compared, every one with every other, and the links found give the groups.

Comparisons happen inside tasks, on blocks of bounded size: a large bucket or cluster is cut into blocks, and after most of
it is joined, only what lies outside meets the rest. A unit of work yields no more links than it has nodes, however many
pairs are alike, so large groups of copies don't multiply.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.joins import bounded_broadcast
from eventide.llm.blocks import across_blocks, within_blocks
from eventide.llm.components import components
from eventide.llm.rows import join_groups, stored
from eventide.llm.words import mix, shingles, slices, text_bytes, word_hashes

BANDS, BAND_ROWS = 24, 4  # a pair with similarity 0.8 shares no band in one of 300,000 cases
SLOTS = BANDS * BAND_ROWS
BLOCK = 1024  # signatures of a bucket in a block
BLOCK_ELEMENTS = 400_000  # shingles of a cluster in a block, about
BLOCK_SETS = 2048  # sets of a cluster in a block, about; two blocks are compared in a matrix of all their sets


def signatures(elements: np.ndarray, bounds: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """The SuperMinHash signature of each set of 64-bit elements: a row of ``slots`` values for each set.

    Every element visits the slots in an order of its own, and its value for the visit numbered j lies between j and
    j + 1; a slot keeps its smallest value. So a set is done as soon as no slot holds more than the next visits
    could bring, for a large set after two or three. Slots of an empty set hold the largest number.
    """
    n = len(bounds) - 1
    values = np.full((n, slots), 2**64 - 1, np.uint64)
    flat = values.reshape(-1)
    owner, visits = np.repeat(np.arange(n), np.diff(bounds)), np.zeros((0, len(elements)), np.uint8)
    for j in range(slots):
        draw = mix(elements + np.uint64((2 * j + 1) * 0x9E3779B97F4A7C15 % 2**64))
        swap = (j + ((mix(draw + np.uint64(1)) >> np.uint64(32)) * np.uint64(slots - j) >> np.uint64(32)).astype(np.int64)).astype(np.uint8)
        slot = swap.copy()
        for t in range(j - 1, -1, -1):  # where the earlier exchanges of a Fisher-Yates shuffle put this place's slot
            slot[visits[t] == slot] = t
        np.minimum.at(flat, owner * slots + slot, np.uint64(j << 56) | draw >> np.uint64(8))
        stay = (values.max(axis=1) >= np.uint64((j + 1) << 56))[owner]
        elements, owner, visits = elements[stay], owner[stay], np.vstack([visits, swap[None]])[:, stay]
        if not len(elements):
            break
    return values


def band_keys(values: np.ndarray) -> np.ndarray:
    """A key for each band of each signature."""
    parts = values.reshape(-1, BANDS, BAND_ROWS)
    keys = mix(np.arange(BANDS, dtype=np.uint64))[None]
    for k in range(BAND_ROWS):
        keys = mix(keys ^ parts[:, :, k])
    return keys


def shingle_sets(rows: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray, list[bytes | None]]:
    """The shingle hashes of each text, their offsets, and a digest of each set; None for a text without words."""
    elements, bounds = shingles(*word_hashes(*text_bytes(rows.column("text"))), width)
    raw = elements.tobytes()
    digests = [hashlib.blake2b(raw[8 * a : 8 * b], digest_size=16).digest() if b > a else None
               for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
    return elements, bounds, digests


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The runs of equal ``key`` in sorted batches."""
    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = (pa.concat_tables([rest, table]) if rest is not None else table).combine_chunks()
        keys = table.column(key).to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield table.slice(a, b - a)
        rest = table.slice(cuts[-1])
    if rest is not None and rest.num_rows:
        yield rest


def _agreeing(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """In how many slots each signature of ``left`` agrees with each of ``right``."""
    out = np.empty((len(left), len(right)), np.int16)
    step = max(1, 4_000_000 // max(1, right.size))
    for at in range(0, len(left), step):
        out[at : at + step] = (left[at : at + step, None] == right[None]).sum(axis=2, dtype=np.int16)
    return out


def joined_with(alike: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix the first row that it is joined with, directly or through others."""
    label = np.arange(len(alike))
    step = max(1, 1_000_000 // max(1, len(alike)))
    while True:
        least = [np.where(alike[at : at + step], label, len(alike)).min(axis=1) for at in range(0, len(alike), step)]
        least = np.minimum(label, np.concatenate(least)) if least else label
        least = np.minimum(least, least[least])
        if (least == label).all():
            return label
        label = least


def _links(alike_in: Callable[[pa.Table], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for mapInArrow: links that join the nodes of each unit of work as the matrix made from it does."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[bytes, bytes]] = []
        for unit in _groups(batches, "unit"):
            if unit.num_rows > 1:
                nodes, label = unit.column("node").to_pylist(), joined_with(alike_in(unit))
                found += [(max(nodes[i], nodes[k]), min(nodes[i], nodes[k])) for i, k in enumerate(label.tolist()) if nodes[i] != nodes[k]]
            if len(found) > 50_000:
                yield pa.record_batch([pa.array([x[k] for x in found], pa.binary()) for k in (0, 1)], ["a", "b"])
                found = []
        yield pa.record_batch([pa.array([x[k] for x in found], pa.binary()) for k in (0, 1)], ["a", "b"])

    return run


def similar_sets(elements: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the sets share at least ``percent`` of a hundred of their union, as a symmetric matrix."""
    size = np.array([len(x) for x in elements])
    kinds, code = np.unique(np.concatenate(elements), return_inverse=True)
    starts = np.cumsum(size) - size
    out = np.zeros((len(size), len(size)), bool)
    own = np.zeros(len(kinds), bool)
    for i, (at, n) in enumerate(zip(starts.tolist(), size.tolist(), strict=True)):
        own[code[at : at + n]] = True
        both = np.add.reduceat(own[code], starts, dtype=np.int64)
        out[i] = 100 * both >= percent * (size + n - both)
        own[code[at : at + n]] = False
    return out


def cluster_blocks() -> Column:
    """How many blocks a cluster is cut into, from its rows: enough for its shingles and, if these are few, its sets."""
    return F.greatest(F.ceil(F.sum("n_shingles") / BLOCK_ELEMENTS), F.ceil(F.count("*") / BLOCK_SETS))


def near_duplicates(docs: DataFrame, width: int = 4, percent: int = 80) -> DataFrame:
    """Find the groups of documents (doc_id, text) that are linked by similar shingle sets.

    Two documents are linked if their sets of ``width`` words share at least ``percent`` of a hundred of their union.
    Returns doc_id, n_shingles, component_id, the smallest doc_id that links lead to, and kept, whether it is the
    row's own. A text of fewer words than ``width`` is one shingle; one without words, or null, is linked with
    nothing. Rows that repeat a doc_id share its component if their texts do. A row without doc_id is linked only with rows
    of the same set as its own, so give rows a key first if they have none.
    """
    lowest = SLOTS * percent / 100 - 5 * (SLOTS * percent / 100 * (1 - percent / 100)) ** 0.5  # five standard deviations

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                elements, bounds, digests = shingle_sets(rows, width)
                values = signatures(elements, bounds)
                marks = (values & np.uint64(0xFFFF)).astype("<u2")
                keys = pa.ListArray.from_arrays(np.arange(rows.num_rows + 1, dtype=np.int32) * BANDS, band_keys(values).view(np.int64).reshape(-1))
                yield pa.record_batch([rows.column("doc_id"), pa.array(np.diff(bounds)), pa.array(digests, pa.binary()), keys, pa.array([m.tobytes() for m in marks])],
                                      ["doc_id", "n_shingles", "node", "bands", "signature"])

    described = stored(docs.select("doc_id", "text").mapInArrow(
        describe, "doc_id long, n_shingles long, node binary, bands array<long>, signature binary"), "signatures")
    groups = described.filter("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("lowest"), F.count("*").alias("copies"), F.first("n_shingles").alias("n_shingles"))
    groups = stored(groups, "shingle-sets")
    first = described.join(groups.select("node", F.col("lowest").alias("doc_id")), ["node", "doc_id"], "left_semi").dropDuplicates(["node"])

    banded = first.select("node", F.explode("bands").alias("key"))
    shared = banded.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.count("*").alias("n")).filter("n > 1").drop("n")
    members = stored(banded.join(shared, "key").join(first.select("node", "signature"), "node"), "buckets")

    def alike_signatures(unit: pa.Table) -> np.ndarray:
        marks = np.frombuffer(b"".join(unit.column("signature").to_pylist()), "<u2").reshape(-1, SLOTS)
        return _agreeing(marks, marks) >= lowest

    def alike_sets(unit: pa.Table) -> np.ndarray:
        return similar_sets([np.frombuffer(x, np.uint64) for x in unit.column("elements").to_pylist()], percent)

    def links(rows: DataFrame, alike: Callable[[pa.Table], np.ndarray]) -> DataFrame:
        return rows.repartition("unit").sortWithinPartitions("unit").mapInArrow(_links(alike), "a binary, b binary")

    near = components(links(within_blocks(members), alike_signatures))
    more = across_blocks(members, near)
    if more is not None:
        near = components(links(more, alike_signatures).union(near.toDF("a", "b")))

    clusters = near.union(near.select("component", "component").distinct()).toDF("node", "key")
    clusters = groups.join(clusters, "node").select("node", "key", "lowest", "n_shingles")
    large = clusters.groupBy("key").agg(cluster_blocks().alias("blocks")).filter("blocks > 1")
    clusters = clusters.drop("n_shingles").join(bounded_broadcast(large), "key", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    clusters = stored(clusters, "clusters")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                elements, bounds, digests = shingle_sets(rows, width)
                raw = [elements[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.record_batch([pa.array(digests, pa.binary()), pa.array(raw, pa.binary())], ["node", "elements"])

    def set_links(work: DataFrame) -> DataFrame:
        texts = docs.select("doc_id", "text").join(work.select(F.col("lowest").alias("doc_id")), "doc_id", "left_semi")
        sets = texts.mapInArrow(full_sets, "node binary, elements binary").dropDuplicates(["node"])
        return links(work.select("node", "unit").join(sets, "node"), alike_sets)

    joined = components(set_links(within_blocks(clusters, divisions=3)))
    more = across_blocks(clusters, joined)
    if more is not None:
        joined = components(set_links(more).union(joined.toDF("a", "b")))

    named = groups.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("lowest").alias("component_id"))
    named = stored(named.join(least, "component").select("node", "copies", "component_id"), "components")
    found = join_groups(described.filter("node is not null").select("node", "doc_id", "n_shingles"), named, "node", "copies").drop("node", "copies")
    alone = described.filter("node is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return found.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
