"""Packing tokenised documents into training sequences of a fixed length, by minimum bin slack.

Only the lengths of pieces matter for filling sequences, and there are no more lengths than a sequence has tokens.
So the plan is made on the corpus's histogram of lengths, whatever its size: a subset-sum table, held as the bits of
one integer, finds the fullest combination of the lengths still there, and that combination is used for as many
sequences as their counts allow. The pieces then look up their places in the plan.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.encoding import encoded
from eventide.llm.rows import ranked, stored


def fullest(stock: dict[int, int], capacity: int) -> list[int]:
    """Lengths that fill ``capacity`` best, the longest one in ``stock`` among them."""
    lengths = sorted((n for n, left in stock.items() if left), reverse=True)
    room = capacity - lengths[0]
    reach, steps, full = 1, [], (1 << room + 1) - 1
    for n in lengths:
        for _ in range(min(stock[n] - (n == lengths[0]), room // n)):
            more = (reach | reach << n) & full
            if more == reach:
                break
            steps.append((n, reach))
            reach = more
            if reach >> room:
                break
        if reach >> room:
            break
    left, chosen = reach.bit_length() - 1, [lengths[0]]
    for n, before in reversed(steps):
        if not before >> left & 1:
            chosen.append(n)
            left -= n
    return chosen


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """(length, first rank, first sequence, offset): pieces of a length, by rank, go to consecutive sequences.

    An entry holds for the ranks up to the next entry of its length. The plan grows with ``capacity``, not with
    the number of pieces.
    """
    stock, used, entries, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    while any(stock.values()):
        chosen = fullest(stock, capacity)
        times = min(stock[n] // chosen.count(n) for n in set(chosen))
        offset = 0
        for n in chosen:
            entries.append((n, used[n], sequence, offset))
            used[n] += times
            stock[n] -= times
            offset += n
        stock = {n: left for n, left in stock.items() if left}
        sequence += times
    return sorted(entries)


def cut(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Encode ``docs`` (doc_id, text), end each with ``end_id`` and cut those longer than ``capacity``.

    Returns doc_id, piece, start, length and ids_crc32 for each piece. All pieces of a document but the first are
    full. A null text is an empty one, whose only id is the end.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, ids, offsets in encoded(batch, vocabulary, end_id):
                out = []
                for doc_id, begin, end in zip(rows.column("doc_id").to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                    at, stop = begin, begin + ((end - begin) % capacity or capacity)
                    piece = 0
                    while at < end:
                        out.append((doc_id, piece, at - begin, stop - at, zlib.crc32(ids[at:stop].astype("<u4").tobytes())))
                        at, stop, piece = stop, stop + capacity, piece + 1
                columns = zip(*out, strict=True) if out else [[]] * 5
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(pieces, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` of 1 to ``capacity``.

    Pieces of a sequence lie one after the other from 0. Pieces of equal length are interchangeable, so repeated
    rows and large groups of copies need no care. ``doc_id`` and ``piece`` order the pieces of a length.
    """
    pieces = stored(pieces, "pieces")
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}  # up to capacity
    entries = np.array(plan(counts, capacity), dtype=np.int64).reshape(-1, 4)
    keys = entries[:, 0] << 48 | entries[:, 1]

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        n, r = length.to_numpy(), rank.to_numpy()
        found = entries[np.searchsorted(keys, n << 48 | r, "right") - 1]
        return pa.StructArray.from_arrays([pa.array(found[:, 2] + r - found[:, 1]), pa.array(found[:, 3])], ["sequence_id", "offset"])

    placed = ranked(pieces, "length", ["doc_id", "piece"], "_rank").withColumn("_place", place("length", "_rank"))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")
