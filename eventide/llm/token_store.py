"""A token store: every document's token ids in compact files, in ascending document order.

Ids are replaced by their frequency rank over the whole corpus, so that common ids are small numbers, and written
in byte-aligned variable-length coding: one to four data bytes for an id, and apart from them control bytes that
hold the lengths of four ids each. Readers find lengths by table lookup and all ids at once with numpy.

A store is a folder of Parquet tables. ``documents`` has a row per document (doc_id, n_tokens, control, data); its
files follow each other in doc_id order, as numbered by ``part``. ``ranks`` maps ranks to ids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventide.llm.encoding import encoded
from eventide.llm.rows import stored

_LENGTHS = np.array([[(c >> 2 * k & 3) + 1 for k in range(4)] for c in range(256)], dtype=np.uint8)
_KEPT = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], dtype=np.uint32)


def binaries(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary value for each stretch of ``data`` between two offsets, which count its elements."""
    ends = (offsets * data.itemsize).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))]).cast(pa.binary())


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """The control bytes and data bytes of each run of ids between two offsets."""
    ids = np.ascontiguousarray(ids, dtype="<u4")
    length = 1 + (ids > 0xFF) + (ids > 0xFFFF) + (ids > 0xFFFFFF)
    data = ids.view(np.uint8).reshape(-1, 4)[np.arange(4) < length[:, None]]
    counts = np.diff(offsets)
    controls = np.concatenate([[0], np.cumsum((counts + 3) // 4)])
    codes = np.zeros((controls[-1], 4), np.uint8)
    codes.reshape(-1)[np.arange(len(ids)) + np.repeat(controls[:-1] * 4 - offsets[:-1], counts)] = length - 1
    control = (codes << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return binaries(control, controls), binaries(data, np.concatenate([[0], np.cumsum(length)])[offsets])


def unpack_ids(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ids of one document."""
    length = _LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    starts = np.cumsum(length, dtype=np.int64) - length
    padded = np.frombuffer(data + bytes(3), np.uint8)
    fours = np.ndarray((max(len(padded) - 3, 0),), dtype="<u4", buffer=padded, strides=(1,))
    return fours[starts] & _KEPT[length]


def write_store(docs: DataFrame, path: str, vocabulary: str, end_id: int = 0) -> None:
    """Encode the texts of ``docs`` (doc_id, text), end each with ``end_id`` and write them as a store at ``path``.

    Texts are encoded once, into a working table; ranks are counted over all of it. A null text counts as empty,
    rows that repeat a doc_id are all kept, and an empty table makes an empty store.
    """
    spark = docs.sparkSession
    wide = np.dtype("<u2" if Tokenizer.from_file(vocabulary).get_vocab_size() <= 1 << 16 else "<u4")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, ids, offsets in encoded(batch, vocabulary, end_id):
                yield pa.record_batch([rows.column("doc_id"), pa.array(np.diff(offsets)), binaries(ids.astype(wide), offsets)], ["doc_id", "n_tokens", "ids"])

    tokens = stored(docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, n_tokens long, ids binary"), "tokens")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                found = np.bincount(np.frombuffer(ids.as_buffer(), wide), minlength=len(seen))
                found[: len(seen)] += seen
                seen = found
        yield pa.record_batch([pa.array(np.flatnonzero(seen)), pa.array(seen[seen > 0])], ["id", "n"])

    counted = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    ids = [r.id for r in counted.orderBy(F.desc("n"), "id").collect()]  # no more than the vocabulary has
    spark.createDataFrame(list(enumerate(ids)), "rank long, id long").coalesce(1).write.parquet(f"{path}/ranks")
    rank = np.zeros(max(ids, default=0) + 1, np.uint32)
    rank[ids] = np.arange(len(ids))

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = np.unique(tokens.approxQuantile("doc_id", [k / parts for k in range(1, parts)], 0.1 / parts) if ids else [])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_id = batch.column("doc_id")
            part = np.searchsorted(bounds, doc_id.fill_null(-(2**63)).to_numpy(zero_copy_only=False).astype(float), "right")
            n = batch.column("n_tokens").to_numpy()
            runs = np.frombuffer(b"".join(x.as_buffer() for x in batch.column("ids")), wide)
            control, data = pack_ids(rank[runs], np.concatenate([[0], np.cumsum(n)]))
            yield pa.record_batch([pa.array(part.astype(np.int32)), doc_id, batch.column("n_tokens"), control, data], ["part", "doc_id", "n_tokens", "control", "data"])

    packed = tokens.mapInArrow(pack, "part int, doc_id long, n_tokens long, control binary, data binary")
    (packed.repartitionById(len(bounds) + 1, F.col("part")).sortWithinPartitions("doc_id", "n_tokens", F.crc32("data"))
     .write.parquet(f"{path}/documents"))


def read_store(spark: SparkSession, path: str, take: Callable[[np.ndarray], object], kind: str) -> DataFrame:
    """Every document of a store: doc_id, start, n_tokens and ``value``, what ``take`` makes of its ids.

    ``start`` counts the ids of all documents before it. ``kind`` is the SQL type of ``value``; whole numbers are ``long``.
    """
    table = spark.read.parquet(f"{path}/documents")
    token = np.array([r.id for r in spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()], dtype=np.uint32)
    before, sizes = 0, []
    for r in table.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect():  # a row for each file
        sizes.append((r.part, before))
        before += r.n

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.column("n_tokens").to_pylist()
            values = [take(token[unpack_ids(c.as_py(), d.as_py(), k)]) for c, d, k in zip(batch.column("control"), batch.column("data"), n, strict=True)]
            yield pa.record_batch([batch.column("part"), batch.column("doc_id"), batch.column("n_tokens"), pa.array(values)], ["part", "doc_id", "n_tokens", "value"])

    read = table.mapInArrow(decode, f"part int, doc_id long, n_tokens long, value {kind}")
    up_to = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("doc_id", "n_tokens", "value").rowsBetween(Window.unboundedPreceding, -1))
    starts = F.broadcast(spark.createDataFrame(sizes, "part int, before long"))
    return read.join(starts, "part").select("doc_id", (F.col("before") + F.coalesce(up_to, F.lit(0))).alias("start"), "n_tokens", "value")
