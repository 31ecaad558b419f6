"""Whitened principal components of embeddings, by shifted CholeskyQR.

The centred vectors A are never gathered. Each pass sums their Gram matrix where they lie, takes its Cholesky factor R
and solves rows against it, so that the rows of the next pass are closer to orthogonal. A small shift of the diagonal
keeps the first factors defined for vectors that hardly vary in some direction. The product of the factors has the
covariance's eigenvectors and values, to double precision, as its singular ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.rows import stored

SHIFT = 1e-12  # added to the diagonal of a Gram matrix, as a share of its trace: more than the rounding error of its sums
LEAST = 1e-12  # a component whose deviation is a smaller share of the first one's counts as having none
LARGEST = 2.0**40  # entries from this size on count as not finite, so that whole numbers made from them are exact

WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def quantised(rows: DataFrame, scale: float = 64.0, offset: int = 1_000_000) -> DataFrame:
    """``vec_id`` and ``x``, the entries of ``embedding`` as whole numbers: floor(scale * entry) + offset.

    Rows whose vector is null, is empty or holds null or non-finite entries are dropped. So are those with another number of
    entries than most rows have (of equally common numbers, the largest counts).
    """
    def good(v: Column) -> Column:
        return F.coalesce(F.abs(v.cast("double")) < LARGEST, F.lit(False)) & ~F.isnan(v)

    rows = rows.filter((F.size("embedding") > 0) & F.forall("embedding", good))
    common = rows.groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    whole = F.transform("embedding", lambda v: F.floor(v.cast("double") * scale).cast("long") + offset)
    return rows.filter(F.size("embedding") == (common.d if common else 0)).select("vec_id", whole.alias("x"))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch as the rows of a matrix."""
    return batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)


def _solved(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """The rows q for which q @ upper are the given ones."""
    out = np.empty_like(rows)
    for j in range(len(upper)):
        out[:, j] = (rows[:, j] - out[:, :j] @ upper[:j, j]) / upper[j, j]
    return out


def _gram(vectors: DataFrame, prepared: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The Gram matrix of all vectors, each prepared first.

    Every task sums its own vectors' matrix. These are added row by row of the matrix, so no task and not the driver
    receives all of them.
    """
    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            q = prepared(_matrix(batch))
            total = q.T @ q if total is None else total + q.T @ q
        if total is not None:
            yield pa.record_batch([pa.array(range(len(total)), pa.int32()), pa.array([r.tobytes() for r in total])], ["i", "sums"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, sums in zip(batch.column("i").to_pylist(), batch.column("sums").to_pylist(), strict=True):
                total[i] = total.get(i, 0) + np.frombuffer(sums)
        yield pa.record_batch([pa.array(list(total), pa.int32()), pa.array([r.tobytes() for r in total.values()], pa.binary())], ["i", "sums"])

    parts = vectors.select("x").mapInArrow(own, "i int, sums binary").repartition("i").mapInArrow(added, "i int, sums binary")
    return np.array([np.frombuffer(r.sums) for r in sorted(parts.collect(), key=lambda r: r.i)])


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Project vectors (vec_id, x: array<long> of one length) on the components of their covariance, scaled to variance 1.

    Returns a row for each vector and component, numbered from 1 by falling variance: n, the number of vectors;
    deviation, the exact sum of (n * x - sum of all x)^2 over the vector's entries, null if no long holds it; whitened;
    explained, the component's share of all variance; and identity_error, the largest entry by which the covariance of
    ``whitened`` differs from the identity. Components without variance have null in ``whitened`` and take no part in
    that error. Rows that repeat a vec_id, or have none, count each. Without vectors there is no row.
    """
    vectors = stored(vectors.select("vec_id", "x"), "whole-vectors")
    entries = vectors.select(F.posexplode("x").alias("i", "v"))
    sums = entries.groupBy("i").agg(F.count("*").alias("n"), F.sum(F.col("v").cast("decimal(19,0)")).alias("total")).orderBy("i").collect()
    if not sums:
        return vectors.sparkSession.createDataFrame([], WHITENED)
    n = sums[0].n
    base = np.array([int(r.total) // n for r in sums])  # the mean is base + rest / n
    rest = np.array([int(r.total) % n for r in sums])

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - base) - rest / n

    factors: list[np.ndarray] = []

    def orthogonal(x: np.ndarray) -> np.ndarray:
        rows = centred(x)
        for upper in factors:
            rows = _solved(rows, upper)
        return rows

    for _ in range(2):
        gram = _gram(vectors, orthogonal)
        shift = SHIFT * np.trace(gram) or 1.0  # equal vectors have no deviation at all
        factors.append(np.linalg.cholesky(gram + shift * np.eye(len(gram))).T)
    squares, directions = np.linalg.eigh(_gram(vectors, orthogonal))  # of any rank, so without a shift
    composed = np.sqrt(np.maximum(squares, 0))[:, None] * directions.T @ factors[1] @ factors[0]
    _, deviations, axes = np.linalg.svd(composed)
    variances = deviations**2 / n
    explained = (variances / (variances.sum() or 1.0))[:components]
    varied = int((deviations[:components] > LEAST * deviations[0]).sum())
    scaled = axes[:varied].T / np.sqrt(variances[:varied])
    error = float(np.abs(_gram(vectors, lambda x: centred(x) @ scaled) / n - np.eye(varied)).max()) if varied else 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch)
            rows, width = len(x), len(explained)
            exact = n * (x - base) - rest
            deviation = pa.array((exact * exact).sum(axis=1), mask=((n * centred(x)) ** 2).sum(axis=1) >= 2.0**63)
            whitened = np.full((rows, width), np.nan)
            whitened[:, :varied] = centred(x) @ scaled
            each = np.repeat(np.arange(rows), width)
            yield pa.record_batch([
                batch.column("vec_id").take(pa.array(each)), pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), rows)),
                pa.array(np.full(len(each), n)), deviation.take(pa.array(each)), pa.array(whitened.reshape(-1), from_pandas=True),
                pa.array(np.tile(explained, rows)), pa.array(np.full(len(each), error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(project, WHITENED)
