"""Whitened embeddings against a plain computation, on vectors made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from eventide.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string, component double"


def whitened(spark, vectors: list, components: int = 32):
    rows = [(i, v, "x", 0.5) for i, v in enumerate(vectors)]
    return whitening.whiten(whitening.quantised(spark.createDataFrame(rows, SCHEMA).repartition(3)), components).toPandas()


def test_equals_the_eigenvectors_of_the_covariance(spark):
    rng = np.random.default_rng(3)
    raw = rng.normal(size=(300, 12)) * 2.0 ** -np.arange(12) * 8
    raw[:, 5] = raw[:, 4]  # a direction without variance
    vectors = raw.astype(np.float32).tolist()
    odd = [None, [], [None, *vectors[0][1:]], [math.nan, *vectors[0][1:]], [math.inf, *vectors[0][1:]], vectors[0][:5]]
    found = whitened(spark, vectors + odd, 11)
    assert sorted(set(found.vec_id)) == list(range(300))
    assert len(found) == 300 * 11

    x = np.floor(np.array(vectors, np.float32).astype(float) * 64).astype(np.int64) + 1_000_000
    n, total = len(x), x.sum(axis=0)
    centred = (n * x - total) / n
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    variances, axes = variances[::-1], axes[:, ::-1]
    got = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    want = centred @ axes[:, :11] / np.sqrt(variances[:11])
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-6
    assert np.allclose(found.groupby("component").explained.first(), variances[:11] / variances.sum(), rtol=1e-9)
    assert found.identity_error.nunique() == 1
    assert found.identity_error[0] < 1e-9
    assert (found.groupby("vec_id").deviation.first().to_numpy() == ((n * x - total) ** 2).sum(axis=1)).all()
    assert set(found.n) == {300}


def test_components_without_variance_are_null(spark):
    found = whitened(spark, [[1.0, 2.0, 0.0], [3.0, 4.0, 0.0], [5.0, 6.0, 0.0]])
    assert found[found.component == 1].whitened.notna().all()
    assert found[found.component > 1].whitened.isna().all()
    assert found.identity_error[0] < 1e-9
    same = whitened(spark, [[1.0, 2.0]] * 3)
    assert same.whitened.isna().all()
    assert set(same.explained) == {0.0}


@pytest.mark.parametrize("vectors", [[], [None, []]])
def test_without_vectors_there_is_no_row(spark, vectors):
    assert len(whitened(spark, vectors)) == 0


def test_sums_too_large_for_a_long_are_null(spark):
    found = whitened(spark, [[2.0**35], [0.0], [1.0]])
    assert found.deviation.isna().all()
    assert found.identity_error[0] < 1e-6
