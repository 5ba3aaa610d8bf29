"""Whitening against numpy's eigenvectors, with odd vectors, equal vectors and an empty table."""

from __future__ import annotations

import numpy as np
import pytest

from bidlens.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, whitened string"
RNG = np.random.default_rng(3)


def test_factors_give_eigenvectors_of_a_singular_matrix():
    half = RNG.normal(size=(9, 4)) * [1000, 10, 1, 0.01]
    matrix = half @ half.T
    factor = whitening.pivoted_cholesky(matrix)
    assert factor.shape == (9, 4)
    assert np.allclose(factor @ factor.T, matrix, rtol=1e-12)
    columns = whitening.jacobi_columns(factor)
    values = (columns**2).sum(0)
    assert np.allclose(values, np.linalg.svd(half)[1] ** 2, rtol=1e-9)
    assert np.allclose(columns.T @ columns, np.diag(values), atol=1e-9 * values[0])


@pytest.mark.parametrize("width", [1, 5, 11])
def test_whitened_vectors_equal_plain_numpy(spark, width):
    vectors = RNG.normal(size=(300, width)) * np.arange(1, width + 1)
    vectors[50:90] = vectors[0]
    odd = [None, [], [None] * width, [float("nan")] * width, [float("inf")] * width, [1.0] * (width + 1), [1e300] * width]
    rows = [(i // 2, v.tolist(), "own") for i, v in enumerate(vectors)] + [(1000 + i, v, None) for i, v in enumerate(odd)]
    usable = whitening.usable_vectors(spark.createDataFrame(rows, SCHEMA))
    model = whitening.fit(usable)

    x = np.floor(1024 * vectors).astype(int) + 100_000
    scaled = len(x) * x - x.sum(0)
    covariance = np.cov(x.T, bias=True).reshape(width, width)
    values, axes = np.linalg.eigh(covariance)
    assert np.allclose(model.eigenvalues, values[::-1], rtol=1e-10)
    assert np.allclose(model.explained, values[::-1] / values.sum())
    assert model.identity_error() < 1e-9

    got = whitening.whiten(usable, model).collect()
    axes = axes[:, ::-1] * np.sign((axes[:, ::-1] * model.components).sum(0))
    want = (scaled / len(x) @ axes / np.sqrt(values[::-1]))[:, :8]
    assert sorted((r.vec_id, r.deviation) for r in got) == sorted((i // 2, int(d)) for i, d in enumerate((scaled**2).sum(1)))
    assert np.allclose(sorted(r.whitened for r in got), sorted(want.tolist()), atol=1e-8)


def test_deviations_that_no_long_holds_are_null(spark):
    rows = [(1, [4e9, 0.0], ""), (2, [0.0, 0.0], ""), (3, [0.5, 1.0], "")]
    usable = whitening.usable_vectors(spark.createDataFrame(rows, SCHEMA))
    model = whitening.fit(usable)
    x = [[int(1024 * c) + 100_000 for c in v] for _, v, _ in rows]
    sums = [sum(c) for c in zip(*x, strict=True)]
    exact = [sum((3 * c - s) ** 2 for c, s in zip(v, sums, strict=True)) for v in x]
    got = {r.vec_id: r.deviation for r in whitening.whiten(usable, model).collect()}
    assert got == {i + 1: d if d < 1 << 63 else None for i, d in enumerate(exact)}


def test_tables_without_variance_have_no_components(spark, tmp_path):
    equal = spark.createDataFrame([(i, [1.0, 2.0], "") for i in range(4)], SCHEMA)
    equal.write.parquet(f"{tmp_path}/equal/embeddings.parquet")
    equal.limit(0).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert whitening.fit(whitening.usable_vectors(equal)).components.shape == (2, 0)
    for name in ("equal", "none"):
        found = whitening.embedding_components(spark, f"{tmp_path}/{name}")
        assert found.count() == 0
        assert found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
