"""Whitened vectors against an eigendecomposition of the whole covariance."""

from __future__ import annotations

import numpy as np
import pytest

from reachlens.llm import embedding_whitening


def whitened(spark, vectors, **options):
    df = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "vec_id int, embedding array<double>, n string")
    return embedding_whitening.whiten(df.repartition(3), **options).collect()


def check(rows, vectors, components: int) -> None:
    grid = np.array([np.floor(64 * np.array(v)).astype(int) + 1_000_000 for v in vectors])
    distinct = np.unique(grid, axis=0)
    n, mean = len(distinct), distinct.mean(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    wanted = (grid - mean) @ axes[:, :components] / np.sqrt(values[:components])
    found = np.zeros((len(vectors), components))
    for row in rows:
        found[row["vec_id"], row["component"] - 1] = row["whitened"]
        assert row["n"] == n and row["identity_error"] < 1e-9
        assert row["explained"] == pytest.approx(values[row["component"] - 1] / values.sum())
        assert row["deviation"] == sum((n * int(x) - int(s)) ** 2 for x, s in zip(grid[row["vec_id"]], distinct.sum(axis=0)))
    assert len(rows) == found.size
    signs = np.sign((wanted * found).sum(axis=0))
    assert np.abs(wanted * signs - found).max() < 1e-8


def test_equals_the_eigendecomposition(spark):
    random = np.random.default_rng(3)
    vectors = (random.normal(size=(200, 12)) * np.arange(1, 13)).tolist()
    check(whitened(spark, vectors + vectors[:50] + [vectors[0]] * 100), vectors + vectors[:50] + [vectors[0]] * 100, 12)
    check(whitened(spark, vectors, components=3), vectors, 3)


def test_left_out_vectors(spark):
    vectors = [[1.0, 2.0], [1.0, 5.0], [3.0, 2.5], None, [], [1.0, None], [float("nan"), 1.0], [1.0, float("inf")], [1.0]]
    rows = whitened(spark, vectors)
    assert {row["vec_id"] for row in rows} == {0, 1, 2}
    check(rows, vectors[:3], 2)


def test_components_of_equal_deviation(spark):
    corners = [[float(a), float(b), float(c), 7.0] for a in (0, 1) for b in (0, 1) for c in (0, 1)]
    rows = whitened(spark, corners)
    assert {row["component"] for row in rows} == {1, 2, 3}
    assert all(row["identity_error"] < 1e-9 for row in rows)


def test_no_deviation(spark):
    assert whitened(spark, [[1.0, 2.0]] * 3) == []
    assert whitened(spark, [None]) == []


def test_distances_beyond_64_bits():
    rows = np.array([[1 << 40, 5], [3, 4]])
    found = embedding_whitening.squared_distances(rows, 1000, np.array([7, 8]))
    assert [int(d.as_py()) for d in found] == [(1000 * (1 << 40) - 7) ** 2 + 4992**2, 2993**2 + 3992**2]
