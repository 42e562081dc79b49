"""Whitened coordinates against a plain covariance and its eigenvectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from omspark.llm.jobs import whitened_vectors
from omspark.llm.whitening import refined_axes, whiten

SCHEMA = "vec_id long, embedding array<float>, n string, whitened int"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, None, 1) for i, v in enumerate(vectors)], SCHEMA)


def turned(values, seed=0):
    """A symmetric matrix with these eigenvalues, and its eigenvectors, in extended precision."""
    size = len(values)
    axes = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))[0].astype(np.longdouble)
    for _ in range(3):
        axes = axes + axes @ (np.eye(size) - axes.T @ axes) / 2
    matrix = axes * np.array(values, np.longdouble) @ axes.T
    return (matrix + matrix.T) / 2, axes


@pytest.mark.parametrize(
    "values",
    [
        [64.0 - k for k in range(64)],
        [5.0] * 6 + [2.0, 2.0, 1.0],
        [2.0, *(1 - k * 1e-9 for k in range(8))],
        [math.exp(-k) for k in range(25)],
        [1.0, 0.0, 0.0],
        [0.0, 0.0],
        [3.0],
    ],
)
def test_axes_are_right_to_double_precision(values):
    matrix, axes = turned(values)
    found, x = refined_axes(matrix)
    assert np.abs(found - np.array(values)).max() < 1e-14 * max(values[0], 1)
    assert np.abs(x.T @ x - np.eye(len(values))).max() < 1e-15
    assert np.abs(matrix @ x - x * found).max() < 1e-14 * max(values[0], 1)
    for k, value in enumerate(values):  # an axis of its own is found itself
        if min((abs(value - v) for j, v in enumerate(values) if j != k), default=1) > 1e-3:
            assert abs(abs(axes[:, k] @ x[:, k]) - 1) < 1e-15


def test_coordinates_equal_a_plain_computation(spark):
    rng = random.Random(3)
    vectors = [[rng.gauss(0.1, 0.05 * (k + 1)) for k in range(6)] for _ in range(400)]
    vectors += [vectors[0], vectors[0], None, [], [0.1] * 5 + [None], [math.nan] * 6, [math.inf] * 6, [0.1, 0.2]]
    rows = whiten(frame(spark, vectors), components=4).collect()
    kept = [i for i, v in enumerate(vectors) if i < 402]
    assert sorted(r["vec_id"] for r in rows) == kept
    x = [[math.floor(64 * float(np.float32(c))) + 1_000_000 for c in vectors[i]] for i in kept]
    n, sums = len(x), [sum(c) for c in zip(*x)]
    centred = np.array([[c - s / n for c, s in zip(v, sums)] for v in x])
    covariance = centred.T @ centred / n
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    expected = centred @ axes / np.sqrt(values)
    got = np.array([r["whitened"] for r in sorted(rows, key=lambda r: r["vec_id"])])
    signs = np.sign((got * expected).sum(axis=0))
    assert np.abs(got - expected * signs).max() < 1e-9
    assert np.allclose(rows[0]["explained"], values / np.trace(covariance), rtol=1e-12)
    assert rows[0]["identity_error"] < 1e-10
    for r in rows:
        assert r["n"] == n
        assert int(r["deviation"]) == sum((n * c - s) ** 2 for c, s in zip(x[kept.index(r["vec_id"])], sums))


def test_axes_without_variance_have_no_coordinates(spark):
    rows = whiten(frame(spark, [[0.0, 1.0, 5.0], [1.0, 1.0, 5.0]])).collect()
    assert sorted(tuple(np.abs(r["whitened"][:1])) + tuple(r["whitened"][1:]) for r in rows) == [(1.0, None, None)] * 2
    one = whiten(frame(spark, [[0.5, 0.25]])).first()
    assert (one["n"], one["deviation"], one["whitened"], one["identity_error"]) == (1, 0, [None, None], None)


def test_huge_entries_and_no_vectors(spark):
    rows = whiten(frame(spark, [[1e15, 0.0], [-1e15, 1.0], [0.0, 3.0]])).collect()
    assert len(rows) == 3 and all(r["deviation"] is not None for r in rows)
    assert whiten(frame(spark, [None, []])).collect() == []
    assert whiten(frame(spark, [])).collect() == []


def test_job_gives_a_row_per_vector_and_axis(spark, odd):
    rows = whitened_vectors(spark, odd)
    assert rows.dtypes == [
        ("vec_id", "bigint"), ("component", "int"), ("n", "bigint"), ("deviation", "bigint"),
        ("whitened", "double"), ("explained", "double"), ("identity_error", "double"),
    ]
    n = rows.first()["n"]
    assert rows.count() == 32 * n
    assert rows.groupBy("component").count().where(f"count <> {n}").count() == 0
    assert rows.first()["identity_error"] < 1e-9
