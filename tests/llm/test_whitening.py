"""Whitening against a dense eigendecomposition, on made-up vectors."""

import numpy as np
import pytest

from pitlake.llm import eigenpairs, whitening

SCHEMA = "vec_id long, embedding array<float>, x string"


def test_corrections_solve_the_projected_equation():
    rng = np.random.default_rng(1)
    a = rng.normal(size=(12, 12))
    a = a @ a.T
    known = np.linalg.qr(rng.normal(size=(12, 2)))[0]
    right = eigenpairs.outside(known, rng.normal(size=(12, 3)))
    values = np.array([3.0, 5.0, 40.0])
    t = eigenpairs.corrections(lambda v: a @ v, values, known, -right, steps=12)
    assert np.allclose(eigenpairs.outside(known, a @ t - values * t), right, atol=1e-7)


@pytest.mark.parametrize("rows, size", [(400, 40), (60, 300), (9, 3), (30, 1)])
def test_eigenpairs_equal_a_dense_decomposition(rows, size):
    x = np.random.default_rng(size).normal(size=(rows, size)) * np.linspace(1, 9, size)
    a = x.T @ x / rows
    values, vectors = eigenpairs.largest_eigenpairs(lambda v: a @ v, size, 6)
    dense = np.linalg.eigvalsh(a)[::-1][:6]
    assert np.allclose(values, dense, rtol=1e-12, atol=1e-12 * dense[0])
    assert np.linalg.norm(a @ vectors - vectors * values, axis=0).max() <= 1e-13 * dense[0] * size
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(2)
    data = (rng.normal(size=(700, 12)) * np.linspace(0.1, 3, 12) + 5).astype(np.float32)
    rows = [(i, v.tolist(), "a") for i, v in enumerate(data)] + [(0, data[0].tolist(), "again")]
    odd = [(1000, None, ""), (1001, [None] + [1.0] * 11, ""), (1002, [float("nan")] * 12, ""), (1003, [float("inf")] * 12, ""),
           (1004, [], ""), (1005, [1.0], None), (1006, [1e30] * 12, "")]
    out = whitening.whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(5), components=4).toPandas()
    x = np.floor(1024 * np.array([r[1] for r in rows], np.float32).astype(float)).astype(np.int64) + 100_000
    n, middle = len(x), x - x.mean(axis=0)
    values, axes = np.linalg.eigh(middle.T @ middle / n)
    values, axes = values[::-1], axes[:, ::-1]
    assert len(out) == 4 * n and set(out["vec_id"]) == set(range(700)) and set(out["n"]) == {n}
    for j in range(4):
        got = out[out["component"] == j + 1].drop_duplicates("vec_id").sort_values("vec_id")
        expected = (middle @ axes[:, j] / np.sqrt(values[j]))[:700]
        sign = np.sign(expected @ got["whitened"].to_numpy())
        assert np.allclose(got["whitened"] * sign, expected, atol=1e-10)
        assert got["explained"].to_numpy() == pytest.approx(values[j] / values.sum())
        exact = [sum((n * int(c) - int(s)) ** 2 for c, s in zip(row, x.sum(axis=0))) for row in x[:700]]
        assert [int(d) for d in got["deviation"]] == exact
    assert out["identity_error"].max() < 1e-10


def test_deviations_beyond_a_long_are_exact():
    x = np.array([[2**45, -5], [7, 2**44], [1, 1]], np.int64)
    sums = x.sum(axis=0)
    exact = [sum((3 * int(c) - int(s)) ** 2 for c, s in zip(row, sums)) for row in x]
    assert [int(d) for d in whitening.squared_deviations(x, 3, sums)] == exact


def test_vectors_without_spread_and_empty_tables(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0], "") for i in range(3)], SCHEMA)
    rows = whitening.whiten(same).collect()
    assert len(rows) == 6 and {(r["whitened"], r["explained"], r["deviation"]) for r in rows} == {(None, 0.0, 0)}
    assert whitening.whiten(same.limit(0)).count() == 0
