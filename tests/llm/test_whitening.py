"""Whitened embeddings against plain numpy and exact fractions on small rows."""

import math

import numpy as np
import pytest

from tripkit.llm import whitening
from tripkit.llm.whitening import fit_list, fit_whitening, identity_error, isolate, polynomial_modulo, scatter, whitened_vectors

SCHEMA = "vec_id long, embedding array<double>, label string"


def grid(v):
    return [math.floor(64 * c) for c in v]


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 6)) * [3, 2, 1, 0.5, 0.2, 0.1]).tolist()
    return [(k, v, "x") for k, v in enumerate(vectors)] + [(900, vectors[0], "copy")] * 40


def test_matches_numpy(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    fit, dims = fit_list(table)
    model = fit_whitening(fit, dims, components=4)
    x = np.array(sorted({tuple(grid(v)) for _, v, _ in rows}))
    n, sums, matrix = scatter(fit, dims)
    assert (n, sums) == (len(x), x.sum(axis=0).tolist())
    assert matrix.tolist() == (n * x.T @ x - np.outer(x.sum(axis=0), x.sum(axis=0))).tolist()
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert np.allclose(model.explained, values[::-1][:4] / values.sum(), rtol=1e-10)
    assert np.allclose(np.abs((model.components * vectors.T[::-1][:4]).sum(axis=1)), 1, atol=1e-12)
    assert identity_error(fit, model) < 1e-9
    found = {r.vec_id: r for r in whitened_vectors(table, model).collect()}
    assert len(found) == 301 and whitened_vectors(table, model).count() == len(rows)
    for k in (0, 7, 900):
        away = [n * c - s for c, s in zip(grid(rows[min(k, 300)][1]), sums)]
        assert found[k].deviation == sum(a * a for a in away)
        assert np.allclose(found[k].whitened, np.array(away) / n @ model.components.T / np.sqrt(values[::-1][:4]))


def test_polynomial_and_roots():
    matrix = np.array([[2, 0, 0], [0, 5, 0], [0, 0, 5]], object)
    assert polynomial_modulo(matrix, 101).tolist() == [-50 % 101, 45, -12 % 101, 1]
    assert isolate([-50, 45, -12, 1], 1, 12, 4) == (5 * 16, 1, 2)
    assert isolate([-50, 45, -12, 1], 2, 12, 4) == (5 * 16, 1, 2)
    assert isolate([-50, 45, -12, 1], 3, 12, 4) == (2 * 16, 3, 1)


def test_random_polynomials_against_eigenvalues():
    rng = np.random.default_rng(1)
    for d in (1, 2, 5, 9):
        m = rng.integers(-3, 4, (d, d))
        p = 2**31 - 1
        want = np.rint(np.poly(m)[::-1]).astype(int)
        assert polynomial_modulo(m.astype(object), p).tolist() == [int(c) % p for c in want]


def test_repeated_and_missing_variance(spark):
    corners = [(k, [a, b, 0.0], None) for k, (a, b) in enumerate([(0.0, 1.0), (0.0, -1.0), (1.0, 0.0), (-1.0, 0.0)])]
    fit, dims = fit_list(spark.createDataFrame(corners, SCHEMA))
    model = fit_whitening(fit, dims)
    assert model.components.shape == (2, 3) and np.allclose(model.explained, 0.5)
    assert np.allclose(model.components @ model.components.T, np.eye(2)) and identity_error(fit, model) < 1e-12


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.1, 2.0], None), (2, [1.0, -1.0], None), (None, [0.1, 2.0], None), (3, None, None), (4, [], None), (5, [None, 1.0], None),
            (6, [nan, 1.0], None), (7, [inf, 1.0], None), (8, [1e300, 1.0], None), (9, [1.0, 2.0, 3.0], None), (2, [1.0, -1.0], None)]
    table = spark.createDataFrame(rows, SCHEMA)
    fit, dims = fit_list(table)
    model = fit_whitening(fit, dims)
    found = whitened_vectors(table, model).collect()
    assert (dims, model.n) == (2, 2)
    assert sorted((r.vec_id or 0) for r in found) == [0, 1, 2, 2]
    assert np.allclose([abs(r.whitened[0]) for r in found], 1)


def test_large_entries_stay_exact(spark):
    rows = [(1, [float(2**40), 3.0], None), (2, [-float(2**41), 5.0], None), (3, [7.0, float(2**50)], None)]
    fit, dims = fit_list(spark.createDataFrame(rows, SCHEMA))
    x = [grid(v) for _, v, _ in rows]
    _, sums, matrix = scatter(fit, dims)
    assert sums == [sum(v[k] for v in x) for k in range(2)]
    assert matrix.tolist() == [[3 * sum(v[a] * v[b] for v in x) - sums[a] * sums[b] for b in range(2)] for a in range(2)]


def test_no_rows_and_one_vector(spark):
    for rows in ([], [(1, [1.0, 2.0], None)]):
        table = spark.createDataFrame(rows, SCHEMA)
        fit, dims = fit_list(table)
        model = fit_whitening(fit, dims)
        assert len(model.roots) == 0 and identity_error(fit, model) is None
        assert [list(r.whitened) for r in whitened_vectors(table, model).collect()] == [[]] * len(rows)


def test_table_run(spark, sf0001):
    found = whitening.run_whitening(spark, sf0001).toPandas()
    assert (found.groupby("vec_id").size() == 16).all() and found["identity_error"].max() < 1e-4
