"""Whitening against NumPy's eigenvectors, on rows made up for the test and on stored embeddings."""

from __future__ import annotations

import numpy as np
import pytest

from tickertape.llm import jobs, whitening


@pytest.mark.parametrize("kind", ["plain", "graded", "flat", "equal", "repeated columns", "zero"])
@pytest.mark.parametrize("d", [1, 2, 5, 40])
def test_singular_vectors(d, kind):
    rng = np.random.default_rng(d)
    rows = {
        "plain": rng.normal(size=(3 * d, d)), "graded": rng.normal(size=(3 * d, d)) * 0.5 ** np.arange(d), "flat": np.c_[rng.normal(size=(3 * d, 1)), np.zeros((3 * d, d - 1))],
        "equal": np.vstack([np.eye(d), np.eye(d)]), "repeated columns": np.repeat(rng.normal(size=(3 * d, 1)), d, axis=1), "zero": np.zeros((3 * d, d)),
    }[kind]
    values, vectors = whitening.right_vectors(np.linalg.qr(rows, mode="r"), 4)
    expected = np.linalg.svd(rows, compute_uv=False) ** 2
    top = max(expected[0], 1e-30)
    k = min(4, d)
    assert np.abs(values - expected).max() <= 1e-13 * top
    assert np.abs(vectors.T @ vectors - np.eye(k)).max() < 1e-11
    assert np.abs(rows.T @ rows @ vectors - vectors * values[:k]).max() <= 1e-13 * top


def test_small_singular_values_keep_their_digits():
    diagonal, upper = 10.0 ** -np.arange(12), 0.5 * 10.0 ** -np.arange(11)
    values = whitening.squared_singular_values(diagonal, upper)
    assert np.prod(values) == pytest.approx(np.prod(diagonal**2), rel=1e-12)


def test_stored_embeddings(spark, sf0001):
    vectors = {r[0]: np.array(r[1], float) for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").select("vec_id", "embedding").collect() if r[1] is not None and None not in r[1] and np.isfinite(r[1]).all()}
    got = {(r.vec_id, r.component): r for r in jobs.whitened_embeddings(spark, sf0001).collect()}
    x = {i: np.floor(256 * v).astype(np.int64) for i, v in vectors.items()}
    distinct = np.unique(np.array(list(x.values())), axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    covariance = (distinct - sums / n).T @ (distinct - sums / n) / n
    values, directions = np.linalg.eigh(covariance)
    assert set(got) == {(i, k) for i in x for k in range(1, 5)}
    for k in range(1, 5):
        expected = np.array([(x[i] - sums / n) @ directions[:, -k] / np.sqrt(values[-k]) for i in x])
        found = np.array([got[i, k].whitened for i in x])
        assert min(np.abs(found - expected).max(), np.abs(found + expected).max()) < 1e-8
        assert got[next(iter(x)), k].explained == pytest.approx(values[-k] / np.trace(covariance), rel=1e-10)
    for i, v in x.items():
        r = got[i, 1]
        assert r.n == n and r.deviation == sum((n * int(c) - int(s)) ** 2 for c, s in zip(v, sums, strict=True)) and r.identity_error < 1e-10


def test_odd_rows(spark):
    """Null, empty, short and infinite vectors, repeats, and fewer distinct vectors than components."""
    rows = [(1, [0.5, 1.0]), (2, [0.5, 1.0]), (3, None), (4, []), (5, [1.0]), (6, [float("inf"), 1.0]), (7, [None, 1.0]), (8, [float("nan"), 0.0]), (None, [-0.5, 2.0])]
    df, model = whitening.whiten(spark.createDataFrame(rows, "whitened long, embedding array<double>"))
    found = df.collect()
    assert len(found) == 3 and model.n == 2 and df.columns == ["embedding", "deviation", "whitened"]
    assert sorted(abs(w) for r in found for w in r.whitened) == pytest.approx([1, 1, 1]) and {r.deviation for r in found} == {256**2 * 2}
    for rows, n in ([(1, [2.0, 3.0]), (2, [2.0, 3.0])], 2), ([(1, None)], 0):
        df, model = whitening.whiten(spark.createDataFrame(rows, "id long, embedding array<double>"))
        assert [list(r.whitened) for r in df.collect()] == [[]] * n
