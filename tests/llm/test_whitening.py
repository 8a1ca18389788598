"""Whitening against a dense eigensolver and whole-number arithmetic."""

from __future__ import annotations

import numpy as np
import pytest

from zonewatch.llm import whitening


def covariance(rng: np.random.Generator, values: np.ndarray) -> np.ndarray:
    turn, _ = np.linalg.qr(rng.normal(size=(len(values), len(values))))
    return (turn * values) @ turn.T


@pytest.mark.parametrize("values", [
    np.linspace(1, 100, 64), np.geomspace(1e-9, 1e6, 40), np.r_[np.full(20, 5.0), np.arange(10)], np.full(12, 3.0),
    np.r_[7.0, np.zeros(9)], np.array([2.0]), np.array([1.0, 1.0 + 1e-13, 3.0]), np.zeros(5), np.r_[np.full(16, 2.0), np.full(16, 2.0 - 1e-9)],
    np.r_[np.linspace(100, 51, 16), np.linspace(50, 49, 300)], 100 / np.arange(1, 400) ** 1.2,
], ids=["even", "steep", "multiple", "equal", "one", "single", "close", "none", "no gap", "crowded", "falling"])
def test_eigenpairs_match_a_dense_solver(values):
    matrix = covariance(np.random.default_rng(1), values)
    found, vectors = whitening.largest_eigenpairs(matrix, 16)
    scale = max(1e-300, np.abs(values).max())
    want = np.sort(values)[::-1][:16]
    want = want[want > scale * 1e-13]
    assert len(found) == len(want)
    assert np.allclose(found, want, rtol=1e-9, atol=scale * 1e-13)
    assert np.abs(vectors.T @ vectors - np.eye(len(want))).max(initial=0) < 1e-8
    assert np.abs(matrix @ vectors - vectors * found).max(initial=0) < 1e-11 * scale


def test_inertia_counts_eigenvalues():
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(30, 30))
    matrix += matrix.T
    values, shifts = np.linalg.eigvalsh(matrix), np.linspace(-20, 20, 81)
    want = (values[None, :] > shifts[:, None]).sum(axis=1)
    assert (whitening.count_above(whitening.tridiagonal(matrix), shifts) == want).all()


def written(spark, rows: list, folder) -> str:
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string, x int, component string").repartition(3).write.parquet(
        f"{folder}/embeddings.parquet")
    return str(folder)


def test_whitened_embeddings_match_plain_arithmetic(spark, tmp_path):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(400, 20)) * np.linspace(0.2, 2, 20) + 30).astype(np.float32)
    usable = {i: v.tolist() for i, v in enumerate(vectors)} | {400 + i: vectors[0].tolist() for i in range(150)}
    odd = {900: None, 901: [1.0] * 19 + [None], 902: [float("nan")] * 20, 903: [float("inf")] * 20, 904: [1.0], 905: []}
    rows = [(i, v, "x", 1, "y") for i, v in (usable | odd).items()]
    found = whitening.whitened_embeddings(spark, written(spark, rows, tmp_path)).collect()

    x = {i: [int(np.floor(np.float64(np.float32(c)) * 64)) + 1_000_000 for c in v] for i, v in usable.items()}
    fit = np.array(sorted(set(map(tuple, x.values()))), dtype=object)
    n, sums = len(fit), fit.sum(axis=0)
    centred = (n * fit - sums).astype(float) / n
    variance, axes = np.linalg.eigh(centred.T @ centred / n)
    variance, axes = variance[::-1], axes[:, ::-1]
    assert {(r["vec_id"], r["component"]) for r in found} == {(i, k) for i in usable for k in range(1, 17)}
    assert len(found) == 16 * len(usable)
    table = {(r["vec_id"], r["component"]): r for r in found}
    for k in range(16):
        want = np.array([(n * np.array(x[i], object) - sums).astype(float) / n @ axes[:, k] for i in usable]) / np.sqrt(variance[k])
        got = np.array([table[i, k + 1]["whitened"] for i in usable])
        assert min(np.abs(got - want).max(), np.abs(got + want).max()) < 1e-8
        assert table[0, k + 1]["explained"] == pytest.approx(variance[k] / variance.sum(), rel=1e-9)
    for i in usable:
        assert table[i, 1]["deviation"] == sum((n * a - s) ** 2 for a, s in zip(x[i], sums, strict=True))
    assert {r["n"] for r in found} == {n}
    assert max(r["identity_error"] for r in found) < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None, "", 1, "")], [(1, [1.0, 2.0], "", 1, ""), (2, [1.0, 2.0], "", 1, "")]])
def test_vectors_that_do_not_vary_have_no_component(spark, tmp_path, rows):
    assert whitening.whitened_embeddings(spark, written(spark, rows, tmp_path)).collect() == []
