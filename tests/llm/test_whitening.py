"""Whitening against exact integer sums and eigenvectors found in full precision."""

from __future__ import annotations

import numpy as np
import pytest

from cartwheel.llm import whitening


def rotated(values, seed=0):
    basis = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    return basis @ np.diag(values) @ basis.T


@pytest.mark.parametrize("values", [
    [9.0, 5.0, 2.0, 1.0, 0.5], [3.0, 3.0, 3.0, 1.0, 0.0], [1 + 1e-9, 1.0, 1 - 1e-9, 0.5, 0.5 - 1e-12],
    [1.0] * 6, [0.0] * 3, [1e-300, 1e-301], list(np.linspace(1, 1.00001, 40))])
def test_eigenvectors_are_exact(values):
    matrix = rotated(values) if max(values) > 1e-200 else np.diag(values)
    found, vectors = whitening.eigenvectors((matrix + matrix.T) / 2)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-16
    left = vectors.T @ ((matrix + matrix.T) / 2) @ vectors
    assert np.abs(left - np.diag(found)).max() <= 1e-16 * max(values)
    assert np.allclose(found.astype(float), sorted(values, reverse=True), rtol=1e-13, atol=1e-15 * max(values))


def test_close_eigenvalues_keep_their_own_vectors():
    values, angle = np.array([2.0, 2.0 - 1e-8, 1.0]), 0.7
    basis = np.array([[np.cos(angle), -np.sin(angle), 0], [np.sin(angle), np.cos(angle), 0], [0, 0, 1]], dtype=np.longdouble)
    found = whitening.eigenvectors(basis @ np.diag(values) @ basis.T)[1]
    assert np.abs(np.abs(found.T @ basis) - np.eye(3)).max() < 1e-10


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    mixed = rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) * 0.3
    rows = [(i, [float(np.float32(c)) for c in v], 1) for i, v in enumerate(mixed)]
    rows += [(i, rows[0][1], 0) for i in range(400, 600)]  # one vector that many rows share
    return rows + [rows[3], (None, rows[5][1], 0)]


def test_whitened_vectors(spark, rows):
    odd = [(900, None, 1), (901, [None] * 6, 1), (902, [float("nan")] * 6, 1), (903, [float("inf")] + [0.0] * 5, 1),
           (904, [1.0], 1), (905, [], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, n int").repartition(5)
    grid = whitening.on_grid(table, "vec_id", "embedding")
    got = whitening.whiten(grid, whitening.fit_whitening(grid, 4)).collect()
    x = {r[0]: [int(np.floor(64 * c)) + 1_000_000 for c in r[1]] for r in rows}
    distinct = [list(v) for v in sorted({tuple(v) for v in x.values()})]
    n, sums = len(distinct), [sum(c) for c in zip(*distinct)]
    centred = np.array([[n * a - s for a, s in zip(v, sums)] for v in distinct], dtype=float) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == 4 * len(rows) and {r.n for r in got} == {n}
    sign = {}
    for r in got:
        k, mine = -r.component, [n * a - s for a, s in zip(x[r.id], sums)]
        value = np.array(mine) / n @ vectors[:, k] / np.sqrt(values[k])
        sign.setdefault(k, np.sign(value * r.whitened) or 1)
        assert r.deviation == sum(c * c for c in mine)
        assert abs(r.whitened * sign[k] - value) < 1e-9
        assert abs(r.explained - values[k] / values.sum()) < 1e-12 and r.identity_error < 1e-12


def test_few_vectors(spark):
    def whitened(rows):
        grid = whitening.on_grid(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v")
        return sorted(whitening.whiten(grid, whitening.fit_whitening(grid)).collect())
    assert whitened([]) == whitened([(1, [0.5, 2.0])]) == whitened([(1, None)]) == []
    line = whitened([(1, [0.0, 1.0]), (2, [2.0, 1.0]), (2, [2.0, 1.0])])
    assert [(r.id, r.component, r.explained, round(abs(r.whitened), 12)) for r in line] == [(i, 1, 1.0, 1.0) for i in (1, 2, 2)]
    far = whitened([(1, [1e30, 0.0]), (2, [-1e30, 0.0])])
    assert far[0].deviation == (1 << 49) ** 2 and abs(abs(far[0].whitened) - 1) < 1e-12
