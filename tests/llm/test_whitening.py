"""Whitening against the eigendecomposition of the whole covariance."""

import numpy as np
import pytest

from ledgerline.llm import whitening
from ledgerline.llm.whitening import Spectrum, rank_one_update


@pytest.mark.parametrize("values", [[0, 0, 0, 0, 0], [1, 1, 2, 2, 9], [0, 1e-12, 1, 1 + 1e-9, 5], [1, 2, 3, 4, 5]])
@pytest.mark.parametrize("change", [[0, 0, 0, 0, 0], [1, 0, 0, 0, 1], [1, 2, 3, 4, 5], [1e-9, 1, 1e-3, 1e5, 1]])
def test_rank_one_update(values, change):
    values, change = np.array(values, float), np.array(change, float)
    basis = np.linalg.qr(np.random.default_rng(1).normal(size=(5, 5)))[0]
    new, vectors = rank_one_update(values, basis, change)
    want = basis @ np.diag(values) @ basis.T + np.outer(change, change)
    scale = max(np.abs(want).max(), 1)
    assert np.abs(vectors @ np.diag(new) @ vectors.T - want).max() < 1e-13 * scale
    assert np.abs(vectors.T @ vectors - np.eye(5)).max() < 1e-13
    assert (np.diff(new) >= 0).all()


def test_spectra_of_parts_combine():
    rows = np.random.default_rng(2).normal(size=(300, 6)) @ np.diag([1, 1, 2, 9, 0, 3]) + 50
    parts = [Spectrum.empty(6).add(part) for part in np.split(rows, [1, 4, 150])]
    whole = Spectrum.unpack(parts[0].merge(parts[1]).merge(parts[2].merge(parts[3])).pack())
    centred = rows - rows.mean(axis=0)
    assert whole.n == 300 and np.allclose(whole.mean, rows.mean(axis=0))
    assert np.allclose(whole.vectors @ np.diag(whole.values) @ whole.vectors.T, centred.T @ centred, atol=1e-9)


def check(spark, monkeypatch, rows, components):
    monkeypatch.setattr(whitening, "FAN_IN", 3)
    frame = spark.createDataFrame([(i, None if row is None else [None if x is None else int(x) for x in row], "x")
                                   for i, row in enumerate(rows)], "id long, vector array<long>, whitened string").repartition(7)
    model = whitening.fit_whitening(frame, components=components)
    return model, {r.id: r for r in whitening.whiten_vectors(frame, model, "id").collect()}


def test_whitening(spark, monkeypatch):
    rng = np.random.default_rng(3)
    rows = np.round(rng.normal(size=(400, 8)) @ rng.normal(size=(8, 8)) * 20).astype(np.int64) + 1_000_000
    rows[100:200] = rows[0]  # copies of one vector
    odd = [None, [], [1, 2], [1] * 7 + [None]]
    model, got = check(spark, monkeypatch, [*rows, *odd], 5)
    centred = rows - rows.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 400)
    values, vectors = values[::-1], vectors[:, ::-1]
    want = centred @ vectors[:, :5] / np.sqrt(values[:5])
    white = np.array([got[i].whitened for i in range(400)])
    assert sorted(got) == list(range(400))
    assert np.abs(white * np.sign((white * want).sum(axis=0)) - want).max() < 1e-9
    assert np.allclose(model.variances, values[:5], rtol=1e-12) and np.isclose(model.total_variance, values.sum())
    assert model.identity_error < 1e-10
    exact = [sum((400 * int(x) - int(s)) ** 2 for x, s in zip(row, rows.sum(axis=0))) for row in rows]
    assert [int(got[i].deviation) for i in range(400)] == exact


def test_vectors_without_variance(spark, monkeypatch):
    model, got = check(spark, monkeypatch, [[5, 7]] * 4, 2)
    assert model.variances.size == 0 and [r.whitened for r in got.values()] == [[]] * 4 and got[0].deviation == 0
    model, got = check(spark, monkeypatch, [[1, 1], [3, 3]], 2)
    assert [abs(x) for r in got.values() for x in r.whitened] == pytest.approx([1, 1])
    assert check(spark, monkeypatch, [None, []], 2) == (None, {})
