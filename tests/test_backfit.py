"""Tests that backfitting is exact for edge-case keys and does not cache the training data."""

import numpy as np
import pytest

from halfstar.models.backfit import refit_scores

SCHEMA = "item_id bigint, user_id bigint, genre string, release_year int, rating double"


def test_backfitting_matches_numpy_without_caching(shuffling_spark, monkeypatch):
    users = [None, -1, -2, 0, 2**63 - 1]
    genres = [None, "", "Drama"]
    samples = np.random.default_rng(0).integers(0, [6, 5, 3, 10], (200, 4)).tolist()
    rows = [
        (i, users[u], genres[g], 1990 + i % 2, (r + 1) / 2) for i, u, g, r in samples
    ]
    train = shuffling_spark.createDataFrame(rows, SCHEMA).coalesce(2)
    monkeypatch.setattr(
        type(train), "persist", lambda *_: pytest.fail("The rows were cached")
    )

    residuals = np.array([row[4] for row in rows])
    residuals -= residuals.mean()
    keys = [
        np.unique([repr(row[k]) for row in rows], return_inverse=True)[1]
        for k in range(4)
    ]
    effects = [np.zeros(key.max() + 1) for key in keys]
    expected = []
    for iteration in (1, 2):
        for key, effect in zip(keys, effects):
            residuals += effect[key]
            effect[:] = np.bincount(key, residuals) / (np.bincount(key) + 5)
            residuals -= effect[key]
        rmse = np.sqrt(np.mean(residuals**2))
        penalty = sum(effect @ effect for effect in effects)
        expected.append((iteration, rmse, rmse, residuals @ residuals + 5 * penalty))

    actual = sorted(refit_scores(train, train, sweeps=2, lam=5).collect())
    assert np.array(actual) == pytest.approx(np.array(expected), rel=1e-9)
