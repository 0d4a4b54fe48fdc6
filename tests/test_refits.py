"""Iterative refits are exact across multiple blocks, and an iteration shuffles no input rows."""

from unittest.mock import Mock

import numpy as np
import pytest

from halfstar.models import refits
from halfstar.operators.skew import Salts

KEYS = ["item_id", "user_id", "genre", "release_year"]


@pytest.fixture
def facts(spark):
    """Return facts with two hot user IDs (one null), many rare ones and nulls in every key."""
    return (
        spark.newSession()
        .range(3000, numPartitions=2)
        .selectExpr(
            "nullif(bigint(pmod(hash(id, 2), 1 + id % 900)), 1) AS item_id",
            "IF(id % 3 = 0, nullif(id % 2, 1), pmod(hash(id, 1), 900)) AS user_id",
            "IF(id = 10, 'unseen', nullif(string(pmod(hash(id, 4), 4)), '0')) AS genre",
            "nullif(pmod(hash(id, 5), 5), 0) AS release_year",
            "(1 + pmod(hash(id, 3), 10)) / 2D AS rating",
            "id % 10 = 0 AS held_out",
        )
    )


def test_block_refits_with_salted_users_match_numpy_reference(facts, monkeypatch):
    hot_keys_df = facts.sparkSession.createDataFrame(
        [(0, 3), (None, 3)], "user_id long, _n_salts int"
    )
    monkeypatch.setattr(
        refits, "Salts", Mock(sample=lambda df, keys, _: Salts(keys, hot_keys_df))
    )
    monkeypatch.setattr(refits, "BLOCK_ROWS", 1000)
    rows = facts.collect()
    train_mask = np.array([not row.held_out for row in rows])
    residuals = np.array([row.rating for row in rows])
    residuals -= residuals[train_mask].mean()
    key_codes = [
        np.unique([repr(row[k]) for row in rows], return_inverse=True)[1] for k in KEYS
    ]
    effects = [np.zeros(codes.max() + 1) for codes in key_codes]
    expected = []
    for iteration in (1, 2, 3):
        for codes, effect in zip(key_codes, effects):
            residuals += effect[codes]
            effect[:] = np.bincount(codes, residuals * train_mask) / (
                np.bincount(codes, train_mask) + 5
            )
            residuals -= effect[codes]
        rmses = (
            np.sqrt(np.mean(residuals[mask] ** 2)) for mask in (train_mask, ~train_mask)
        )
        penalty = sum(effect @ effect for effect in effects)
        expected.append(
            (
                iteration,
                *rmses,
                residuals[train_mask] @ residuals[train_mask] + 5 * penalty,
            )
        )

    scores = refits.refit_scores(
        facts.filter("NOT held_out"), facts.filter("held_out"), 3, 5
    )
    assert np.array(sorted(scores.collect())) == pytest.approx(
        np.array(expected), rel=1e-9
    )
    assert not any(
        "blocks" in table.name for table in facts.sparkSession.catalog.listTables()
    )
