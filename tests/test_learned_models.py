"""Validate iterative and learned models against dense linear algebra and holdout accuracy."""

from contextlib import suppress

import numpy as np
import pytest

from halfstar.models.backfit import fit_jointly, refit_scores
from halfstar.models.spec import EFFECTS
from halfstar.plans import modelling
from halfstar.plans.inputs import Inputs
from halfstar.plans.inputs_sql import FACTS, VALID_RATINGS, holdout, item_user_model
from halfstar.sources.scratch import store
from tests.support import assert_matches_sql, connect_duckdb

HELD_OUT = f"""
    WITH {VALID_RATINGS}, drawn AS ({holdout("usable", genre="NULL")}),
    learn AS (FROM drawn WHERE NOT held_out), {item_user_model("learn")}
    SELECT user_id, item_id, rating, ts, mu, mu + coalesce(b_i, 0) + coalesce(b_u, 0) AS additive
    FROM drawn LEFT JOIN items USING (item_id) LEFT JOIN users USING (user_id), overall
    WHERE held_out"""


def build_design_matrix(data_dir: str) -> tuple[list[tuple], np.ndarray, np.ndarray]:
    """Return the levels of all effects, their one-hot design matrix and the centred ratings."""
    keys = ", ".join(f"{effect.key}::VARCHAR" for effect in EFFECTS)
    rows = (
        connect_duckdb(data_dir)
        .sql(f"WITH {FACTS} SELECT {keys}, rating FROM facts")
        .fetchall()
    )
    levels = [[(effect.name, key) for effect, key in zip(EFFECTS, row)] for row in rows]
    columns = {
        level: i for i, level in enumerate({level for row in levels for level in row})
    }
    design = np.zeros((len(rows), len(columns)))
    for design_row, row in zip(design, levels):
        design_row[[columns[level] for level in row]] = 1
    ratings = np.array([row[-1] for row in rows])
    return list(columns), design, ratings - ratings.mean()


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_joint_effects_solve_the_normal_equations(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    fitted = {
        row[:2]: row[2:]
        for row in modelling.joint_ridge_effects(spark, data_dir).collect()
    }
    levels, design, centred = build_design_matrix(data_dir)
    assert set(fitted) == set(levels)

    counts, estimates = np.array([fitted[level] for level in levels]).T
    assert (counts == design.sum(axis=0)).all()
    negative_gradient = design.T @ (centred - design @ estimates) - 5 * estimates
    assert np.abs(negative_gradient / (counts + 5)).max() <= 0.005


def test_joint_fit_raises_when_not_converged(shuffling_spark, odd_dir):
    with pytest.raises(RuntimeError, match="not settled"):
        fit_jointly(Inputs(shuffling_spark, odd_dir).stored_facts(), max_sweeps=1)


def assert_are_components(components, entries: list[tuple]) -> None:
    users, user_index = np.unique([entry[0] for entry in entries], return_inverse=True)
    items, item_index = np.unique([entry[1] for entry in entries], return_inverse=True)
    matrix = np.zeros((len(users), len(items)))
    matrix[user_index, item_index] = [entry[2] for entry in entries]
    k = min(5, np.linalg.matrix_rank(matrix))

    components = sorted(components.collect())
    assert [row[:2] for row in components] == [
        (c + 1, item) for c in range(k) for item in items
    ]
    loadings = np.array([row.loading for row in components]).reshape(k, -1)
    singular_values = [row.singular_value for row in components[:: len(items)]]
    assert loadings @ loadings.T == pytest.approx(np.eye(k), abs=1e-6)
    assert singular_values == pytest.approx(
        np.linalg.norm(matrix @ loadings.T, axis=0), rel=0.001
    )
    assert singular_values == pytest.approx(
        np.linalg.svd(matrix, compute_uv=False)[:k], rel=0.01
    )


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (modelling.joint_ridge_effects, "empty_dir"),
    ],
)
def test_empty_training_data_returns_no_rows(spark, request, job, tables):
    assert job(spark, request.getfixturevalue(tables)).collect() == []


def checked_predictions(spark, job, data_dir: str) -> list:
    """Return the job's rows, asserting they match the holdout with one in-range prediction per pair."""
    predictions = job(spark, data_dir)
    holdout_sql = f"SELECT user_id, item_id, rating, ts FROM ({HELD_OUT})"
    assert_matches_sql(predictions.drop("pred"), connect_duckdb(data_dir), holdout_sql)
    rows = predictions.collect()
    assert all(0.5 <= row.pred <= 5 for row in rows)
    assert len({(*row[:2], row.pred) for row in rows}) == len({row[:2] for row in rows})
    return rows
