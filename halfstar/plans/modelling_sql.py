"""DuckDB SQL for the jobs that fit and compare additive models."""

from halfstar.plans.inputs_sql import (
    FACTS,
    LAMBDAS,
    LEADERBOARD,
    NESTED_SCORES,
    UNREGULARIZED_MODEL,
    SPLIT,
    VALID_RATINGS,
    curve,
    effects,
    facts,
    split,
)

_EFFECT_KEYS = {
    "item": "item_id",
    "user": "user_id",
    "genre": "genre",
    "year": "release_year",
}

_COEFFICIENTS = """
    SELECT 'mu' AS effect, NULL::VARCHAR AS level, count(*) AS n, mu AS estimate
    FROM fitted GROUP BY mu""" + "".join(
    f"""
    UNION ALL SELECT '{name}', {key}::VARCHAR, count(*), any_value(b_{name[0]})
    FROM fitted GROUP BY {key}""" for name, key in _EFFECT_KEYS.items()
)


def _refit_steps_sql(num_iterations: int) -> str:
    """Build the `state_k` CTEs: all rows with their effects after `k` single-effect updates."""
    ctes = []
    for step, (name, key) in enumerate(list(_EFFECT_KEYS.items()) * num_iterations):
        column = f"b_{name[0]}"
        window = f"FILTER (is_train) OVER (PARTITION BY {key})"
        residual = f"centred - b_i - b_u - b_g - b_y + {column}"
        ctes.append(f"""
        state_{step + 1} AS MATERIALIZED (
            SELECT * REPLACE (
                coalesce(sum({residual}) {window}, 0) / (count(*) {window} + 5) AS {column})
            FROM state_{step})""")
    return ",".join(ctes)


def _refit_score_sql(iteration: int) -> str:
    state = f"state_{iteration * len(_EFFECT_KEYS)}"
    penalty = " + ".join(
        f"(SELECT sum(b * b) FROM (SELECT any_value(b_{name[0]}) AS b FROM {state} GROUP BY {key}))"
        for name, key in _EFFECT_KEYS.items()
    )
    return f"""
    SELECT {iteration} AS round_no, sqrt(avg(square) FILTER (is_train)) AS train_rmse,
        sqrt(avg(square) FILTER (NOT is_train)) AS validation_rmse,
        coalesce(sum(square) FILTER (is_train) + 5 * ({penalty}), 0) AS loss
    FROM (SELECT is_train, (centred - b_i - b_u - b_g - b_y) ** 2 AS square FROM {state})"""


BIAS_MODEL = f"WITH {UNREGULARIZED_MODEL} {_COEFFICIENTS}"

REGULARIZED_EFFECTS = f"""
    WITH {FACTS}, {effects("facts", "facts", "(SELECT 5 AS lam)", damped=True)} {_COEFFICIENTS}"""

NESTED_MODEL_SCORES = f"WITH {UNREGULARIZED_MODEL} {NESTED_SCORES}"

VALIDATION_PREDICTIONS = f"""
    WITH {UNREGULARIZED_MODEL}
    SELECT user_id, item_id, rating, ts, genre, mu AS pred_mean, mu + b_i AS pred_item,
        mu + b_i + b_u AS pred_user, mu + b_i + b_u + b_g AS pred_genre, pred AS pred_year
    FROM predicted"""

SCORES_WITHOUT_LEAKAGE = f"""
    WITH {VALID_RATINGS}, {split("usable", genre="NULL", prefix="whole_")},
    train AS ({facts("whole_train")}), validation AS ({facts("whole_validation")}), {effects()}
    {NESTED_SCORES}"""

REFIT_SCORES = f"""
    WITH {SPLIT},
    state_0 AS (
        SELECT item_id, user_id, genre, release_year, is_train,
            rating - (SELECT avg(rating) FROM train) AS centred,
            0 AS b_i, 0 AS b_u, 0 AS b_g, 0 AS b_y
        FROM (SELECT *, true AS is_train FROM train UNION ALL SELECT *, false FROM validation)),
    {_refit_steps_sql(10)}
    {" UNION ALL ".join(_refit_score_sql(iteration) for iteration in range(1, 11))}"""

FINAL_MODEL_PREDICTIONS = f"""
    WITH {SPLIT}, {LAMBDAS}, {effects(lambdas="lambdas", damped=True)}
    SELECT * EXCLUDE (n_item, n_user) FROM predicted
    WHERE lam = (SELECT lam FROM ({curve()}) WHERE is_best)"""

MODEL_LEADERBOARD = f"""
    WITH {SPLIT}, {LEADERBOARD} SELECT * EXCLUDE (n_train, n_validation) FROM leaderboard"""

UNEXPLODED_LEADERBOARD = f"""
    WITH {VALID_RATINGS}, facts AS ({facts(genre="genres")}), {split()}, {LEADERBOARD}
    SELECT * FROM leaderboard"""
