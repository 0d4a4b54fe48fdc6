"""DuckDB SQL for the regularization tuning jobs."""

from halfstar.plans.inputs_sql import (
    FACTS,
    LAMBDAS,
    NESTED_SCORES,
    UNREGULARIZED_MODEL,
    SPLIT,
    STRICT_RMSE,
    VALID_RATINGS,
    curve,
    effects,
    is_best,
    split,
)

_REGULARIZED_MODELS = (
    f"""{SPLIT}, {LAMBDAS}, {effects(lambdas="lambdas", damped=True)}"""
)


def _best_lambda_score_sql(method: str, predictions_table: str) -> str:
    return f"""
    SELECT '{method}' AS method, max(lam) FILTER (is_best) AS lam, max(n) AS n,
        max(n_missing) AS n_missing, max(rmse) FILTER (is_best) AS rmse
    FROM ({curve(predictions_table)})"""


def _fold_predictions_sql(trains: str) -> str:
    """Build the CTEs for `tested`, which holds out-of-fold squared errors for the rows of `parts`.

    `trains` is the SQL comparison operator that selects training folds relative to the test fold.
    """
    return f"""
    learning AS (
        SELECT *, avg(rating) OVER trial AS mu, count(*) OVER trial AS n_train
        FROM parts JOIN (SELECT DISTINCT part AS test_part FROM parts) ON part {trains} test_part
        WINDOW trial AS (PARTITION BY test_part)),
    items AS MATERIALIZED (
        SELECT test_part, lam, item_id, sum(rating - mu) / (count(*) + lam) AS b_i
        FROM learning, lambdas GROUP BY test_part, lam, item_id),
    users AS (
        SELECT test_part, lam, user_id, sum(rating - mu - b_i) / (count(*) + lam) AS b_u
        FROM learning JOIN items USING (test_part, item_id) GROUP BY test_part, lam, user_id),
    tested AS (
        SELECT *, (rating - mu - coalesce(b_i, 0) - coalesce(b_u, 0)) ** 2 AS square
        FROM (SELECT *, part AS test_part FROM parts, lambdas)
        JOIN (SELECT DISTINCT test_part, mu, n_train FROM learning) USING (test_part)
        LEFT JOIN items USING (test_part, lam, item_id)
        LEFT JOIN users USING (test_part, lam, user_id))"""


LAMBDA_CURVE = f"WITH {_REGULARIZED_MODELS} {curve()}"

RIDGE_LAMBDA_CURVE = (
    f"""WITH {SPLIT}, {LAMBDAS}, {effects(lambdas="lambdas")} {curve()}"""
)

SCORES_WITH_AND_WITHOUT_YEAR = f"""
    WITH {_REGULARIZED_MODELS},
    without_year AS (SELECT lam, rating, mu + b_i + b_u + b_g AS pred FROM predicted)
    {_best_lambda_score_sql("regularized", "predicted")}
    UNION ALL {_best_lambda_score_sql("regularized_no_year", "without_year")}"""

ITEM_USER_LAMBDA_GRID = f"""
    WITH {_REGULARIZED_MODELS},
    user_sums AS (
        SELECT lam, user_id, sum(rating - mu - b_i) AS user_sum FROM fitted GROUP BY lam, user_id),
    scores AS (
        SELECT lam AS lam_item, lam_user,
            sqrt(avg((rating - mu - b_i - user_sum / (n_user + lam_user)) ** 2)) AS rmse
        FROM (
            SELECT *, unnest(range(41)) / 4 AS lam_user
            FROM lambdas LEFT JOIN predicted USING (lam) LEFT JOIN user_sums USING (lam, user_id))
        GROUP BY lam_item, lam_user)
    SELECT *, {is_best("lam_item, lam_user")} FROM scores"""

INNER_SPLIT_TUNING = f"""
    WITH {SPLIT}, {LAMBDAS}, {split("train", seed=2, prefix="inner_")},
    {effects("inner_train", "inner_validation", "lambdas", damped=True, prefix="inner_")},
    best AS MATERIALIZED (SELECT * FROM ({curve("inner_predicted")}) WHERE is_best),
    {effects(lambdas="(SELECT lam FROM best)", damped=True)}
    SELECT (SELECT lam FROM best) AS lam, (SELECT rmse FROM best) AS inner_rmse,
        (SELECT {STRICT_RMSE} FROM predicted) AS rmse,
        (SELECT count(*) FROM inner_train) AS n_inner_train,
        (SELECT count(*) FROM inner_validation) AS n_inner_validation,
        (SELECT count(*) FROM validation) AS n_validation"""

CROSS_VALIDATION = f"""
    WITH {VALID_RATINGS}, {LAMBDAS},
    parts AS MATERIALIZED (
        SELECT *, ('0x' || left(md5(concat_ws(':', 1, user_id, item_id)), 8))::BIGINT % 5 AS part
        FROM usable),
    {_fold_predictions_sql("!=")},
    folds AS (SELECT lam, sum(square) AS total, count(*) AS n FROM tested GROUP BY lam, test_part)
    SELECT *, {is_best("lam")}
    FROM (
        SELECT lam, sqrt(sum(total) / sum(n)) AS rmse, min(sqrt(total / n)) AS min_fold_rmse,
            max(sqrt(total / n)) AS max_fold_rmse
        FROM lambdas LEFT JOIN folds USING (lam) GROUP BY lam)"""

YEARLY_BACKTEST = f"""
    WITH {VALID_RATINGS}, lambdas AS (SELECT 5 AS lam),
    parts AS MATERIALIZED (
        SELECT *, year(epoch_ms(ts * 1000))::INT AS part FROM usable
        WHERE ts > 0 AND ts < epoch(TIMESTAMP '2100-01-01')),
    {_fold_predictions_sql("<")}
    SELECT test_part AS test_year, n_train, count(*) AS n_test,
        count(*) FILTER (b_i IS NULL OR b_u IS NULL) AS n_cold,
        sqrt(avg((rating - mu) ** 2)) AS rmse_mean, sqrt(avg(square)) AS rmse
    FROM tested GROUP BY test_part, n_train"""

NESTED_MODEL_GAINS = f"""
    WITH {UNREGULARIZED_MODEL},
    gains AS (
        SELECT user_id, step, misses[step - 1] ** 2 - misses[step] ** 2 AS gain
        FROM (
            SELECT user_id, rating - mu AS e,
                [e, e - b_i, e - b_i - b_u, e - b_i - b_u - b_g, rating - pred] AS misses
            FROM predicted
        ), unnest([2, 3, 4, 5]) steps(step)
        WHERE gain IS NOT NULL),
    means AS (SELECT step, count(*) AS n, avg(gain) AS mse_gain FROM gains GROUP BY step),
    by_user AS (
        SELECT step, n, mse_gain, sum(gain - mse_gain) AS deviation
        FROM gains JOIN means USING (step) GROUP BY step, n, mse_gain, user_id)
    SELECT step, ['item', 'user', 'genre', 'year'][step - 1] AS effect, n, n_users, mse_gain,
        spread * sqrt(n_users) / n AS std_error,
        mse_gain > (1.96 + 2.4 / df + 3 / df ** 2 + 5.4 / df ** 4) * std_error AS is_significant
    FROM (
        SELECT step, n, mse_gain, count(*) AS n_users, count(*) - 1 AS df,
            stddev_samp(deviation) AS spread
        FROM by_user GROUP BY step, n, mse_gain)"""

SCORES_ACROSS_SEEDS = f"WITH {FACTS}" + " UNION ALL ".join(
    f" SELECT {seed} AS seed, * FROM (WITH {split(seed=seed)}, {effects()} {NESTED_SCORES})"
    for seed in range(1, 6)
)
