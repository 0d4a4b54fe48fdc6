"""DuckDB reference queries for the model diagnostics jobs."""

from halfstar.plans.inputs_sql import UNREGULARIZED_MODEL, SCORE, SPLIT, effects


def _add_optional_effect(name: str, key: str, source_cte: str) -> str:
    """Build a CTE that adds an effect to `pred` for the effect combinations that include it."""
    window = f"OVER (PARTITION BY use_item, use_user, use_genre, use_year, {key})"
    effect = f"CASE WHEN use_{name} THEN avg(rating - pred) FILTER (is_train) {window} ELSE 0 END"
    return (
        f"with_{name} AS (SELECT * REPLACE (pred + {effect} AS pred) FROM {source_cte})"
    )


def _fifth_effect(candidate: str, key: str) -> str:
    residual = " - ".join(
        ["rating - mu", *(f"coalesce(b_{effect}, 0)" for effect in "iugy")]
    )
    return f"""(
    WITH extra AS (
        SELECT {key} AS extra_key, sum({residual}) / (count(*) + 5) AS b_x
        FROM fitted GROUP BY extra_key)
    SELECT '{candidate}' AS candidate, (SELECT count(*) FROM extra) AS n_keys,
        sqrt(avg(({residual}) ** 2)) AS base_rmse, sqrt(avg(({residual} - coalesce(b_x, 0)) ** 2)) AS rmse
    FROM predicted LEFT JOIN extra ON extra_key IS NOT DISTINCT FROM {key})"""


def _effect_sizes(method: str, lam: float, damped: bool) -> str:
    return f"""(
    WITH {effects(lambdas=f"(SELECT {lam} AS lam)", damped=damped)}
    SELECT '{method}' AS method, effect, count(DISTINCT [level]) AS n_keys,
        sqrt(avg(b * b)) AS rms_effect, max(abs(b)) AS max_effect
    FROM (
        SELECT unnest(['item', 'user', 'genre', 'year']) AS effect,
            unnest([item_id::VARCHAR, user_id::VARCHAR, genre, release_year::VARCHAR]) AS level,
            unnest([b_i, b_u, b_g, b_y]) AS b
        FROM fitted)
    GROUP BY effect)"""


EFFECT_SIZES = f"""
    WITH {SPLIT} {_effect_sizes("plain", 0, damped=False)}
    UNION ALL {_effect_sizes("regularized", 5, damped=True)}
    UNION ALL {_effect_sizes("ridge", 5, damped=False)}"""

EFFECT_HISTOGRAMS = f"""
    WITH {UNREGULARIZED_MODEL},
    estimates(effect, x) AS (
        SELECT 'item', any_value(b_i) FROM fitted GROUP BY item_id
        UNION ALL SELECT 'user', any_value(b_u) FROM fitted GROUP BY user_id
        UNION ALL SELECT 'genre', any_value(b_g) FROM fitted GROUP BY genre
        UNION ALL SELECT 'year', any_value(b_y) FROM fitted GROUP BY release_year),
    widths AS (
        SELECT effect, if(max(x) - min(x) < 1e-9, 0.1, (max(x) - min(x)) / 14) AS w
        FROM estimates GROUP BY effect),
    binned AS (
        SELECT effect, w, ceil(x / w - 0.5 - 1e-8)::BIGINT AS bin
        FROM estimates JOIN widths USING (effect))
    SELECT effect, bin, (bin - 0.5) * w AS low_edge, (bin + 0.5) * w AS high_edge,
        count(*) AS n_keys
    FROM binned GROUP BY effect, bin, w"""

EFFECT_SUBSET_SCORES = f"""
    WITH {SPLIT},
    choices AS (
        FROM unnest([false, true]) i(use_item), unnest([false, true]) u(use_user),
            unnest([false, true]) g(use_genre), unnest([false, true]) y(use_year)),
    with_mean AS (
        SELECT * EXCLUDE (title), (SELECT avg(rating) FROM train) AS pred
        FROM (SELECT *, true AS is_train FROM train UNION ALL SELECT *, false FROM validation),
            choices),
    {_add_optional_effect("item", "item_id", "with_mean")},
    {_add_optional_effect("user", "user_id", "with_item")},
    {_add_optional_effect("genre", "genre", "with_user")},
    {_add_optional_effect("year", "release_year", "with_genre")}
    SELECT use_item, use_user, use_genre, use_year, {SCORE}
    FROM choices
    LEFT JOIN (FROM with_year WHERE NOT is_train) USING (use_item, use_user, use_genre, use_year)
    GROUP BY use_item, use_user, use_genre, use_year"""

FIFTH_EFFECT_GAINS = f"""
    WITH {UNREGULARIZED_MODEL}
    {_fifth_effect("user_genre", "{'who': user_id, 'what': genre}")}
    UNION ALL {_fifth_effect("week", "floor(ts / 604800)")}
    UNION ALL {_fifth_effect("user_day", "{'who': user_id, 'day': floor(ts / 86400)}")}"""

SEGMENT_ERRORS = f"""
    WITH {UNREGULARIZED_MODEL},
    segments AS (
        SELECT pred - rating AS miss,
            unnest(['genre', 'decade', 'item_support', 'user_support']) AS dimension,
            unnest([
                genre,
                (release_year // 10 * 10)::VARCHAR,
                (2 ** floor(log2(n_item + 0.5)))::BIGINT::VARCHAR,
                (2 ** floor(log2(n_user + 0.5)))::BIGINT::VARCHAR
            ]) AS segment
        FROM predicted WHERE pred IS NOT NULL)
    SELECT dimension, segment, count(*) AS n, avg(miss) AS mean_error, sqrt(avg(miss ** 2)) AS rmse
    FROM segments GROUP BY dimension, segment"""

CALIBRATION = f"""
    WITH {UNREGULARIZED_MODEL}
    SELECT floor(2 * pred + 0.5 + 1e-9) / 2 AS pred_band, count(*) AS n, avg(pred) AS mean_pred,
        avg(rating) AS mean_rating, sqrt(avg((pred - rating) ** 2)) AS rmse,
        sqrt(avg((least(5, greatest(0.5, pred)) - rating) ** 2)) AS rmse_clipped
    FROM predicted WHERE pred IS NOT NULL GROUP BY pred_band"""
