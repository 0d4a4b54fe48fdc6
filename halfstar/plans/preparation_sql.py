"""DuckDB SQL for the jobs that prepare the rating history for modelling."""

from halfstar.plans.inputs_sql import VALID_RATINGS

# Cast timestamps to HUGEINT so that window frame bounds can't overflow.
_TIMESTAMPED_RATINGS = (
    "timed AS (SELECT *, ts::HUGEINT AS time FROM usable WHERE ts IS NOT NULL)"
)
_LOOKBACK_WINDOW = "ORDER BY time RANGE BETWEEN {} PRECEDING AND 1 PRECEDING"
_DEGREE_COUNTS = """count(*) OVER (PARTITION BY user_id) AS n_user_items,
    count(*) OVER (PARTITION BY item_id) AS n_item_users"""

ACCOUNT_AUDIT = f"""
    WITH {VALID_RATINGS}, {_TIMESTAMPED_RATINGS},
    habits AS (
        SELECT user_id, sum(n)::BIGINT AS n_ratings, max(n) / sum(n) AS mode_share
        FROM (SELECT user_id, count(*) AS n FROM usable GROUP BY user_id, rating) GROUP BY user_id),
    hours AS (
        SELECT user_id, count(*) OVER (PARTITION BY user_id ORDER BY time RANGE 3599 PRECEDING) AS n
        FROM timed),
    means AS (
        SELECT user_id, avg(rating) AS x,
            sum(sum(rating)) OVER other_users / sum(count(*)) OVER other_users AS y
        FROM usable GROUP BY user_id, item_id
        WINDOW other_users AS (
            PARTITION BY item_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)),
    compared AS (
        SELECT user_id, count(*) AS n_compared, avg(x - y) AS mean_offset,
            CASE WHEN count(*) >= 3 AND least(var_pop(x), var_pop(y)) > 1e-12
                THEN corr(x, y) END AS agreement
        FROM means WHERE y IS NOT NULL GROUP BY user_id)
    SELECT user_id, n_ratings, mode_share,
        (SELECT coalesce(max(n), 0) FROM hours WHERE user_id = habits.user_id) AS peak_per_hour,
        coalesce(n_compared, 0) AS n_compared, mean_offset, agreement
    FROM habits LEFT JOIN compared USING (user_id)"""

DENSE_CORE = f"""
    WITH RECURSIVE {VALID_RATINGS},
    peeled AS (
        SELECT 0 AS step, *, {_DEGREE_COUNTS} FROM (SELECT DISTINCT user_id, item_id FROM usable)
        UNION ALL
        SELECT step + 1, user_id, item_id, {_DEGREE_COUNTS}
        FROM (
            SELECT step, user_id, item_id, least(n_user_items, n_item_users) AS fewest
            FROM peeled QUALIFY min(fewest) OVER () < 20)
        WHERE fewest >= 20),
    core AS (
        FROM peeled QUALIFY min(least(n_user_items, n_item_users)) OVER (PARTITION BY step) >= 20)
    SELECT usable.*, n_user_items, n_item_users FROM usable JOIN core USING (user_id, item_id)"""

RATING_FEATURES = f"""
    WITH {VALID_RATINGS}, {_TIMESTAMPED_RATINGS}
    SELECT user_id, item_id, rating, ts,
        count(*) OVER overall AS n_past, avg(rating) OVER overall AS past_mean,
        count(*) OVER of_item AS n_item_past, avg(rating) OVER of_item AS item_mean,
        count(*) OVER (PARTITION BY item_id {_LOOKBACK_WINDOW.format(30 * 86_400)}) AS n_item_recent,
        count(*) OVER of_user AS n_user_past, avg(rating) OVER of_user AS user_mean,
        max(ts) OVER of_user AS user_last_ts
    FROM timed
    WINDOW overall AS ({_LOOKBACK_WINDOW.format("UNBOUNDED")}),
        of_item AS (PARTITION BY item_id {_LOOKBACK_WINDOW.format("UNBOUNDED")}),
        of_user AS (PARTITION BY user_id {_LOOKBACK_WINDOW.format("UNBOUNDED")})
    UNION ALL
    SELECT *, 0, NULL, 0, NULL, 0, 0, NULL, NULL FROM usable WHERE ts IS NULL"""
