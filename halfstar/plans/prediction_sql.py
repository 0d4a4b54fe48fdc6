"""DuckDB SQL for the prediction and recommendation jobs built on additive models."""

from halfstar.plans.inputs_sql import (
    EVENTS,
    FACTS,
    ITEM_USER_MODEL,
    VALID_RATINGS,
    effects,
    facts,
    holdout,
    item_user_model,
)


def _top_ten_sql(score_expr: str) -> str:
    """Build a query for each user's top ten unrated movies, ranked by `score_expr`.

    For a user with n ratings, only the top n + 10 movies need to be considered.
    """
    return f"""
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY standing)::INT AS place,
        item_id, mu + b_i + b_u AS pred
    FROM users CROSS JOIN overall
    JOIN (
        SELECT *, row_number() OVER (ORDER BY {score_expr} DESC, item_id) AS standing
        FROM items SEMI JOIN movies USING (item_id)
    ) ON standing <= n_user + 10
    ANTI JOIN usable USING (user_id, item_id)
    QUALIFY place <= 10"""


def _hit_rate_sql(strategy: str, score_expr: str) -> str:
    return f"""
    SELECT '{strategy}' AS strategy, count(DISTINCT user_id) AS n_users, count(*) AS n_liked,
        count(place) AS n_hits, n_hits / nullif(10 * n_users, 0) AS precision_at_10,
        n_hits / nullif(n_liked, 0) AS recall_at_10
    FROM liked LEFT JOIN ({_top_ten_sql(score_expr)}) USING (user_id, item_id)"""


def _coefficients_sql(prefix: str) -> str:
    return f"""(
    SELECT 'mu' AS effect, 0 AS entity_id, n_all AS n, mu AS estimate
    FROM {prefix}overall WHERE n_all > 0
    UNION ALL SELECT 'item', * FROM {prefix}items
    UNION ALL SELECT 'user', * FROM {prefix}users)"""


def _neighbors_sql(ratings: str) -> str:
    """Build the `cells` and `neighbors` CTEs. Requires the item and user effects of `ratings`."""
    return f"""
    cells AS MATERIALIZED (
        SELECT user_id, item_id, avg(rating - mu - b_i - b_u) AS x
        FROM {ratings} JOIN items USING (item_id) JOIN users USING (user_id), overall GROUP BY ALL),
    neighbors AS (
        SELECT a.item_id, b.item_id AS neighbor_id, count(*) AS n_common,
            sum(a.x * b.x) / sqrt(sum(a.x * a.x) * sum(b.x * b.x)) * n_common / (n_common + 100)
                AS similarity
        FROM cells a JOIN cells b ON a.user_id = b.user_id AND a.item_id != b.item_id
        GROUP BY 1, 2
        HAVING n_common >= 3 AND least(sum(a.x * a.x), sum(b.x * b.x)) > 1e-12
            AND round(similarity, 9) > 0)"""


_ORDER_BY_SIMILARITY = "ORDER BY round(similarity, 9) DESC, neighbor_id"

SIMILAR_MOVIES = f"""
    WITH {ITEM_USER_MODEL}, {_neighbors_sql("usable")}
    SELECT item_id, row_number() OVER (PARTITION BY item_id {_ORDER_BY_SIMILARITY})::INT AS place,
        neighbor_id, n_common, similarity
    FROM neighbors QUALIFY place <= 10"""

NEIGHBOR_PREDICTIONS = f"""
    WITH {VALID_RATINGS}, drawn AS MATERIALIZED ({holdout("usable", genre="NULL")}),
    learn AS (FROM drawn WHERE NOT held_out), {item_user_model("learn")}, {_neighbors_sql("learn")},
    chosen AS (
        FROM (SELECT DISTINCT user_id, item_id FROM drawn WHERE held_out)
        JOIN (SELECT user_id, item_id AS neighbor_id, x FROM cells) USING (user_id)
        JOIN neighbors USING (item_id, neighbor_id)
        QUALIFY row_number() OVER (PARTITION BY user_id, item_id {_ORDER_BY_SIMILARITY}) <= 20)
    SELECT user_id, item_id, rating, ts, coalesce(n, 0)::INT AS n_neighbors,
        mu + coalesce(b_i, 0) + coalesce(b_u, 0) AS pred_effects,
        pred_effects + coalesce(shift, 0) AS pred
    FROM drawn LEFT JOIN items USING (item_id) LEFT JOIN users USING (user_id)
    LEFT JOIN (
        SELECT user_id, item_id, count(*) AS n,
            sum(similarity * x) / (sum(similarity) + 0.1) AS shift
        FROM chosen GROUP BY ALL
    ) USING (user_id, item_id), overall
    WHERE held_out"""

REQUEST_PREDICTIONS = f"""
    WITH {FACTS}, asked AS ({facts("prediction_requests")}), {effects("facts", "asked")}
    SELECT request_id, user_id, item_id,
        avg(mu + coalesce(b_i, 0) + coalesce(b_u, 0) + coalesce(b_g, 0) + coalesce(b_y, 0)) AS pred,
        count(b_u) > 0 AS known_user, count(b_i) > 0 AS known_item
    FROM predicted GROUP BY request_id, user_id, item_id"""

EFFECT_CHANGES = f"""
    WITH {ITEM_USER_MODEL}, {EVENTS},
    everything AS (SELECT * FROM usable UNION ALL BY NAME SELECT * FROM events_once),
    {item_user_model("everything", prefix="new_")}
    SELECT effect, entity_id, coalesce(earlier.n, 0) AS n_before, later.n AS n_after,
        earlier.estimate AS estimate_before, later.estimate AS estimate_after
    FROM {_coefficients_sql("new_")} later LEFT JOIN {_coefficients_sql("")} earlier USING (effect, entity_id)"""

TOP_MOVIES_PER_USER = f"""WITH {ITEM_USER_MODEL} {_top_ten_sql("round(b_i, 9)")}"""

TOP_MOVIES_PER_GENRE = f"""
    WITH {VALID_RATINGS},
    scores AS (
        SELECT item_id, count(*) AS n,
            (sum(rating) + 5 * (SELECT avg(rating) FROM usable)) / (count(*) + 5) AS score
        FROM usable GROUP BY item_id),
    labels AS (
        SELECT DISTINCT item_id, title, unnest(string_split(genres, '|')) AS genre FROM movies)
    SELECT genre,
        row_number() OVER (PARTITION BY genre ORDER BY round(score, 9) DESC, item_id)::INT AS place,
        item_id, title, n, score
    FROM scores JOIN labels USING (item_id) WHERE genre != '' QUALIFY place <= 10"""

HIT_RATES = f"""
    WITH {ITEM_USER_MODEL}, {EVENTS},
    liked AS (
        SELECT user_id, item_id FROM events_once SEMI JOIN users USING (user_id) WHERE rating >= 4
        EXCEPT SELECT user_id, item_id FROM usable)
    {_hit_rate_sql("effect", "round(b_i, 9)")} UNION ALL {_hit_rate_sql("popularity", "n_item")}"""
