"""DuckDB SQL for the exploratory analysis jobs."""

from halfstar.plans.inputs_sql import FACTS, GENRE_LABELS, SPLIT, VALID_RATINGS

_STATISTICS = (
    "count(*) AS n, avg(rating) AS mean_rating, stddev_samp(rating) AS std_rating"
)


def _error_bands(key: str, relation: str, having: str = "true") -> str:
    return f"""
    SELECT {key}, n, n / 1000 AS n_thousands, mean_rating, std_rating,
        mean_rating - std_rating AS band_low, mean_rating + std_rating AS band_high,
        row_number() OVER (ORDER BY n, {key} NULLS LAST)::INT AS place
    FROM (SELECT {key}, {_STATISTICS} FROM {relation} GROUP BY {key} HAVING {having})"""


def _activity_histogram(key: str, count_alias: str) -> str:
    return f"""
    WITH {FACTS},
    logs AS (SELECT log10(count(*)) AS x FROM facts GROUP BY {key}),
    width AS (SELECT coalesce(nullif(max(x) - min(x), 0) / 29, 0.1) AS w FROM logs)
    SELECT bin, 10 ** ((bin - 0.5) * w) AS low_edge, 10 ** ((bin + 0.5) * w) AS high_edge,
        count(*) AS {count_alias}
    FROM (SELECT w, ceil(x / w - 0.5 - 1e-8)::BIGINT AS bin FROM logs, width) GROUP BY bin, w"""


TRAINING_SET_SUMMARY = f"""
    WITH {SPLIT}, titles AS (SELECT title, {_STATISTICS} FROM train GROUP BY title)
    SELECT 'overall' AS section, NULL::VARCHAR AS label, {_STATISTICS} FROM train
    UNION ALL SELECT 'genre', genre, {_STATISTICS} FROM train GROUP BY genre HAVING n >= 100000
    UNION ALL SELECT 'decade', (release_year // 10 * 10)::VARCHAR, {_STATISTICS}
        FROM train GROUP BY 2
    UNION ALL (SELECT 'top_title', * FROM titles ORDER BY n DESC, title NULLS LAST LIMIT 6)
    UNION ALL SELECT 'count', *, NULL, NULL FROM (
        SELECT 'users', count(DISTINCT user_id) FROM train
        UNION ALL SELECT 'items', count(DISTINCT item_id) FROM train
        UNION ALL SELECT 'titles_rated_once', count(*) FROM titles WHERE n = 1
        UNION ALL SELECT 'movies_never_rated', count(*)
            FROM movies ANTI JOIN train USING (item_id))"""

PREVIEW_ROWS = f"""
    WITH {SPLIT}
    SELECT row_number() OVER (
        ORDER BY user_id, item_id, rating, ts NULLS LAST, genre NULLS LAST)::INT AS row_no, *
    FROM train QUALIFY row_no <= 6"""

ACTIVITY_COUNTS = f"""
    WITH {VALID_RATINGS},
    counted AS (SELECT *, len({GENRE_LABELS}) AS k FROM usable LEFT JOIN movies USING (item_id))
    SELECT 'item' AS dimension, item_id AS entity_id, count(*) AS n_ratings,
        sum(k)::BIGINT AS n_rows, count(DISTINCT user_id) AS n_distinct
    FROM counted GROUP BY item_id
    UNION ALL
    SELECT 'user', user_id, count(*), sum(k)::BIGINT, count(DISTINCT item_id)
    FROM counted GROUP BY user_id"""

TITLE_RANKING = f"""
    WITH {FACTS}
    SELECT row_number() OVER (ORDER BY count(*) DESC, title NULLS LAST) AS place, title,
        count(*) AS num_ratings
    FROM facts GROUP BY title"""

MATRIX_SUMMARY = f"""
    WITH {VALID_RATINGS}
    SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
        count(DISTINCT item_id) AS n_items, count(DISTINCT (user_id, item_id)) AS n_pairs,
        1e6 * n_pairs / nullif(n_users * n_items, 0) AS pairs_per_million,
        avg(rating) AS mean_rating, stddev_samp(rating) AS std_rating
    FROM usable"""

RARELY_RATED_MOVIES = f"""
    WITH {VALID_RATINGS}
    SELECT item_id, title, count(rating) AS n_ratings, max(rating) AS rating
    FROM movies LEFT JOIN usable USING (item_id) GROUP BY item_id, title HAVING n_ratings < 2"""

ITEM_ACTIVITY_HISTOGRAM = _activity_histogram("item_id", "n_items")

USER_ACTIVITY_HISTOGRAM = _activity_histogram("user_id", "n_users")

GENRE_STATS = f"""
    WITH {FACTS} SELECT *, n >= 100000 AS well_supported FROM ({_error_bands("genre", "facts")})"""

GENRE_COMBINATION_STATS = f"WITH {VALID_RATINGS}" + _error_bands(
    "genres",
    "usable LEFT JOIN movies USING (item_id)",
    having="n >= least(100000, (SELECT count(*) / 100 FROM usable))",
)

DECADE_STATS = f"WITH {FACTS}" + _error_bands(
    "decade", "(SELECT rating, release_year // 10 * 10 AS decade FROM facts)"
)

SPREAD_BY_POPULARITY = f"""
    WITH {VALID_RATINGS}
    SELECT (2 ** floor(log2(n + 0.5)))::BIGINT AS support_band, count(*) AS n_items,
        sum(n)::BIGINT AS n_ratings, avg(mean_rating) AS mean_of_means,
        stddev_samp(mean_rating) AS std_of_means, min(mean_rating) AS min_mean,
        max(mean_rating) AS max_mean
    FROM (SELECT {_STATISTICS} FROM usable GROUP BY item_id) GROUP BY support_band"""

GENRE_PREFERENCES = f"""
    WITH {FACTS}
    SELECT user_id, genre, n, mean_rating, mean_rating - own_mean AS lift,
        row_number() OVER (
            PARTITION BY user_id ORDER BY mean_rating DESC, n DESC, genre NULLS LAST
        ) = 1 AS is_favorite
    FROM (SELECT user_id, genre, {_STATISTICS} FROM facts GROUP BY user_id, genre)
    JOIN (SELECT user_id, avg(rating) AS own_mean FROM facts GROUP BY user_id) USING (user_id)"""
