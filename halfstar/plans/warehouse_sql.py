"""DuckDB SQL for the jobs that build, validate and update stored tables."""

from halfstar.plans.ingestion_sql import PARSED_MOVIE_LINES
from halfstar.plans.inputs_sql import (
    EVENTS,
    FACTS,
    GENRE_LABELS,
    RELEASE_YEAR,
    RATING_SCALE,
    VALID_RATINGS,
    facts,
)

FACT_TABLE = f"WITH {FACTS} SELECT * FROM facts"

MOVIE_GENRE_YEARS = f"""
    SELECT item_id, generate_subscripts(pieces, 1)::INT AS genre_no, unnest(pieces) AS genre,
        release_year, release_year // 10 * 10 AS decade
    FROM (SELECT item_id, {GENRE_LABELS} AS pieces, {RELEASE_YEAR} AS release_year FROM movies)"""

RATING_QUALITY_REPORT = f"""
    WITH {VALID_RATINGS}
    SELECT * FROM (
        SELECT count(*) AS n_rows, count(*) - count(user_id) AS n_null_user,
            count(*) - count(item_id) AS n_null_item, count(*) - count(rating) AS n_null_rating,
            count(*) - count(ts) AS n_null_ts,
            count(*) FILTER (rating NOT IN {RATING_SCALE}) AS n_off_scale
        FROM ratings
    ), (
        SELECT count(*) AS n_usable,
            count(*) FILTER (item_id NOT IN (SELECT item_id FROM movies)) AS n_unknown_movie,
            count(*) - count(DISTINCT (user_id, item_id, rating, ts)) AS n_repeated_rows,
            count(*) - count(DISTINCT (user_id, item_id)) AS n_repeated_pairs
        FROM usable
    ), (
        SELECT count(*) AS n_conflicting_pairs
        FROM (SELECT 1 FROM usable GROUP BY user_id, item_id HAVING count(DISTINCT rating) > 1))"""

CATALOG_QUALITY_ISSUES = f"""
    WITH {VALID_RATINGS},
    labels AS (SELECT item_id, genres, unnest(string_split(genres, '|')) AS genre FROM movies),
    issues(item_id, issue) AS (
        SELECT item_id, 'no_year' FROM movies WHERE {RELEASE_YEAR} IS NULL
        UNION SELECT item_id, 'doubtful_year' FROM movies
            WHERE {RELEASE_YEAR} IS NOT NULL
                AND NOT regexp_full_match(right(title, 6), '[(][0-9]{{4}}[)]')
        UNION SELECT item_id, 'no_genres' FROM movies WHERE genres IS NULL OR genres = ''
        UNION SELECT item_id, 'empty_genre' FROM labels WHERE genres != '' AND genre = ''
        UNION SELECT item_id, 'repeated_genre' FROM labels WHERE genre != ''
            GROUP BY item_id, genre HAVING count(*) > 1
        UNION SELECT item_id, 'shared_title' FROM movies WHERE title IS NOT NULL
            QUALIFY count(*) OVER (PARTITION BY title) > 1)
    SELECT item_id, issue, count(rating) AS n_ratings
    FROM issues LEFT JOIN usable USING (item_id) GROUP BY item_id, issue"""

GENRE_LABEL_VARIANTS = f"""
    WITH {VALID_RATINGS},
    labels AS (SELECT DISTINCT item_id, unnest(string_split(genres, '|')) AS genre FROM movies),
    counted AS (
        SELECT genre, count(DISTINCT item_id) AS n_movies, count(rating) AS n_ratings
        FROM labels LEFT JOIN usable USING (item_id) GROUP BY genre)
    SELECT genre, first(genre) OVER spellings AS usual_genre, n_movies, n_ratings
    FROM counted
    WINDOW spellings AS (
        PARTITION BY lower(trim(nfc_normalize(genre), ' ')) ORDER BY n_movies DESC, genre)
    QUALIFY genre != usual_genre"""

MERGED_RATINGS = f"""
    WITH {VALID_RATINGS}, {EVENTS}
    SELECT user_id, item_id, rating, ts,
        CASE WHEN bool_and(from_feed) OVER pair THEN 'inserted'
            WHEN from_feed THEN 'updated' ELSE 'kept' END AS outcome
    FROM (
        SELECT *, false AS from_feed FROM usable
        UNION ALL BY NAME SELECT *, true AS from_feed FROM events_once)
    WINDOW pair AS (PARTITION BY user_id, item_id)
    QUALIFY row_number() OVER (
        pair ORDER BY ts DESC NULLS LAST, from_feed DESC, event_id DESC, rating DESC) = 1"""

RATING_REVISIONS = f"""
    WITH {VALID_RATINGS},
    stored AS (
        SELECT * FROM usable
        QUALIFY row_number() OVER (
            PARTITION BY user_id, item_id ORDER BY ts DESC NULLS LAST, rating DESC) = 1)
    SELECT user_id, item_id, outcome AS change, stored.rating AS old_rating, stored.ts AS old_ts,
        merged.rating, merged.ts
    FROM ({MERGED_RATINGS}) merged LEFT JOIN stored USING (user_id, item_id)
    WHERE outcome != 'kept'"""

CURRENT_MOVIE_SCORES = f"""
    SELECT item_id, count(*) AS n, avg(rating) AS mean_rating, stddev_samp(rating) AS std_rating
    FROM ({MERGED_RATINGS}) GROUP BY item_id"""

MERGED_CATALOG = f"""
    SELECT item_id, coalesce(delivered.title, movies.title) AS title,
        coalesce(delivered.genres, movies.genres) AS genres,
        CASE WHEN movies.item_id IS NULL THEN 'inserted'
            WHEN delivered.item_id IS NULL THEN 'kept'
            WHEN delivered.title = movies.title AND delivered.genres = movies.genres THEN 'kept'
            ELSE 'updated' END AS outcome
    FROM movies FULL JOIN (
        SELECT * FROM ({PARSED_MOVIE_LINES}) WHERE item_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY file_name DESC, line_no DESC) = 1
    ) delivered USING (item_id)"""

REFRESHED_FACT_TABLE = f"""
    WITH {VALID_RATINGS}, merged AS ({MERGED_CATALOG})
    SELECT *, item_id IN (SELECT item_id FROM merged WHERE outcome != 'kept') AS refreshed
    FROM ({facts(movies="merged")})"""
