"""DuckDB SQL for the streaming jobs' results after all input has been processed."""

from halfstar.plans.ingestion_sql import ACCEPTED_RATINGS, VALIDATED_LINES
from halfstar.plans.inputs_sql import EVENTS, ITEM_USER_MODEL, facts

LOADED_FACTS = f"""WITH accepted AS ({ACCEPTED_RATINGS}) {facts("accepted")}"""

DELIVERED_FILES = f"""
    WITH {VALIDATED_LINES}
    SELECT file_name, count(*) AS n_lines, count(*) - count(reason) AS n_loaded,
        count(reason) AS n_rejected
    FROM checked_lines GROUP BY file_name"""

LATEST_RATINGS = f"""
    WITH {EVENTS}
    SELECT user_id, item_id, event_id, rating, ts, count(*) OVER pair AS n_events
    FROM events_once WINDOW pair AS (PARTITION BY user_id, item_id)
    QUALIFY row_number() OVER (pair ORDER BY ts DESC NULLS LAST, event_id DESC) = 1"""

DAILY_GENRE_STATS = f"""
    WITH {EVENTS}
    SELECT ts // 86400 - (ts % 86400 < 0)::INT AS epoch_day, genre, count(*) AS n,
        avg(rating) AS mean_rating, stddev_samp(rating) AS std_rating
    FROM ({facts("events_once")}) GROUP BY epoch_day, genre"""

ITEM_EFFECTS = f"""
    WITH {EVENTS}
    SELECT item_id, count(*) AS n, mu, avg(rating - mu) AS b_i,
        sum(rating - mu) / (count(*) + 5) AS b_i_shrunk
    FROM events_once, (SELECT avg(rating) AS mu FROM events_once) GROUP BY item_id, mu"""

USER_EFFECTS = f"""
    WITH {ITEM_USER_MODEL}, {EVENTS}
    SELECT user_id, count(*) - count(event_id) AS n_history, count(event_id) AS n_events,
        sum(rating - mu - coalesce(b_i, 0)) / (count(*) + 5) AS b_u
    FROM (SELECT * FROM usable UNION ALL BY NAME SELECT * FROM events_once)
    LEFT JOIN items USING (item_id), overall
    GROUP BY user_id HAVING n_events > 0"""

DAILY_ERRORS = f"""
    WITH {ITEM_USER_MODEL}, {EVENTS},
    scored AS (
        SELECT make_timestamp(epoch_us(received_at))::DATE AS received_date,
            b_i IS NULL OR b_u IS NULL AS is_cold,
            mu + coalesce(b_i, 0) + coalesce(b_u, 0) - rating AS miss
        FROM events_once LEFT JOIN items USING (item_id) LEFT JOIN users USING (user_id), overall)
    SELECT received_date, count(*) AS n, count(*) FILTER (is_cold) AS n_cold,
        avg(miss) AS mean_error, sqrt(avg(miss ** 2)) AS rmse
    FROM scored GROUP BY received_date"""
