"""DuckDB SQL for the jobs that split ratings into training and validation sets."""

from halfstar.plans.inputs_sql import (
    FACTS,
    GENRE_LABELS,
    SPLIT,
    VALID_RATINGS,
    cut_points,
    holdout,
)

TRAIN_AND_VALIDATION = f"""
    WITH {SPLIT}
    SELECT 'train' AS subset, * FROM train UNION ALL SELECT 'validation', * FROM validation"""

RATING_STRATA = f"""
    WITH {FACTS}
    SELECT stratum, any_value(list_min([cut FOR cut IN cuts IF cut >= rating])) AS upper_cut,
        min(rating) AS min_rating, max(rating) AS max_rating, count(*) AS n,
        count(*) FILTER (held_out) AS n_holdout
    FROM ({holdout("facts")}), ({cut_points("facts")})
    GROUP BY stratum"""

STRATIFIED_HOLDOUT = f"""WITH {VALID_RATINGS} {holdout("usable", genre="NULL")}"""

COLD_START_ROWS = f"""
    WITH {SPLIT} SELECT * EXCLUDE (stratum, held_out) FROM flagged WHERE cold_user OR cold_item"""

SPLIT_LEAKAGE = f"""
    WITH {SPLIT},
    matched AS (
        SELECT len({GENRE_LABELS})::INT AS n_genres,
            EXISTS (
                FROM train t WHERE t.user_id = v.user_id AND t.item_id = v.item_id
                    AND t.rating = v.rating AND t.ts IS NOT DISTINCT FROM v.ts) AS leaked,
            EXISTS (FROM train t WHERE t.user_id = v.user_id AND t.item_id = v.item_id) AS same_pair
        FROM validation v LEFT JOIN movies USING (item_id))
    SELECT n_genres, count(*) AS n_validation, count(*) FILTER (leaked) AS n_leaked,
        count(*) FILTER (same_pair) AS n_same_pair, n_leaked / n_validation AS leaked_share
    FROM matched GROUP BY n_genres"""
