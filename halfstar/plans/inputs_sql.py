"""DuckDB SQL for the steps that many jobs share, as common table expressions.

The queries deliberately use simple whole-table windows and cross joins, so they validate the Spark
jobs independently of those jobs' scaling optimizations.
"""

RATING_SCALE = "(0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)"
IS_VALID_RATING = (
    f"user_id IS NOT NULL AND item_id IS NOT NULL AND rating IN {RATING_SCALE}"
)
RELEASE_YEAR = """
    CASE WHEN regexp_full_match(trim(right(left(title, -1), 4), ' '), '[0-9]+')
        THEN TRY_CAST(right(left(title, -1), 4) AS INT) END"""
GENRE_LABELS = "coalesce(string_split(genres, '|'), [NULL])"
STRICT_RMSE = (
    "CASE WHEN count(pred) = count(rating) THEN sqrt(avg((rating - pred) ** 2)) END"
)
SCORE = f"count(rating) AS n, count(rating) - count(pred) AS n_missing, {STRICT_RMSE} AS rmse"

VALID_RATINGS = f"usable AS (SELECT * FROM ratings WHERE {IS_VALID_RATING})"
EVENTS = f"events_once AS (SELECT DISTINCT * FROM rating_feed WHERE {IS_VALID_RATING})"
LAMBDAS = "lambdas AS (SELECT step / 4 AS lam FROM range(41) AS steps(step))"


def facts(
    ratings: str = "usable", movies: str = "movies", genre: str | None = None
) -> str:
    """Build a query for the fact rows of a table of valid ratings."""
    return f"""
    SELECT r.*, title, {genre or f"unnest({GENRE_LABELS})"} AS genre, {RELEASE_YEAR} AS release_year
    FROM {ratings} r LEFT JOIN {movies} USING (item_id)"""


def cut_points(relation: str) -> str:
    """Build a single-row query for `cuts`, the distinct quartiles above the minimum rating."""
    return f"""
    SELECT [q FOR q IN list_distinct(quartiles) IF q > lowest] AS cuts
    FROM (
        SELECT quantile_cont(rating, [0.25, 0.5, 0.75]) AS quartiles, min(rating) AS lowest
        FROM {relation})"""


def holdout(relation: str, seed: int = 1, genre: str = "genre") -> str:
    """Build a query that adds `stratum` and `held_out` columns to `relation`."""
    row_hash = (
        f"md5(concat_ws(':', {seed}, user_id, item_id, (rating * 2)::INT, ts, {genre}))"
    )
    return f"""
    SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY {row_hash})
        <= (count(*) OVER (PARTITION BY stratum) + 9) // 10 AS held_out
    FROM (
        SELECT r.*, len([cut FOR cut IN cuts IF cut < rating])::INT AS stratum
        FROM {relation} r, ({cut_points(relation)}))"""


def split(
    relation: str = "facts", seed: int = 1, genre: str = "genre", prefix: str = ""
) -> str:
    """Build the `flagged`, `train` and `validation` CTEs, prefixing each name with `prefix`."""
    return f"""
    {prefix}drawn AS MATERIALIZED ({holdout(relation, seed, genre)}),
    {prefix}flagged AS MATERIALIZED (
        SELECT *,
            user_id NOT IN (SELECT user_id FROM {prefix}drawn WHERE NOT held_out) AS cold_user,
            item_id NOT IN (SELECT item_id FROM {prefix}drawn WHERE NOT held_out) AS cold_item
        FROM {prefix}drawn),
    {prefix}train AS (
        SELECT * EXCLUDE (stratum, held_out, cold_user, cold_item) FROM {prefix}flagged
        WHERE NOT held_out OR cold_user OR cold_item),
    {prefix}validation AS (
        SELECT * EXCLUDE (stratum, held_out, cold_user, cold_item) FROM {prefix}flagged
        WHERE held_out AND NOT cold_user AND NOT cold_item)"""


def effects(
    train: str = "train",
    test: str = "validation",
    lambdas: str = "(SELECT 0 AS lam)",
    damped: bool = False,
    prefix: str = "",
) -> str:
    """Build `fitted` (train) and `predicted` (test) CTEs with `lam`, `mu` and the four effects."""

    def estimate_effect(key: str, residual: str, agg: str = "sum") -> str:
        window = f"OVER (PARTITION BY lam, {key})"
        return f"{agg}({residual}) {window} / (count(*) {window} + lam)"

    def join_effect(key: str, effect: str, count_alias: str) -> str:
        return f"""
        LEFT JOIN (
            SELECT lam, {key}, any_value({effect}) AS {effect}, count(*) AS {count_alias}
            FROM {prefix}fitted GROUP BY ALL
        ) {effect}s ON {effect}s.lam = l.lam AND {effect}s.{key} IS NOT DISTINCT FROM t.{key}"""

    genre_year_agg = "avg" if damped else "sum"
    return f"""
    {prefix}fitted AS MATERIALIZED (
        SELECT *, {estimate_effect("release_year", "rating - mu - b_i - b_u - b_g", genre_year_agg)} AS b_y
        FROM (SELECT *, {estimate_effect("genre", "rating - mu - b_i - b_u", genre_year_agg)} AS b_g
        FROM (SELECT *, {estimate_effect("user_id", "rating - mu - b_i")} AS b_u
        FROM (SELECT *, {estimate_effect("item_id", "rating - mu")} AS b_i
        FROM (
            SELECT * EXCLUDE (title), (SELECT avg(rating) FROM {train}) AS mu
            FROM {train}, {lambdas}))))),
    {prefix}predicted AS MATERIALIZED (
        SELECT t.* EXCLUDE (title), l.lam, mu, b_i, b_u, b_g, b_y, n_item, n_user,
            mu + b_i + b_u + b_g + b_y AS pred
        FROM {test} t CROSS JOIN {lambdas} l CROSS JOIN (SELECT avg(rating) AS mu FROM {train})
        {join_effect("item_id", "b_i", "n_item")} {join_effect("user_id", "b_u", "n_user")}
        {join_effect("genre", "b_g", "n_genre")} {join_effect("release_year", "b_y", "n_year")})"""


def item_user_model(ratings: str = "usable", prefix: str = "") -> str:
    """Build the `overall`, `items` and `users` CTEs: the mean and two effects at lambda = 5."""
    return f"""
    {prefix}overall AS (SELECT avg(rating) AS mu, count(*) AS n_all FROM {ratings}),
    {prefix}items AS MATERIALIZED (
        SELECT item_id, count(*) AS n_item, sum(rating - mu) / (count(*) + 5) AS b_i
        FROM {ratings}, {prefix}overall GROUP BY item_id),
    {prefix}users AS MATERIALIZED (
        SELECT user_id, count(*) AS n_user, sum(rating - mu - b_i) / (count(*) + 5) AS b_u
        FROM {ratings} JOIN {prefix}items USING (item_id), {prefix}overall GROUP BY user_id)"""


def is_best(tie_breaker: str) -> str:
    """Build the `is_best` expression, which flags the row with the lowest `rmse`."""
    order_by = f"round(rmse, 9) NULLS LAST, {tie_breaker}"
    return (
        f"rmse IS NOT NULL AND row_number() OVER (ORDER BY {order_by}) = 1 AS is_best"
    )


def curve(predictions: str = "predicted") -> str:
    """Build a query that scores the predictions at each lambda."""
    return f"""
    SELECT *, {is_best("lam")}
    FROM (SELECT lam, {SCORE} FROM lambdas LEFT JOIN {predictions} USING (lam) GROUP BY lam)"""


FACTS = f"{VALID_RATINGS}, facts AS MATERIALIZED ({facts()})"
SPLIT = f"{FACTS}, {split()}"
UNREGULARIZED_MODEL = f"{SPLIT}, {effects()}"
ITEM_USER_MODEL = f"{VALID_RATINGS}, {item_user_model()}"

NESTED_SCORES = f"""
    SELECT step, method, {SCORE}
    FROM (
        VALUES (1, 'mean'), (2, 'item'), (3, 'item_user'), (4, 'item_user_genre'),
            (5, 'item_user_genre_year')
    ) AS methods(step, method)
    LEFT JOIN (
        SELECT rating, unnest([1, 2, 3, 4, 5]) AS step,
            unnest([mu, mu + b_i, mu + b_i + b_u, mu + b_i + b_u + b_g, pred]) AS pred
        FROM predicted
    ) USING (step)
    GROUP BY step, method"""

# Defines the `leaderboard` CTE. Requires the `train` and `validation` CTEs.
LEADERBOARD = f"""
    {LAMBDAS}, {effects()}, {effects(lambdas="lambdas", damped=True, prefix="shrunk_")},
    leaderboard AS (
        SELECT *, {is_best("step")}, coalesce(rmse < 0.8649, false) AS meets_target,
            (SELECT count(*) FROM train) AS n_train,
            (SELECT count(*) FROM validation) AS n_validation
        FROM (
            SELECT step, method, NULL::DOUBLE AS lam, rmse FROM ({NESTED_SCORES})
            UNION ALL
            SELECT 6, 'regularized', max(lam), max(rmse)
            FROM ({curve("shrunk_predicted")}) WHERE is_best))"""
