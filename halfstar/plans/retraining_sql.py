"""DuckDB SQL for the comparison that decides which model is served."""

from halfstar.plans.ingestion_sql import ACCEPTED_RATINGS
from halfstar.plans.inputs_sql import EVENTS, VALID_RATINGS, effects, facts
from halfstar.plans.warehouse_sql import MERGED_CATALOG


def _model_score_sql(name: str, ratings: str, movies: str) -> str:
    return f"""(
    WITH learn AS ({facts(ratings, movies)}), asked AS ({facts("events_once", movies)}),
    {effects("learn", "asked")}
    SELECT '{name}' AS model, (SELECT count(*) FROM learn) AS n_train, count(*) AS n_test,
        count(*) FILTER (is_cold) AS n_cold, sqrt(avg(miss ** 2)) AS rmse
    FROM (
        SELECT bool_or(b_i IS NULL OR b_u IS NULL) AS is_cold,
            avg(rating - mu - list_sum([0, b_i, b_u, b_g, b_y])) AS miss
        FROM predicted GROUP BY event_id))"""


MODEL_COMPARISON = f"""
    WITH {VALID_RATINGS}, {EVENTS}, merged AS ({MERGED_CATALOG}),
    loaded AS (FROM usable UNION ALL ({ACCEPTED_RATINGS}))
    SELECT *, row_number() OVER (ORDER BY round(rmse, 9) NULLS LAST, model DESC) = 1 AS is_serving
    FROM (
        {_model_score_sql("current", "usable", "movies")}
        UNION ALL {_model_score_sql("candidate", "loaded", "merged")})"""
