"""Scoring and incremental updates for a saved additive model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from halfstar.functions import wide
from halfstar.models.additive import AdditiveModel
from halfstar.models.fitting import fit_family
from halfstar.models.spec import GENRE, ITEM, USER, YEAR
from halfstar.operators.facts import movie_attributes
from halfstar.operators.lookup import attach, build_keyed_table
from halfstar.sources.scratch import freeze
from halfstar.sources.tables import BaseTable, VersionedTable

_LEDGER_SCHEMA = (
    "event_id bigint, user_id bigint, item_id bigint, rating double, model_rows bigint"
)


def score_requests(
    model: AdditiveModel, requests: DataFrame, movies: DataFrame
) -> DataFrame:
    """Add the four-effect model's `pred`, `known_user` and `known_item` to (user, movie) pairs.

    A movie gets the mean effect of its genres; one missing from the catalogue gets the effects of
    the null genre and year. Unseen keys contribute zero, so every request gets a prediction.
    """
    requested_items = requests.select("item_id").distinct()
    attributes = requested_items.join(
        movie_attributes(movies, titles=False), "item_id", "left"
    )
    offsets = (
        attach(attributes, *(model.tables[effect] for effect in (ITEM, GENRE, YEAR)))
        .groupBy("item_id")
        .agg(
            expr(
                "avg(coalesce(b_i, 0) + coalesce(b_g, 0) + coalesce(b_y, 0)) AS movie_offset"
            ),
            expr("count(b_i) > 0 AS known_item"),
        )
    )
    return attach(
        requests, build_keyed_table(offsets, "item_id"), model.tables[USER]
    ).selectExpr(
        *requests.columns,
        f"{wide.double(model.mu)} + movie_offset + coalesce(b_u, 0) AS pred",
        "b_u IS NOT NULL AS known_user",
        "known_item",
    )


def score_events(
    model: AdditiveModel, events: DataFrame, movies: DataFrame
) -> DataFrame:
    """Evaluate the model on `events`, returning one row of RMSE, row counts and cold-start count."""
    return score_requests(model, events, movies).selectExpr(
        f"{model.n}L AS n_train",
        "count(1) AS n_test",
        "count_if(NOT (known_user AND known_item)) AS n_cold",
        "sqrt(avg(pow(rating - pred, 2))) AS rmse",
    )


def update_saved_model(
    model_table: VersionedTable,
    ledger: BaseTable,
    history: DataFrame,
    events: DataFrame,
) -> AdditiveModel:
    """Apply unprocessed `events` to a saved model of movie and user effects, and save the result.

    The result equals a full fit on `history` (the original training data) plus all events so far.
    The mean and movie effects are updated incrementally. A change to a movie effect affects every
    user who rated it, so user effects need one pass over the ratings.

    `ledger` acts as a write-ahead log: new events are appended before the model is saved, tagged
    with the model's row count before the update. The next run thus completes an interrupted one.
    """
    model = AdditiveModel.load(model_table)
    if model.spec.effects != (ITEM, USER) or model.spec.item.damped:
        raise ValueError(
            "Only a model of undamped movie and user effects can be updated"
        )

    ledger.resume()
    new_events = events.dropDuplicates(["event_id"]).join(
        ledger.read(_LEDGER_SCHEMA), "event_id", "left_anti"
    )
    entries = freeze(
        new_events.selectExpr(
            "event_id", "user_id", "item_id", "rating", f"{model.n}L AS model_rows"
        )
    )
    if not entries.isEmpty():
        ledger.append(entries)
    logged_events = ledger.read(_LEDGER_SCHEMA)
    pending = logged_events.filter(col("model_rows") == model.n)
    if pending.isEmpty():
        return model

    # Half-star ratings sum to a multiple of 0.5, so rounding removes the effect's floating-point error.
    lam = wide.double(model.spec.item.lam)
    mu = wide.double(model.mu)
    total = f"b_i * (n_item + {lam}) + n_item * {mu}"
    movie_totals = (
        model.tables[ITEM]
        .frame.selectExpr("item_id", "n_item AS n", f"rint(2 * ({total})) / 2 AS total")
        .unionByName(pending.selectExpr("item_id", "1L AS n", "rating AS total"))
    )
    ratings = history.unionByName(logged_events, allowMissingColumns=True)
    updated = fit_family(ratings, [model.spec], movie_totals).model(model.spec)
    updated.save(model_table)
    return updated


def diff_effects(before: AdditiveModel, after: AdditiveModel) -> DataFrame:
    """Compare both models' support and estimate for the mean (ID 0) and for each key in `after`."""

    def select_coefficients(model: AdditiveModel, suffix: str) -> DataFrame:
        return model.coefficients().selectExpr(
            "effect",
            "coalesce(bigint(level), 0) AS entity_id",
            f"n AS n_{suffix}",
            f"estimate AS estimate_{suffix}",
        )

    joined = select_coefficients(after, "after").join(
        select_coefficients(before, "before"), ["effect", "entity_id"], "left"
    )
    return joined.selectExpr(
        "effect",
        "entity_id",
        "coalesce(n_before, 0) AS n_before",
        "n_after",
        "estimate_before",
        "estimate_after",
    )
