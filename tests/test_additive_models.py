"""Tests for additive models on a synthetic dataset small enough to verify by hand."""

import pytest

from halfstar.models.additive import AdditiveModel
from halfstar.models.fitting import fit, fit_family
from halfstar.models.recommend import recommend
from halfstar.models.spec import EFFECTS, ITEM, USER, ModelSpec, Shrinkage
from halfstar.operators.facts import build_facts
from halfstar.sources.dataset import SCHEMAS
from halfstar.sources.scratch import store
from halfstar.sources.tables import Table
from tests.support import assert_same_rows

MOVIES = [
    (1, "Harbor Lights (1995)", "Comedy|Drama"),
    (2, "Orbit: Part II (1989)", "Action"),
    (3, "Quiet Field, The (Le Champ) (2001)", "Drama"),
    (4, "Last Tram (1942)", "Film-Noir"),
]
RATINGS = [
    (1, 1, 5.0, 1),
    (1, 2, 3.0, 2),
    (1, 3, 4.5, 3),
    (2, 1, 4.0, 4),
    (2, 2, 2.0, 5),
    (2, 3, 3.5, 6),
    (3, 1, 3.5, 7),
    (3, 2, 1.5, 8),
    (3, 3, 3.0, 9),
    (3, 4, 4.0, 10),
    (4, 1, 4.5, 11),
]


@pytest.fixture(scope="module")
def facts(spark):
    ratings = spark.createDataFrame(RATINGS, SCHEMAS["ratings"])
    return store(build_facts(ratings, spark.createDataFrame(MOVIES, SCHEMAS["movies"])))


@pytest.fixture(scope="module")
def train(facts):
    return facts.filter("ts NOT IN (6, 7)")


def test_effects_are_sequential_mean_residuals(train):
    model = fit(train, ModelSpec.plain())
    assert (model.mu, model.n) == (3.75, 12)
    item_effects = [(1, 6, 0.75), (2, 3, -19 / 12), (3, 2, 0.0), (4, 1, 0.25)]
    user_effects = [(1, 4, 31 / 48), (2, 3, -7 / 18), (3, 3, -17 / 36), (4, 2, 0.0)]
    assert_same_rows(model.tables[ITEM].frame, item_effects)
    assert_same_rows(model.tables[USER].frame, user_effects)


def test_model_family_reports_rmse_per_model(facts, train):
    rmses_by_effect_count = {
        ModelSpec.plain(): [0.25, 0.829156, 0.438326, 0.383481, 0.383795],
        ModelSpec.regularized(0): [0.25, 0.829156, 0.438326, 0.422006, 0.418503],
        ModelSpec.regularized(1): [0.25, 0.743166, 0.387826, 0.391970, 0.396262],
        ModelSpec.ridge(1): [0.25, 0.743166, 0.387826, 0.401399, 0.415887],
    }
    specs = [ModelSpec(*spec[:n]) for spec in rmses_by_effect_count for n in range(5)]
    expected = [rmse for rmses in rmses_by_effect_count.values() for rmse in rmses]
    scores = fit_family(train, specs).score(
        facts.filter("ts IN (6, 7)"), no=range(len(specs))
    )
    assert_same_rows(scores.select("no", "rmse"), enumerate(expected), tolerance=1e-6)


def test_predict_handles_unseen_keys_and_does_not_clip(spark, train):
    df = spark.createDataFrame(
        [(1, 1), (1, 9), (None, 1)], "user_id long, item_id long"
    )
    model = fit(train, ModelSpec.plain((ITEM, USER)))
    unclipped_pred = 3.75 + 0.75 + 31 / 48
    assert_same_rows(
        model.predict(df).select("pred"), [(unclipped_pred,), (None,), (None,)]
    )
    fallback_preds = model.predict(df, unseen_as_zero=True).select("pred")
    assert_same_rows(
        fallback_preds, [(unclipped_pred,), (3.75 + 31 / 48,), (3.75 + 0.75,)]
    )


@pytest.mark.parametrize(
    "spec",
    [ModelSpec.regularized(2.5), ModelSpec.ridge(1e-7, EFFECTS[1::2]), ModelSpec()],
)
def test_model_save_load_round_trip(spark, facts, train, tmp_path, spec):
    model = fit(train, spec)
    table = Table(spark, str(tmp_path))
    model.save(table)
    loaded = AdditiveModel.load(table)
    assert (loaded.spec, loaded.mu, loaded.n) == (spec, model.mu, model.n)
    assert_same_rows(loaded.coefficients(), model.coefficients(), tolerance=0)
    assert_same_rows(loaded.predict(facts), model.predict(facts), tolerance=0)


def test_raises_on_missing_model_or_negative_shrinkage(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        AdditiveModel.load(Table(spark, str(tmp_path)))
    with pytest.raises(ValueError, match="negative"):
        Shrinkage(-1)


@pytest.mark.parametrize("k", [1, 10])
def test_recommendations_for_users_with_few_unrated_items(spark, k):
    catalogue = range(300)
    rated = {
        1: catalogue,
        2: [item for item in catalogue if item not in (0, 150, 299)],
        3: [item for item in catalogue if item % 20],
        4: catalogue[::2],
        5: [7, 7, 7],
        6: [999],
    }
    rows = [
        (user, item, 0.5 + item % 10 / 2, 0) for user in rated for item in rated[user]
    ]
    ratings = spark.createDataFrame(rows, SCHEMAS["ratings"])
    model = fit(ratings, ModelSpec.item_user())
    recommendations = recommend(
        model, ratings, spark.range(len(catalogue)).toDF("item_id"), k
    )

    effects = {row.item_id: row.b_i for row in model.tables[ITEM].frame.collect()}
    ranking = sorted(catalogue, key=lambda item: (-round(effects[item], 9), item))
    expected = [
        (user, rank, item)
        for user in rated
        for rank, item in enumerate(
            [item for item in ranking if item not in rated[user]][:k], 1
        )
    ]
    assert_same_rows(recommendations.drop("pred"), expected)
