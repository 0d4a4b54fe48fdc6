"""Tests for scoring many models and splits in shared passes without a full user effects table."""

from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col

from halfstar.models import comparison, fitting, sweeps, trials
from halfstar.models.spec import EFFECTS, ModelSpec
from halfstar.operators.skew import Salts
from halfstar.operators.split import mark_splits, split_rows
from halfstar.sources.scratch import store
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def facts(spark):
    """Build skewed facts with two hot user IDs (one null), a long tail and nulls in every key."""
    df = spark.range(6000, numPartitions=2).selectExpr(
        "IF(id % 3 = 0, nullif(id % 2, 1), pmod(hash(id, 1), 900)) AS user_id",
        "nullif(bigint(pmod(hash(id, 2), 1 + id % 400)), 1) AS item_id",
        "(1 + pmod(hash(id, 3), 10)) / 2D AS rating",
        "id AS ts",
        "nullif(string(pmod(hash(id, 4), 4)), '0') AS genre",
        "nullif(pmod(hash(id, 5), 5), 0) AS release_year",
    )
    return store(df)


@pytest.fixture
def user_tables(spark, monkeypatch):
    """Record the number of models in each user effects table built during the test."""
    model_counts = []
    original_user_table = fitting._user_table

    def spy_user_table(family, train):
        if family.spark is spark:
            model_counts.append(len(family.specs))
        return original_user_table(family, train)

    monkeypatch.setattr(fitting, "_user_table", spy_user_table)
    return model_counts


def test_trial_scores_match_fitted_model_scores(facts, monkeypatch):
    monkeypatch.setattr(trials, "BLOCK_ROWS", 1500)
    hot_keys_df = facts.sparkSession.createDataFrame(
        [(0, 3), (None, 3)], "user_id long, _n_salts int"
    )
    specs = [ModelSpec(), ModelSpec.regularized(2), ModelSpec.ridge(1, EFFECTS[1::2])]
    train_df = facts.filter("ts % 10 > 0")
    labels = {"no": range(len(specs))}
    family = fitting.fit_family(train_df, specs)
    mock_salts = Mock(wraps=Salts, sample=lambda df, keys: Salts(keys, hot_keys_df))
    monkeypatch.setattr(trials, "Salts", mock_salts)
    for validation_df in (
        facts.filter("ts % 10 = 0"),
        facts.filter("ts % 7 > 0 AND ts % 10 = 1"),
    ):
        trial = trials.evaluate_models(train_df, validation_df, specs, **labels)
        assert trial.n == family.n
        assert_same_rows(trial.scores, family.score(validation_df, **labels))


def test_lambda_sweep_builds_no_user_effects_table(facts, user_tables):
    _, curve_df = sweeps.sweep_lambda(facts, facts)
    assert curve_df.filter("is_best AND n = 6000").count() == 1
    assert user_tables == []


def test_all_seeds_are_split_and_scored_in_shared_passes(facts, monkeypatch):
    df = facts.unionByName(facts.filter("ts = 5").crossJoin(facts.select().limit(3000)))
    marked_df = store(mark_splits(df := store(df), [4, 7]))
    split = split_rows(df, 7)
    assert not split.cold.isEmpty()
    assert_same_rows(
        marked_df.filter("validates >= 2").drop("validates"), split.validation
    )
    assert_same_rows(marked_df.filter("validates < 2").drop("validates"), split.train)

    monkeypatch.setattr(
        comparison, "score_splits", score_spy := Mock(wraps=trials.score_splits)
    )
    scores_df = (
        comparison.score_across_seeds(df, [4, 7]).filter(col("seed") == 7).drop("seed")
    )
    expected = comparison.score_nested(
        comparison.fit_nested(split.train), split.validation
    )
    assert_same_rows(scores_df, expected)
    sessions = [call.args[0].sparkSession for call in score_spy.call_args_list]
    assert sessions.count(df.sparkSession) == 1


def test_method_tuning_builds_no_user_effects_table(facts, user_tables):
    methods = {"ridge": ModelSpec.ridge, "item_user": ModelSpec.item_user}
    best_df = sweeps.tune_methods(facts, facts, methods, [0, 1000]).drop("rmse")
    assert_same_rows(best_df, [(method, 0.0, 6000, 0) for method in methods])
    assert user_tables == []


def test_model_comparison_builds_no_user_effects_table(facts, user_tables):
    result = comparison.compare_models(facts, facts, lambdas=[1, 2])
    assert [row.n_train for row in result.leaderboard.collect()] == [6000] * 6
    assert user_tables == []


def test_inner_split_tuning_materializes_only_selected_model(facts, user_tables):
    result = sweeps.tune_on_inner_split(facts, facts, lambdas=[1, 2]).first()
    assert (
        result.n_inner_train + result.n_inner_validation == result.n_validation == 6000
    )
    assert user_tables == [1]


def test_best_model_fits_one_model_and_matches_lowest_rmse(facts, user_tables):
    trial, curve_df = sweeps.sweep_lambda(facts, facts, lambdas=[1, 2])
    predictions_df = sweeps.best_model(trial, curve_df).predict(facts)
    rmse_df = predictions_df.selectExpr("sqrt(avg(pow(pred - rating, 2)))")
    assert_same_rows(rmse_df, curve_df.filter("is_best").select("rmse"))
    assert user_tables == [1]


def test_ridge_sweep_at_zero_lambda_matches_unregularized_model(facts, user_tables):
    _, curve_df = sweeps.sweep_lambda(facts, facts, ModelSpec.ridge, [0, 1])
    assert user_tables == []
    unregularized_df = fitting.fit_family(facts, [ModelSpec.plain()]).score(facts)
    assert_same_rows(
        curve_df.filter("lam = 0").select(unregularized_df.columns), unregularized_df
    )
