"""Tests for the side output tables of jobs, read back as a downstream consumer would."""

import pytest

from halfstar.models.additive import AdditiveModel
from halfstar.models.serving import score_events
from halfstar.operators.profile import profile_tables
from halfstar.plans import (
    exploration,
    exploration_sql,
    modelling,
    modelling_sql,
    prediction_sql,
    retraining,
    retraining_sql,
    tuning_sql,
    warehouse,
    warehouse_sql,
)
from halfstar.plans.inputs import Inputs
from halfstar.plans.inputs_sql import FACTS, SPLIT
from halfstar.sources.tables import Outputs
from tests import small_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    stopping_before_write,
)


@pytest.fixture
def run(spark, odd_dir, tmp_path):
    """Provide a function that runs a job on edge-case data and returns an output table reader."""

    def run_job(job):
        job(spark, odd_dir, str(tmp_path))
        return lambda name: spark.read.parquet(str(tmp_path / name))

    return run_job


def test_invalid_ratings_are_quarantined_with_reason(run, odd_dir):
    read_table = run(warehouse.build_fact_table)
    invalid_ratings = [float("nan"), float("inf"), 0.0, -1.0, 3.7]
    expected = [(1, 1, rating, 5, "rating_scale") for rating in invalid_ratings]
    expected += [(None, 1, 3.0, 5, "no_user"), (None, None, None, None, "no_user")]
    expected += [(1, None, 3.0, 5, "no_item"), (1, 1, None, 5, "no_rating")]
    assert_same_rows(read_table("unusable_ratings"), expected)
    assert_matches_sql(
        read_table("facts").drop("genre_no"),
        connect_duckdb(odd_dir),
        warehouse_sql.FACT_TABLE,
    )


def test_catalog_lines_without_id_are_quarantined(run):
    expected = [
        ("a.dat", 5, "", "item_id"),
        ("a.dat", 6, "id::title::genres", "item_id"),
    ]
    assert_same_rows(run(warehouse.upsert_catalog)("rejected_movie_lines"), expected)


def test_profile_tables_describe_the_training_set(run, odd_dir):
    read_table = run(exploration.profile_training_set)
    connection = connect_duckdb(odd_dir)
    assert_matches_sql(
        read_table("summary"), connection, exploration_sql.TRAINING_SET_SUMMARY
    )
    assert_matches_sql(read_table("preview"), connection, exploration_sql.PREVIEW_ROWS)
    connection.execute(f"CREATE TABLE training_set AS WITH {SPLIT} FROM train")
    for name, all_facts_sql in {
        "item_activity": exploration_sql.ITEM_ACTIVITY_HISTOGRAM,
        "user_activity": exploration_sql.USER_ACTIVITY_HISTOGRAM,
        "genres": exploration_sql.GENRE_STATS,
        "decades": exploration_sql.DECADE_STATS,
    }.items():
        expected = all_facts_sql.replace(FACTS, "facts AS (FROM training_set)")
        assert_matches_sql(read_table(name), connection, expected)


def test_well_supported_genre_requires_at_least_100k_rows(spark, odd_dir):
    facts_df = spark.range(199_999).selectExpr(
        "id % 9 AS user_id",
        "1L AS item_id",
        "4D AS rating",
        "id AS ts",
        "IF(id < 100000, 'Enough', 'One short') AS genre",
        "1995 AS release_year",
    )
    tables = profile_tables(facts_df, Inputs(spark, odd_dir).movies)
    genre_summary_df = tables["summary"].filter("section = 'genre'")
    assert_same_rows(genre_summary_df, [("genre", "Enough", 100_000, 4.0, 0.0)])
    flags_df = tables["genres"].select("n", "well_supported")
    assert_same_rows(flags_df, [(99_999, False), (100_000, True)])


@pytest.mark.parametrize(
    ("job", "name", "expected"),
    [
        (modelling.fit_bias_model, "model", modelling_sql.BIAS_MODEL),
        (
            modelling.regularized_effects,
            "regularized_model",
            modelling_sql.REGULARIZED_EFFECTS,
        ),
    ],
    ids=["plain", "shrunk"],
)
def test_saved_models(spark, odd_dir, tmp_path, job, name, expected):
    job(spark, odd_dir, str(tmp_path))
    model = AdditiveModel.load(Outputs(spark, str(tmp_path)).versioned(name))
    assert_matches_sql(model.coefficients(), connect_duckdb(odd_dir), expected)


def test_final_model_is_saved_then_cleared_on_empty_input(
    spark, odd_dir, empty_dir, tmp_path
):
    outputs = Outputs(spark, str(tmp_path))
    result_df = modelling.final_model_predictions(spark, odd_dir, outputs.folder)
    best_sql = f"FROM ({tuning_sql.LAMBDA_CURVE}) WHERE is_best"
    assert_matches_sql(
        outputs.table("regularized_score").read(), connect_duckdb(odd_dir), best_sql
    )
    keys = ["user_id", "item_id", "genre", "release_year"]
    model = AdditiveModel.load(outputs.versioned("regularized_model"))
    predictions_df = model.predict(result_df.select(*keys))
    assert_same_rows(
        predictions_df.select(*keys, "pred"), result_df.select(*keys, "pred")
    )

    modelling.final_model_predictions(spark, empty_dir, outputs.folder)
    with pytest.raises(FileNotFoundError, match="No model"):
        AdditiveModel.load(outputs.versioned("regularized_model"))


def test_retraining_serves_best_model_after_crash_and_retry(spark, odd_dir, tmp_path):
    inputs = Inputs(spark, odd_dir)
    outputs = Outputs(spark, str(tmp_path))
    with stopping_before_write(outputs.versioned("serving_model")):
        retraining.retrain_and_promote(spark, odd_dir, outputs.folder)
    comparison_df = retraining.retrain_and_promote(spark, odd_dir, outputs.folder)
    assert_matches_sql(
        comparison_df, connect_duckdb(odd_dir), retraining_sql.MODEL_COMPARISON
    )

    champion = comparison_df.filter("is_serving").first()
    movies_df = (
        inputs.movies
        if champion.model == "current"
        else outputs.table("catalog").read()
    )
    model = AdditiveModel.load(outputs.versioned("serving_model"))
    assert_same_rows(
        score_events(model, inputs.events.distinct(), movies_df), [champion[1:-1]]
    )


def test_promotion_preserves_loaded_model_and_skips_unchanged_champion(spark, tmp_path):
    serving_table = Outputs(spark, str(tmp_path / "out")).versioned("serving_model")
    base_tables = {
        "ratings": [(1, 1, 2.0, 1)],
        "rating_feed": [small_tables.make_event(1, 1, 1, 5.0, 9)],
    }
    request_df = spark.createDataFrame(
        [(1, 1, 5.0)], "user_id bigint, item_id bigint, rating double"
    )

    def retrain(**extra_tables) -> None:
        data_dir = small_tables.write(tmp_path, **base_tables, **extra_tables)
        retraining.retrain_and_promote(spark, data_dir, str(tmp_path / "out"))

    def compute_rmse(model: AdditiveModel) -> float:
        return (
            score_events(model, request_df, Inputs(spark, str(tmp_path)).movies)
            .first()
            .rmse
        )

    retrain()
    v1_model = AdditiveModel.load(serving_table)
    for _ in range(2):
        retrain(rating_lines=[("a.dat", 1, "1::1::5::2")])
        assert serving_table.versions() == [1, 2]
    assert (
        compute_rmse(v1_model),
        compute_rmse(AdditiveModel.load(serving_table)),
    ) == (3.0, 1.5)
    serving_table.restore(1)
    assert compute_rmse(AdditiveModel.load(serving_table)) == 3.0
