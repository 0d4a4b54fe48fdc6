"""Tests that sketch and bootstrap estimates match exact results within their error bounds."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import rand

from halfstar.models.bootstrap import poisson_weights, rmse_intervals
from halfstar.models.comparison import fit_nested, predict_nested
from halfstar.operators import sketches
from halfstar.plans import exploration, tuning
from halfstar.plans.inputs import Inputs
from halfstar.plans.inputs_sql import FACTS, VALID_RATINGS
from halfstar.plans.modelling_sql import NESTED_MODEL_SCORES, VALIDATION_PREDICTIONS
from tests.support import assert_matches_sql, assert_same_rows, connect_duckdb

PREDICTIONS = ["pred_mean", "pred_item", "pred_user", "pred_genre", "pred_year"]


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_is_quantile(
    estimate: float, values: list[float], probability: float
) -> None:
    assert np.abs(np.array(values) - estimate).min() <= 1e-9
    assert np.mean(np.array(values) < estimate - 1e-9) <= probability + 0.005
    assert np.mean(np.array(values) <= estimate + 1e-9) >= probability - 0.005


def assert_intervals_fit(intervals, predictions) -> None:
    """Assert that confidence intervals match the normal approximation from the squared errors."""
    for row in intervals.collect():
        squared_errors = (
            predictions[PREDICTIONS[row.step - 1]] - predictions["rating"]
        ) ** 2
        standard_error = np.std(squared_errors) / (2 * row.rmse * math.sqrt(row.n))
        assert row.std_error == pytest.approx(standard_error, rel=0.25)
        assert row.ci_low == pytest.approx(
            row.rmse - 1.96 * standard_error, abs=standard_error
        )
        assert row.ci_high == pytest.approx(
            row.rmse + 1.96 * standard_error, abs=standard_error
        )


def test_audience_sizes(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(f"""
        WITH {FACTS}
        SELECT genre, release_year // 10 * 10, count(*), count(DISTINCT user_id),
            count(DISTINCT item_id)
        FROM facts GROUP BY ALL""").fetchall()
    rows = exploration.approx_audience_sizes(spark, data_dir).collect()
    estimates = {row[:3]: row[3:] for row in rows}
    assert estimates == {
        row[:3]: pytest.approx(row[3:], rel=0.05, abs=2) for row in exact
    }


def test_audience_size_when_cardinality_exceeds_sketch_size(spark):
    facts = spark.range(600_000).selectExpr(
        "'Drama' AS genre",
        "1995 AS release_year",
        "id % 400000 AS user_id",
        "id % 7 AS item_id",
    )
    assert sketches.audience_sizes(facts).first()[3:] == pytest.approx(
        (400_000, 7), rel=0.05
    )


def test_most_rated_movies(spark, data_dir):
    reference_sql = f"""
        WITH {VALID_RATINGS}
        SELECT item_id, count(*) AS approx_n, (SELECT count(*) FROM usable) AS n_total
        FROM usable GROUP BY item_id HAVING count(*) > 0.002 * (SELECT count(*) FROM usable)"""
    actual = exploration.approx_most_rated_movies(spark, data_dir)
    assert_matches_sql(actual, connect_duckdb(data_dir), reference_sql)


@pytest.mark.parametrize("is_heavy", ["id < 201", "id >= 99799", "id % 499 = 0"])
@pytest.mark.parametrize("partitions", [1, 13])
def test_detects_heavy_hitter_just_above_threshold(spark, is_heavy, partitions):
    df = spark.range(0, 100_000, 1, partitions)
    ratings = df.selectExpr(f"IF({is_heavy}, -1, id) AS item_id")
    assert sketches.heavy_hitter_movies(ratings).collect() == [(-1, 201, 100_000)]


def test_user_strata(spark, data_dir):
    strata = exploration.approx_user_strata(spark, data_dir)
    reference_sql = f"WITH {VALID_RATINGS} SELECT user_id, avg(rating) AS mean_rating FROM usable GROUP BY user_id"
    assert_matches_sql(
        strata.select("user_id", "mean_rating"), connect_duckdb(data_dir), reference_sql
    )

    rows = strata.collect()
    means = [row.mean_rating for row in rows]
    for quartiles in {row[2:5] for row in rows}:
        for quartile, probability in zip(quartiles, (0.25, 0.5, 0.75)):
            assert_is_quantile(quartile, means, probability)
    min_mean = min(means, default=None)
    for row in rows:
        assert row.stratum == len(
            {q for q in row[2:5] if min_mean < q < row.mean_rating}
        )


def test_bootstrap_intervals(spark, sample_dir):
    connection = connect_duckdb(sample_dir)
    intervals = tuning.bootstrap_rmse_intervals(spark, sample_dir)
    reference_sql = f"SELECT step, method, n, rmse FROM ({NESTED_MODEL_SCORES})"
    assert_matches_sql(
        intervals.select("step", "method", "n", "rmse"), connection, reference_sql
    )
    assert_intervals_fit(intervals, connection.sql(VALIDATION_PREDICTIONS).df())


@pytest.mark.parametrize("copies", [1, 33, 1_000_000])
def test_weights_are_poisson_integers_for_any_group_size(copies):
    group_sizes = np.tile([copies, 7], 200)
    weights = poisson_weights(np.arange(-200, 200), group_sizes, 200)[::2]
    assert abs(np.corrcoef(weights[1:].ravel(), weights[:-1].ravel())[0, 1]) < 0.02
    assert weights.dtype.kind == "i"
    assert weights.mean() == pytest.approx(copies, abs=0.02 * copies**0.5)
    assert weights.var() == pytest.approx(copies, rel=0.03)
    assert np.mean(weights == 0) == pytest.approx(np.exp(-copies), abs=0.01)


def test_bootstrap_resamples_duplicates_independently_and_ignores_row_order(
    spark, odd_dir
):
    facts = Inputs(spark, odd_dir).stored_facts()
    nested_models = fit_nested(facts)
    intervals = rmse_intervals(nested_models, facts)
    assert_intervals_fit(intervals, predict_nested(nested_models, facts).toPandas())
    assert_same_rows(
        intervals, rmse_intervals(nested_models, facts.orderBy(rand(1)).repartition(3))
    )


@pytest.mark.parametrize(
    ("tables", "bound"),
    [("empty_dir", None), ("rare_genres_dir", None), ("unanimous_dir", 0.0)],
)
def test_bootstrap_handles_null_or_zero_rmse(spark, request, tables, bound):
    intervals = tuning.bootstrap_rmse_intervals(
        spark, request.getfixturevalue(tables)
    ).collect()
    assert sorted(row.step for row in intervals) == [1, 2, 3, 4, 5]
    assert max(intervals)[3:] == (bound,) * 4
