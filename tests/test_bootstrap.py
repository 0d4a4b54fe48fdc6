"""Tests that RMSE and its confidence intervals need one effect lookup on the validation set."""

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64

from halfstar.models import bootstrap, comparison
from halfstar.models.fitting import ModelFamily
from tests.support import assert_same_rows


def test_rows_are_scored_and_resampled_in_one_pass(spark, monkeypatch):
    df = spark.range(900, numPartitions=2).selectExpr(
        "id % 13 AS user_id",
        "id % 7 AS item_id",
        "(1 + pmod(hash(id), 10)) / 2D AS rating",
        "nullif(string(id % 3), '0') AS genre",
        "IF(id = 0, 1900, 2000) AS release_year",
    )
    nested_models = comparison.fit_nested(df.filter("release_year = 2000"))
    lookup_calls = []
    scores = comparison.score_nested(nested_models, df)
    original_look_up = ModelFamily.look_up

    def spy_on_look_up(family, input_df):
        lookup_calls.append(family is nested_models)
        return original_look_up(family, input_df)

    monkeypatch.setattr(ModelFamily, "look_up", spy_on_look_up)
    intervals = bootstrap.rmse_intervals(nested_models, df)
    assert sum(lookup_calls) == 1
    assert_same_rows(
        intervals.select("step", "method", "n", "rmse"), scores.drop("n_missing")
    )

    groups = df.groupBy(xxhash64(lit(1), *df.columns), "rating").count().collect()
    hashes, ratings, counts = map(np.array, zip(*groups))
    weights = bootstrap.poisson_weights(hashes, counts, bootstrap.RESAMPLES)
    rmses = np.sqrt((ratings - nested_models.mu) ** 2 @ weights / weights.sum(axis=0))
    mean_model, *_, year_model = sorted(intervals.collect())
    assert mean_model[4:] == pytest.approx(
        (rmses.std(ddof=1), *np.percentile(rmses, [2.5, 97.5]))
    )
    assert year_model[2:] == (900, None, None, None, None)
