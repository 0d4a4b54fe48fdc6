"""Cross-validation and backtesting of regularised movie and user effects.

Both split the ratings into folds (the `part` column) and predict each fold from some of the others.
All folds and all values of lambda are fitted and scored in two passes over the ratings.
"""

import operator
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    expr,
    inline,
    lit,
    md5,
    substring,
    year,
)

from halfstar.functions import wide
from halfstar.functions.epoch import utc_date
from halfstar.functions.metrics import root_mean
from halfstar.functions.ratings import merged_totals, rating_totals, squared_deviations
from halfstar.models.spec import DEFAULT_LAMBDA, LAMBDAS, Shrinkage
from halfstar.operators.lookup import (
    KeyedTable,
    attach_and_aggregate,
    build_keyed_table,
)
from halfstar.operators.ranking import mark_best
from halfstar.sources.scratch import freeze

# Timestamps from the year 2100 on are assumed to be in milliseconds or otherwise invalid.
_MAX_VALID_TIMESTAMP = 4_102_444_800


class _FoldStats(NamedTuple):
    """The training row count `n_train` and training mean `mu` for one test fold."""

    test_part: int
    n_train: int
    mu: float


def cross_validate(
    ratings: DataFrame,
    n_folds: int = 5,
    seed: int = 1,
    lambdas: Sequence[float] = LAMBDAS,
) -> DataFrame:
    """Return the overall RMSE and the minimum and maximum per-fold RMSE for each lambda.

    Folds are assigned by hashing user and movie, so repeat ratings of a pair can't leak across folds.
    """
    digest = md5(concat_ws(":", lit(str(seed)), "user_id", "item_id"))
    fold = (conv(substring(digest, 1, 8), 16, 10).cast("bigint") % n_folds).cast("int")
    errors = _errors_by_part(ratings.withColumn("part", fold), operator.ne, lambdas)
    fold_rmse = root_mean(col("squared_error"), col("n_test"))
    scores = errors.groupBy("lam").agg(
        root_mean(F.sum("squared_error"), F.sum("n_test")).alias("rmse"),
        F.min(fold_rmse).alias("min_fold_rmse"),
        F.max(fold_rmse).alias("max_fold_rmse"),
    )
    grid = ratings.sparkSession.tvf.explode(expr(wide.doubles(lambdas))).toDF("lam")
    return mark_best(grid.join(scores, "lam", "left"), "lam")


def backtest_by_year(ratings: DataFrame, lam: float = DEFAULT_LAMBDA) -> DataFrame:
    """Return model and mean-baseline RMSE per calendar year, training on all earlier years."""
    valid_ratings = ratings.filter(col("ts").between(1, _MAX_VALID_TIMESTAMP - 1))
    by_year = valid_ratings.withColumn("part", year(utc_date(col("ts"))))
    return _errors_by_part(by_year, operator.lt, [lam]).select(
        col("test_part").alias("test_year"),
        "n_train",
        "n_test",
        "n_cold",
        root_mean(col("squared_error_of_mean"), col("n_test")).alias("rmse_mean"),
        root_mean(col("squared_error"), col("n_test")).alias("rmse"),
    )


def _errors_by_part(
    ratings: DataFrame, trains: Callable, lambdas: Sequence[float]
) -> DataFrame:
    """Compute row counts and the sum of squared errors (SSE) per `test_part` and `lam`.

    `trains(part, test_part)` tests whether a fold is in the training set of a test fold. Unseen
    keys get a zero effect. If `a` is a rating minus the mean and the movie effect, a fold's SSE is
    `sum(a * a) - sum(2 * b_u * a - b_u * b_u)`. The first sum needs only totals per movie, and
    the second only totals per user, so user effects are never joined back to the ratings.
    """
    totals = freeze(ratings.groupBy("item_id", "part").agg(*rating_totals()))
    fold_stats = _compute_fold_stats(totals, trains)
    movie_totals = _movie_totals_by_fold(totals, fold_stats, trains)

    shrinkages = [Shrinkage(lam) for lam in lambdas]
    n_rows = sum(fold.n_train for fold in fold_stats)
    movie_lookup = movie_totals.select("test_part", "mu", "n_item", "item_sum")
    sum_residuals = partial(_user_residual_sums, trains=trains, shrinkages=shrinkages)
    user_totals = attach_and_aggregate(
        ratings, n_rows, "user_id", [movie_lookup], sum_residuals
    )
    return (
        _item_model_errors(movie_totals.frame, shrinkages)
        .join(_user_effect_gains(user_totals, shrinkages), "test_part")
        .selectExpr("*", f"posexplode({wide.doubles(lambdas)}) AS (i, lam)")
        .withColumn("squared_error", expr("after_movies[i] - coalesce(gains[i], 0)"))
    )


def _compute_fold_stats(totals: DataFrame, trains: Callable) -> list[_FoldStats]:
    """Return stats for each fold with training data. Folds (or years) are few enough to collect."""
    fold_totals = totals.groupBy("part").agg(*merged_totals()).collect()
    fold_stats = []
    for test in fold_totals:
        train_folds = [row for row in fold_totals if trains(row.part, test.part)]
        if train_folds:
            n = sum(row.n for row in train_folds)
            fold_stats.append(
                _FoldStats(test.part, n, sum(row.total for row in train_folds) / n)
            )
    return fold_stats


def _with_train_test_flags(rows: DataFrame, trains: Callable) -> DataFrame:
    """Flag rows as `is_train` or `is_test` for their `test_part`, and drop the rest."""
    is_train = trains(col("part"), col("test_part"))
    flagged = rows.withColumns(
        {"is_train": is_train, "is_test": expr("part <=> test_part")}
    )
    return flagged.filter("is_train OR is_test")


def _movie_totals_by_fold(
    totals: DataFrame, fold_stats: Sequence[_FoldStats], trains: Callable
) -> KeyedTable:
    """Aggregate the training count, training residual sum and test totals per movie and fold."""
    folds_sql = wide.array(
        f"({s.test_part}, {s.n_train}L, {wide.double(s.mu)})" for s in fold_stats
    )
    folds = expr(folds_sql).cast(
        "array<struct<test_part: int, n_train: bigint, mu: double>>"
    )
    exploded = totals.select(
        "*", squared_deviations().alias("deviations"), inline(folds)
    )
    movie_totals = (
        _with_train_test_flags(exploded, trains)
        .groupBy("item_id", *_FoldStats._fields)
        .agg(
            expr("sum(n) FILTER (WHERE is_train) AS n_item"),
            expr("sum(total - n * mu) FILTER (WHERE is_train) AS item_sum"),
            expr("sum(n) FILTER (WHERE is_test) AS n_test"),
            expr("sum(total / n - mu) FILTER (WHERE is_test) AS test_offset"),
            expr("sum(deviations) FILTER (WHERE is_test) AS deviations"),
        )
    )
    return build_keyed_table(movie_totals, "item_id")


def _item_effects_sql(shrinkages: Sequence[Shrinkage]) -> list[str]:
    return [f"coalesce({s.estimate_sql('item_sum', 'n_item')}, 0)" for s in shrinkages]


def _item_model_errors(
    movie_totals: DataFrame, shrinkages: Sequence[Shrinkage]
) -> DataFrame:
    """Compute per-fold SSE for the mean baseline and for each shrinkage's movie-effect model."""
    item_effects = _item_effects_sql(shrinkages)
    squared_errors = [
        f"deviations + n_test * pow(test_offset - {b_i}, 2)" for b_i in item_effects
    ]
    return (
        movie_totals.filter("n_test > 0")
        .groupBy("test_part", "n_train")
        .agg(
            expr("sum(n_test) AS n_test"),
            expr(
                "sum(deviations + n_test * pow(test_offset, 2)) AS squared_error_of_mean"
            ),
            expr(f"{wide.sums(squared_errors)} AS after_movies"),
        )
    )


def _user_residual_sums(
    rows: DataFrame, trains: Callable, shrinkages: Sequence[Shrinkage]
) -> DataFrame:
    """Sum the residuals of each shrinkage's movie-effect model per user and fold."""
    residuals = [f"rating - mu - {b_i}" for b_i in _item_effects_sql(shrinkages)]
    return (
        _with_train_test_flags(rows, trains)
        .groupBy("user_id", "test_part")
        .agg(
            expr("nullif(count_if(is_train), 0) AS n_user"),
            expr("count_if(is_test) AS n_test"),
            expr("count_if(is_test AND n_item IS NULL) AS n_cold_item"),
            expr(f"{wide.sums(residuals, where='is_train')} AS train_sums"),
            expr(f"{wide.sums(residuals, where='is_test')} AS test_sums"),
        )
    )


def _user_effect_gains(
    user_totals: DataFrame, shrinkages: Sequence[Shrinkage]
) -> DataFrame:
    """Compute each fold's cold-start row count and per-shrinkage SSE reduction from user effects."""
    b_u = [
        s.estimate_sql(f"train_sums[{i}]", "n_user") for i, s in enumerate(shrinkages)
    ]
    gains = wide.sums(
        f"{b} * (2 * test_sums[{i}] - n_test * {b})" for i, b in enumerate(b_u)
    )
    return (
        user_totals.filter("n_test > 0")
        .groupBy("test_part")
        .agg(
            expr("sum(IF(n_user IS NULL, n_test, n_cold_item)) AS n_cold"),
            expr(f"{gains} AS gains"),
        )
    )
