"""Metrics for detecting bot accounts and shared accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from halfstar.operators.history import peak_counts
from halfstar.operators.lookup import attach, build_keyed_table

MIN_COMPARED_MOVIES = 3
_VARIANCE_EPSILON = 1e-12
_SECONDS_PER_HOUR = 3600


def audit_accounts(ratings: DataFrame) -> DataFrame:
    """Return per-user metrics for rating uniformity, burstiness and deviation from other users.

    `mode_share` is the share of the user's most frequent rating, and `peak_per_hour` is their
    maximum rating count in any 3,600-second window. Over the `n_compared` movies that others also
    rated, `mean_offset` is the user's mean minus the others' mean, and `agreement` is the
    correlation between the two. `agreement` is null for fewer than three movies, or if either side
    has no variance.
    """
    agg_exprs = expr("sum(count) AS n_ratings"), expr(
        "max(count) / sum(count) AS mode_share"
    )
    user_stats = (
        ratings.groupBy("user_id", "rating").count().groupBy("user_id").agg(*agg_exprs)
    )
    peaks = peak_counts(ratings, "user_id", _SECONDS_PER_HOUR).withColumnRenamed(
        "peak", "peak_per_hour"
    )
    audit = user_stats.join(peaks, "user_id", "left").join(
        _compare_with_other_users(ratings), "user_id", "left"
    )
    return audit.fillna(0, ["peak_per_hour", "n_compared"])


def _compare_with_other_users(ratings: DataFrame) -> DataFrame:
    """Compare users with leave-one-out movie means, derived from totals to avoid a self-join."""
    agg_exprs = count("*").alias("n"), F.sum("rating").alias("total")
    movie_totals = (
        ratings.groupBy("item_id").agg(*agg_exprs).toDF("item_id", "n_all", "total_all")
    )
    means = (
        attach(
            ratings.groupBy("user_id", "item_id").agg(*agg_exprs),
            build_keyed_table(movie_totals, "item_id"),
        )
        .filter("n_all > n")
        .selectExpr(
            "user_id", "total / n AS own", "(total_all - total) / (n_all - n) AS others"
        )
    )
    has_enough_movies = f"count(1) >= {MIN_COMPARED_MOVIES}"
    has_variance = f"least(var_pop(own), var_pop(others)) > {_VARIANCE_EPSILON}"
    correlation = (
        "try_divide(covar_pop(own, others), sqrt(var_pop(own) * var_pop(others)))"
    )
    return means.groupBy("user_id").agg(
        expr("count(1) AS n_compared"),
        expr("avg(own - others) AS mean_offset"),
        expr(
            f"IF({has_enough_movies} AND {has_variance}, {correlation}, NULL) AS agreement"
        ),
    )
