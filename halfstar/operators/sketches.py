"""Approximate aggregations using fixed-size sketches to avoid shuffling or sorting every key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
)

from halfstar.functions.catalog import decade
from halfstar.operators.split import QUARTILES, cut_points, assign_stratum
from halfstar.sources.scratch import freeze

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def audience_sizes(
    facts: DataFrame, sketch_bits: int = DISTINCT_SKETCH_BITS
) -> DataFrame:
    """Count rows and estimate distinct users and movies per genre and release decade."""
    return facts.groupBy("genre", decade(col("release_year")).alias("decade")).agg(
        expr("count(1) AS n"),
        hll_sketch_estimate(hll_sketch_agg("user_id", sketch_bits)).alias(
            "approx_users"
        ),
        hll_sketch_estimate(hll_sketch_agg("item_id", sketch_bits)).alias(
            "approx_items"
        ),
    )


def heavy_hitter_movies(ratings: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return movies with more than `min_share` of all ratings, with their count and the total.

    A frequent-items sketch yields at most `1 / min_share` candidates with no false negatives. A
    second pass counts them, with all other movies in one group, to avoid shuffling the long tail.
    """
    candidate_ids = ratings.freqItems(["item_id"], min_share).first()[0]
    candidate_ids_sql = ", ".join(map(str, candidate_ids)) or "NULL"
    group_key = expr(f"IF(item_id IN ({candidate_ids_sql}), item_id, NULL) AS item_id")
    counts = freeze(ratings.groupBy(group_key).count())
    n_total = counts.agg(F.sum("count")).first()[0] or 0
    is_heavy_hitter = col("item_id").isNotNull() & (col("count") > min_share * n_total)
    return counts.filter(is_heavy_hitter).select(
        "item_id",
        col("count").alias("approx_n"),
        lit(n_total).cast("bigint").alias("n_total"),
    )


def user_strata(ratings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Stratify users by mean rating, using the approximate quartiles `q1` to `q3` as cut points."""
    user_means = freeze(
        ratings.groupBy("user_id").agg(expr("avg(rating) AS mean_rating"))
    )
    quartiles, min_mean = user_means.agg(
        percentile_approx("mean_rating", list(QUARTILES), accuracy),
        F.min("mean_rating"),
    ).first()
    quartile_array = lit(quartiles).cast("array<double>")
    return user_means.select(
        "*",
        *(
            quartile_array[index].alias(f"q{index + 1}")
            for index in range(len(QUARTILES))
        ),
        assign_stratum(col("mean_rating"), cut_points(quartiles or [], min_mean)).alias(
            "stratum"
        ),
    )
