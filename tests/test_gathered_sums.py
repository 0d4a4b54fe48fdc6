"""Rows are repartitioned by key before wide or high-cardinality aggregations."""

import re

from halfstar.operators import lookup, profile
from halfstar.operators.lookup import attach_and_aggregate, build_keyed_table
from tests.support import assert_same_rows, get_physical_plan


def test_partial_aggregates_are_shuffled_only_for_hot_keys(shuffling_spark):
    df = shuffling_spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, 7, nullif(id % 1000, 1)) AS key", "id % 10 AS other"
    )
    table = build_keyed_table(
        shuffling_spark.range(10).selectExpr("id AS other", "id * id AS x"), "other"
    )

    def aggregate(joined_df):
        return joined_df.groupBy("key").sum("x")

    sums = attach_and_aggregate(df, 60_000, "key", [table], aggregate)
    assert_same_rows(sums, aggregate(df.join(table.frame, "other")))
    unskewed = attach_and_aggregate(
        df.filter("key != 7"), 40_000, "key", [table], aggregate
    )
    assert not re.search(
        r"hashpartitioning\(key#.*ENSURE_REQUIREMENTS", get_physical_plan(unskewed)
    )


def make_skewed_pairs(spark):
    """Return every pair of 100 users and 200 movies, plus 10,000 duplicates of the first pair."""
    pair_exprs = (
        "IF(id < 20000, id % 100, 0) AS user_id",
        "IF(id < 20000, id div 100, 0) AS item_id",
    )
    return spark.range(30_000, numPartitions=1).selectExpr(*pair_exprs, "3D AS rating")


def count_pair_partitions(df) -> int:
    shuffle_pattern = (
        r"hashpartitioning\(user_id#\w+, item_id#\w+, (\d+)\), REPARTITION_BY_NUM"
    )
    return int(re.search(shuffle_pattern, get_physical_plan(df))[1])


def test_matrix_summary_counts_pairs_in_bounded_partitions(spark, monkeypatch):
    monkeypatch.setattr(lookup, "_GATHERED_ROWS_PER_TASK", 2500)
    summary = profile.matrix_summary(make_skewed_pairs(spark))
    assert count_pair_partitions(summary) == 12
    assert_same_rows(summary, [(30_000, 100, 200, 20_000, 1e6, 3.0, 0.0)])


def test_activity_counts_pairs_in_bounded_partitions(spark, monkeypatch):
    monkeypatch.setattr(lookup, "_GATHERED_ROWS_PER_TASK", 2500)
    movies = spark.range(1).selectExpr("id AS item_id", "'a|b' AS genres")
    counts = profile.activity(make_skewed_pairs(spark), movies)
    assert count_pair_partitions(counts) == 12
    expected = [("item", 0, 10_100, 20_200, 100), ("user", 0, 10_200, 20_201, 200)]
    assert_same_rows(counts.filter("entity_id = 0"), expected)
