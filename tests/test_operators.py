"""Test lookup joins, ranking and the holdout split, including on skewed data."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import desc, spark_partition_id
from halfstar.functions.ratings import RATING_SCALE
from halfstar.operators import lookup, split
from halfstar.operators.histogram import histogram
from halfstar.operators.lookup import (
    RepeatedLookups,
    attach,
    broadcast_limit,
    build_keyed_table,
)
from halfstar.operators.ranking import mark_best, number_rows, top_k_per_group
from halfstar.sources.dataset import SCHEMAS
from tests.support import assert_same_rows, get_physical_plan, settings

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_measured_table_size_determines_join_strategy(spark, monkeypatch):
    monkeypatch.setattr(lookup, "_MAX_HASHED_BYTES", 100_000)
    df = spark.range(100_000).selectExpr("id % 50 AS key")
    # The long strings are highly compressible, so file size would underestimate the table size.
    small_table, medium_table, large_table = (
        build_keyed_table(
            spark.range(50).selectExpr("id AS key", f"repeat('x', {length}) AS text"),
            "key",
        )
        for length in (1, 10_000, 100_000)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10kb"}):
        assert "BroadcastHashJoin" in get_physical_plan(attach(df, small_table))
        assert "ShuffledHashJoin" in get_physical_plan(attach(df, medium_table))
        assert "SortMergeJoin" in get_physical_plan(attach(df, large_table))


@pytest.mark.parametrize(
    ("setting", "limit"), [("-1", -6), ("2m", 12 << 20), ("8GB", 512 << 20)]
)
def test_broadcast_limit_is_derived_from_session_config(spark, setting, limit):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": setting}):
        assert broadcast_limit(spark) == limit


@pytest.mark.parametrize("hot_key", ["7", "NULL", "-1"])
@pytest.mark.parametrize("null_is_listed", [False, True])
def test_hot_key_is_spread_across_partitions(shuffling_spark, hot_key, null_is_listed):
    df = shuffling_spark.range(0, 90_000, 1, 16).selectExpr(
        f"IF(id % 3 = 0, {hot_key}, id % 1000) AS key"
    )
    lookup_df = shuffling_spark.range(900).selectExpr(
        f"IF({null_is_listed} AND id = 0, NULL, int(id)) AS key", "id AS value"
    )
    expected_df = df.join(lookup_df, df.key.eqNullSafe(lookup_df.key), "left").select(
        df.key, "value"
    )
    with settings(shuffling_spark, NO_COALESCING):
        actual = (
            attach(df, build_keyed_table(lookup_df, "key"))
            .select("*", spark_partition_id())
            .collect()
        )

    assert Counter(row[:2] for row in actual) == Counter(
        map(tuple, expected_df.collect())
    )
    assert max(Counter(row[2] for row in actual).values()) < len(actual) / 4


def test_hot_key_in_a_single_input_partition_is_redistributed(shuffling_spark):
    df = shuffling_spark.range(0, 90_000, 1, 3).selectExpr(
        "id", "IF(id < 30000, 7, id) AS key"
    )
    table = build_keyed_table(shuffling_spark.range(900).toDF("key"), "key")
    with settings(shuffling_spark, NO_COALESCING):
        partition_sizes = (
            attach(df, table).groupBy(spark_partition_id()).count().collect()
        )
    assert max(count for _, count in partition_sizes) < 90_000 / 4


def test_repeated_lookups_shuffle_only_the_lookup_table(shuffling_spark):
    df = shuffling_spark.range(9000).selectExpr("id", "IF(id % 3 = 0, 7, id) AS key")
    table = build_keyed_table(
        shuffling_spark.range(900).selectExpr("id AS key", "-id AS value"), "key"
    )
    with RepeatedLookups(df) as lookups:
        joined_df = lookups.attach(table)
        assert get_physical_plan(joined_df).count("ENSURE_REQUIREMENTS") == 1
        assert_same_rows(joined_df, df.join(table.frame, "key", "left"))


def test_rows_are_numbered_across_partitions(spark):
    values = random.Random(0).sample(range(10**6), 5000)
    df = spark.createDataFrame([(value,) for value in values], "value long")
    with settings(spark, NO_COALESCING):
        numbered_df = number_rows(df, [desc("value")])
    assert numbered_df.rdd.getNumPartitions() > 1
    assert_same_rows(
        numbered_df.select("place", "value"), enumerate(sorted(values, reverse=True), 1)
    )


def test_top_k_limits_groups_before_the_shuffle(spark):
    top_df = top_k_per_group(
        spark.range(1000).selectExpr("id % 2 AS g", "id"), "g", ["id"], 2
    )
    assert "Partial" in get_physical_plan(
        top_df
    ) and "WindowGroupLimit" in get_physical_plan(top_df)
    assert_same_rows(top_df, [(0, 0, 1), (0, 2, 2), (1, 1, 1), (1, 3, 2)])


def test_best_score_ignores_nulls_and_rounding_noise(spark):
    rows = [(0, None), (1, 0.9), (2, 0.5 + 1e-12), (3, 0.5)]
    marked_df = mark_best(spark.createDataFrame(rows, "step int, rmse double"), "step")
    assert [row.step for row in marked_df.collect() if row.is_best] == [2]


def test_histogram_bins_are_closed_on_the_right(spark):
    df = spark.createDataFrame([(x,) for x in (0.0, 0.5, 0.51, 1.5, 2.0)], "x double")
    expected = [(0, -0.5, 0.5, 2), (1, 0.5, 1.5, 2), (2, 1.5, 2.5, 1)]
    assert_same_rows(histogram(df, "x", bins=3), expected)


def sorted_holdout(rows: list[tuple], seed: int, percent: int) -> list[tuple]:
    """Compute the reference holdout split by sorting each stratum in memory."""
    ratings = [row[2] for row in rows]
    boundaries = {
        q for q in np.quantile(ratings, [0.25, 0.5, 0.75]) if q > min(ratings)
    }

    def hash_row(row: tuple) -> str:
        parts = [seed, row[0], row[1], int(2 * row[2]), row[3]]
        return hashlib.md5(
            ":".join(str(p) for p in parts if p is not None).encode()
        ).hexdigest()

    labelled = []
    for stratum in range(4):
        stratum_rows = [
            row
            for row in rows
            if sum(bound < row[2] for bound in boundaries) == stratum
        ]
        n_holdout = math.ceil(len(stratum_rows) * percent / 100)
        labelled += [
            (*row, stratum, i < n_holdout)
            for i, row in enumerate(sorted(stratum_rows, key=hash_row))
        ]
    return labelled


def random_ratings(n: int) -> list[tuple]:
    rng = random.Random(n)
    return [
        (rng.randrange(50), rng.randrange(30), rng.choice(RATING_SCALE), ts)
        for ts in range(n)
    ]


@pytest.mark.parametrize(
    ("rows", "seed", "percent"),
    [
        (random_ratings(3000), 1, 10),
        (random_ratings(8) * 333, 2, 10),
        (random_ratings(2000) + [(1, 1, 3.0, None)] * 1000, 3, 50),
        ([(1, 1, 2.0, ts) for ts in range(100)], 4, 7),
        ([(1, 1, 1.0, 1), (1, 1, 5.0, 1)], 1, 10),
        (random_ratings(1), 1, 10),
    ],
    ids=[
        "distinct",
        "only copies",
        "a third are copies",
        "one value",
        "two rows",
        "one row",
    ],
)
def test_holdout_matches_in_memory_reference(spark, rows, seed, percent):
    df = spark.createDataFrame(rows, SCHEMAS["ratings"]).repartition(5)
    with settings(spark, NO_COALESCING):
        split_df = split.draw_holdout(df, seed, percent / 100)
    assert_same_rows(split_df, sorted_holdout(rows, seed, percent))


@pytest.mark.parametrize(("constant", "value"), [("_CELLS", 2), ("_DRAW_DIGITS", 1)])
def test_holdout_is_exact_with_bucket_or_hash_collisions(
    spark, monkeypatch, constant, value
):
    monkeypatch.setattr(split, constant, value)
    rows = random_ratings(3000)
    split_df = split.draw_holdout(spark.createDataFrame(rows, SCHEMAS["ratings"]))
    assert_same_rows(split_df, sorted_holdout(rows, 1, 10))


def test_multiple_seeds_share_one_materialized_copy(spark):
    rows = random_ratings(2000) + [(1, 1, 3.0, None)] * 1000
    holdouts = split.draw_holdouts(
        spark.createDataFrame(rows, SCHEMAS["ratings"]), [3, 4, 5]
    )
    for seed, split_df in zip([3, 4, 5], holdouts):
        assert_same_rows(split_df, sorted_holdout(rows, seed, 10))
        assert set(split_df.inputFiles()) == set(holdouts[0].inputFiles())


def test_split_preserves_all_rows_and_excludes_cold_start_from_validation(spark):
    rows = random_ratings(300) + [(100 + i, 100 + i % 40, 3.0, i) for i in range(60)]
    result = split.split_rows(spark.createDataFrame(rows, SCHEMAS["ratings"]))
    train = result.train.collect()
    validation = result.validation.collect()

    assert_same_rows(train + validation, rows)
    assert validation and not result.cold.isEmpty()
    assert {row.user_id for row in validation} <= {row.user_id for row in train}
    assert {row.item_id for row in validation} <= {row.item_id for row in train}


@pytest.mark.parametrize("fraction", [0, 1, -0.1])
def test_holdout_rejects_invalid_fraction(spark, fraction):
    with pytest.raises(ValueError, match="fraction"):
        split.draw_holdout(
            spark.createDataFrame([], SCHEMAS["ratings"]), fraction=fraction
        )
