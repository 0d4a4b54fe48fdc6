"""Tests that splits shuffle only candidate cold-start holdout rows, for any number of cold keys."""

import pytest

from halfstar.operators import lookup
from halfstar.operators.split import find_cold_rows, mark_splits
from tests.support import assert_same_rows


@pytest.fixture
def session(spark):
    """Return a session in which more than 153 cold keys exceed the broadcast threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    return session


@pytest.fixture
def moved(session, monkeypatch):
    """Record the input row count of each salted shuffle join."""
    row_counts = []
    original_join = lookup._salted_join

    def spy_on_join(df, *args):
        if df.sparkSession is session:
            row_counts.append(df.count())
        return original_join(df, *args)

    monkeypatch.setattr(lookup, "_salted_join", spy_on_join)
    return row_counts


@pytest.mark.parametrize("n_cold_items", [20, 200])
def test_warm_rows_skip_shuffle_when_cold_keys_exceed_broadcast_limit(
    session, moved, n_cold_items
):
    df = session.range(10_000, numPartitions=2).selectExpr(
        "id AS ts",
        "id < 5000 AS held_out",
        "id < 200 AS cold_user",
        f"id >= 190 AND id < 190 + {n_cold_items} AS cold_item",
        "IF(cold_user, nullif(-id, 0), id % 50) AS user_id",
        "IF(cold_item, nullif(-id, -205), id % 70) AS item_id",
    )
    split = find_cold_rows(df.drop("cold_user", "cold_item"))

    assert_same_rows(
        split.held_out, df.filter("held_out").select(*split.held_out.columns)
    )
    assert 200 <= max(moved) < 1000


def test_warm_rows_skip_shuffle_with_multiple_seeds(spark, session, moved):
    prefiltered_splits, broadcast_splits = (
        mark_splits(
            spark_session.range(20_000, numPartitions=2).selectExpr(
                "IF(id < 1500, -1 - id, id % 50) AS user_id",
                "id % 70 AS item_id",
                "(1 + pmod(hash(id), 10)) / 2D AS rating",
                "id AS ts",
            ),
            seeds=[1, 2],
        )
        for spark_session in (session, spark)
    )

    assert_same_rows(prefiltered_splits, broadcast_splits)
    assert 200 <= max(moved) < 1000
