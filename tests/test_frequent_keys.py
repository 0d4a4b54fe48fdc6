"""Joining a table that is too large to broadcast shuffles only the rows with infrequent keys."""

from collections import Counter

import pytest

from halfstar.operators import lookup
from halfstar.operators.lookup import attach, build_keyed_table


@pytest.mark.parametrize("null_is_listed", [False, True])
def test_rows_with_frequent_keys_are_not_shuffled(spark, monkeypatch, null_is_listed):
    session = spark.newSession()
    shuffled_dfs = []
    original_join = lookup._salted_join
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2kb")

    def join_spy(salted_df, *args):
        if salted_df.sparkSession is session:
            shuffled_dfs.append(salted_df)
        return original_join(salted_df, *args)

    monkeypatch.setattr(lookup, "_salted_join", join_spy)
    df = session.range(20_000).selectExpr(
        "IF(id % 23 = 0, NULL, IF(id % 17 = 0, id, id % 20 - 2)) AS a",
        "IF(id % 19 = 0, id, id % 7) AS b",
    )
    dup_keys_df = session.range(2000).selectExpr(
        f"IF({null_is_listed} AND id = 0, NULL, id div 2) AS a", "string(id) AS x"
    )
    unique_keys_df = session.range(2000).selectExpr("id AS b", "-id AS y")
    joined_df = attach(
        df, build_keyed_table(dup_keys_df, "a"), build_keyed_table(unique_keys_df, "b")
    ).select("a", "b", "x", "y")
    expected_df = df.join(dup_keys_df, df.a.eqNullSafe(dup_keys_df.a), "left").drop(
        dup_keys_df.a
    )
    expected_df = expected_df.join(unique_keys_df, "b", "left").select(
        joined_df.columns
    )

    assert Counter(joined_df.collect()) == Counter(expected_df.collect())
    assert shuffled_dfs[0].count() < 20_000 / 5


def test_anti_join_with_large_table_does_not_shuffle_unmatched_rows(spark, monkeypatch):
    session = spark.newSession()
    shuffled_dfs = []
    original_join = lookup._salted_join
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2kb")

    def join_spy(salted_df, *args):
        if salted_df.sparkSession is session:
            shuffled_dfs.append(salted_df)
        return original_join(salted_df, *args)

    monkeypatch.setattr(lookup, "_salted_join", join_spy)
    df = session.range(20_000).selectExpr("nullif(id div 100, 0) AS a", "id % 100 AS b")
    table = build_keyed_table(df.filter("b % 10 = 0"), "a", "b")
    expected = [(i // 100 or None, i % 100) for i in range(20_000) if i % 10]

    assert Counter(map(tuple, lookup.anti_join(df, table).collect())) == Counter(
        expected
    )
    assert shuffled_dfs[0].count() < 20_000 / 5
