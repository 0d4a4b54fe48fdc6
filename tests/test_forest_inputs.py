"""Random forest training examples need one shuffle per join key and use low-cardinality values."""

from collections import Counter

import pytest
from halfstar.operators.lookup import attach, build_keyed_table


@pytest.mark.parametrize("null_is_listed", [False, True])
def test_lookups_on_the_same_join_key_share_a_shuffle(
    shuffling_spark, capsys, null_is_listed
):
    df = shuffling_spark.range(5000).selectExpr(
        "nullif(IF(id % 2 = 0, 7, id % 100), 1) AS a"
    )
    keys_df = shuffling_spark.range(50)
    x_lookup = build_keyed_table(keys_df.selectExpr("id AS a", "id AS x"), "a")
    y_lookup = build_keyed_table(
        keys_df.selectExpr(f"IF({null_is_listed}, nullif(id, 1), id) a", "-id y"), "a"
    )
    joined_df = attach(df, x_lookup, y_lookup).select("a", "x", "y")
    joined_df.explain()

    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 3
    null_key_lookup = {None: -1 if null_is_listed else None}
    join_keys = [row.a for row in df.collect()]
    expected = [
        (a, a, -a) if a in range(50) else (a, None, null_key_lookup.get(a))
        for a in join_keys
    ]
    assert Counter(map(tuple, joined_df.collect())) == Counter(expected)
