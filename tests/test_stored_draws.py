"""A materialized split retains few sampling hashes, and the holdout is exact for any cutoff."""

import hashlib
import math
from collections import Counter

import pytest

from halfstar.operators import split

N_ROWS = 40_000


@pytest.mark.parametrize(("n_copies", "n_stores"), [(0, 1), (20_000, 2)])
def test_only_hashes_near_the_cutoff_are_materialized(
    spark, monkeypatch, n_copies, n_stores
):
    session = spark.newSession()
    materialized_dfs = []
    original_store = split.store

    def store_spy(df):
        materialized_df = original_store(df)
        if df.sparkSession is session:
            materialized_dfs.append(materialized_df)
        return materialized_df

    monkeypatch.setattr(split, "store", store_spy)
    timestamps = [*range(N_ROWS), *[0] * n_copies]
    ratings = session.range(len(timestamps), numPartitions=2).selectExpr(
        "1L AS user_id",
        "2L AS item_id",
        "3D AS rating",
        f"IF(id < {N_ROWS}, id, 0) AS ts",
    )
    held_out = split.draw_holdout(ratings, seed=2).filter("held_out").collect()

    timestamps.sort(key=lambda ts: hashlib.md5(f"2:1:2:6:{ts}".encode()).hexdigest())
    assert Counter(row.ts for row in held_out) == Counter(
        timestamps[: math.ceil(len(timestamps) / 10)]
    )
    assert materialized_dfs[0].select("_draw_0").distinct().count() < N_ROWS / 30
    assert len(materialized_dfs) == n_stores
