"""Test running totals, history and the k-core on hot keys, window boundaries and long chains."""

import random
from itertools import accumulate, product
from unittest.mock import Mock

import pytest

from halfstar.operators import dense_core
from halfstar.plans import modelling, preparation, preparation_sql
from halfstar.plans.inputs import Inputs
from tests import small_tables
from tests.small_tables import LARGEST, SMALLEST
from tests.support import assert_matches_sql, assert_same_rows, connect_duckdb


@pytest.fixture(scope="module")
def ranged_spark(spark):
    """Return a session that splits even small tables into many range partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (preparation.point_in_time_features, preparation_sql.RATING_FEATURES),
        (preparation.audit_user_accounts, preparation_sql.ACCOUNT_AUDIT),
    ],
    ids=["features", "audit"],
)
def test_timestamps_at_window_boundaries_and_type_limits(
    ranged_spark, tmp_path, job, expected
):
    choose = random.Random(1).choice
    timestamps = [
        None,
        0,
        1,
        3599,
        3600,
        2_592_000,
        2_592_001,
        SMALLEST,
        LARGEST - 1,
        LARGEST,
    ]
    rows = [
        (choose([0, i % 25]), choose([0, i % 7]), i % 9 / 2, choose(timestamps))
        for i in range(300)
    ]
    data_dir = small_tables.write(tmp_path, ratings=rows)
    assert_matches_sql(job(ranged_spark, data_dir), connect_duckdb(data_dir), expected)


def make_banded_ratings(start_id: int, n_users: int, is_ring: bool) -> list[tuple]:
    """Give each user 20 consecutive movies. Unless `is_ring`, pruning cascades from both ends."""
    pairs = (
        (user, user + offset) for user, offset in product(range(n_users), range(20))
    )
    return [
        (start_id + u, start_id + (i % n_users if is_ring else i), 3.0, None)
        for u, i in pairs
    ]


def test_long_pruning_cascade_converges_in_few_iterations(spark, tmp_path, monkeypatch):
    ring = make_banded_ratings(0, 50, is_ring=True)
    chain = make_banded_ratings(100, 3000, is_ring=False)
    data_dir = small_tables.write(tmp_path, ratings=ring + ring[:5] + chain)
    monkeypatch.setattr(dense_core, "_peel", peel_spy := Mock(wraps=dense_core._peel))
    core = preparation.dense_rating_core(spark, data_dir)
    assert_same_rows(core, [(*row, 20, 20) for row in ring + ring[:5]])
    assert peel_spy.call_count == 1


def test_dense_core_is_independent_of_partitioning(shuffling_spark, sample_dir):
    core = dense_core.dense_core(
        Inputs(shuffling_spark, sample_dir).ratings, task_pairs=300
    )
    assert not core.isEmpty()
    assert_matches_sql(core, connect_duckdb(sample_dir), preparation_sql.DENSE_CORE)


def test_dense_core_writes_a_valid_data_dir_and_is_idempotent(
    spark, sample_dir, tmp_path
):
    core = preparation.dense_rating_core(spark, sample_dir, str(tmp_path))
    assert_same_rows(preparation.dense_rating_core(spark, str(tmp_path)), core)
    effects = modelling.regularized_effects(spark, str(tmp_path)).filter(
        "effect = 'user'"
    )
    assert effects.count() == core.select("user_id").distinct().count()
