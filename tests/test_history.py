"""Rating history needs one shuffle per level (global, item, user) for any keys and timestamps."""

import numpy as np

from halfstar.operators.history import with_history
from halfstar.sources.dataset import SCHEMAS
from tests.support import assert_same_rows, get_physical_plan


def test_skewed_keys_and_timestamps_get_full_history_in_three_shuffles(spark):
    rng, n = np.random.default_rng(0), 3000
    users, items, timestamps = (
        np.where(rng.uniform(size=n) < 0.4, 7, rng.integers(0, upper_bound, n))
        for upper_bound in (300, 100, 900)
    )
    timestamps[:2], rating_values = [-(2**63), 2**63 - 1], rng.integers(1, 11, n) / 2
    has_ts_mask = np.arange(n) % 50 != 49
    expected = []
    for user, item, rating, ts, has_ts in zip(
        users, items, rating_values, timestamps.tolist(), has_ts_mask
    ):
        prior_mask = has_ts_mask & (timestamps < ts) & has_ts
        item_mask, user_mask = prior_mask & (items == item), prior_mask & (
            users == user
        )
        global_stats, item_stats, user_stats = (
            (mask.sum(), rating_values[mask].mean() if mask.any() else None)
            for mask in (prior_mask, item_mask, user_mask)
        )
        n_recent = (item_mask & (timestamps >= ts - 40)).sum()
        last_ts = max(timestamps[user_mask], default=None)
        row = int(user), int(item), float(rating), ts if has_ts else None
        expected.append(
            (*row, *global_stats, *item_stats, n_recent, *user_stats, last_ts)
        )

    ratings = spark.createDataFrame([row[:4] for row in expected], SCHEMAS["ratings"])
    features = with_history(ratings, recent_seconds=40)
    assert get_physical_plan(features).count("hashpartitioning") == 3
    assert_same_rows(features, expected)
