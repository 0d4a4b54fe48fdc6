"""Tests that candidate fifth effects are aggregated exactly, with bounded partition sizes."""

import re

from halfstar.models import diagnostics
from halfstar.models.fitting import fit
from halfstar.models.spec import ModelSpec
from halfstar.operators import lookup
from tests.support import assert_same_rows, get_physical_plan


def test_user_keys_are_aggregated_in_bounded_partitions(spark, monkeypatch):
    facts = spark.range(1200, numPartitions=1).selectExpr(
        "id % 600 AS user_id",
        "0L AS item_id",
        "IF(id < 600, 1D, 5D) AS rating",
        "IF(id < 600, -1L, 0L) AS ts",
        "'Drama' AS genre",
    )
    model = fit(facts, ModelSpec.item_user())
    plans = []
    original_freeze = diagnostics.freeze

    def spy_on_freeze(df):
        if df.sparkSession is spark:
            plans.append(get_physical_plan(df))
        return original_freeze(df)

    monkeypatch.setattr(lookup, "_GATHERED_ROWS_PER_TASK", 100)
    monkeypatch.setattr(diagnostics, "freeze", spy_on_freeze)
    expected = [
        ("user_genre", 600, 2.0, 2.0),
        ("week", 2, 2.0, 2 * 5 / 605),
        ("user_day", 1200, 2.0, 2 * 5 / 6),
    ]
    assert_same_rows(diagnostics.fifth_effect_gains(model, facts, facts), expected)
    assert re.search(
        r"hashpartitioning\(user_id#\w+, 12\), REPARTITION_BY_NUM", plans[0]
    )
