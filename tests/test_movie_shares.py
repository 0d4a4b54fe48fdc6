"""A hyperparameter sweep shuffles its rows once, regardless of movie count or user skew."""

from unittest.mock import Mock

import pytest

from halfstar.models import fitting, sweeps, trials
from halfstar.models.spec import ModelSpec
from halfstar.operators.skew import Salts
from tests.support import assert_same_rows


def _make_skewed_facts(session, n_rows: int):
    """Return facts with nulls in every key column and a fifth of the rows assigned to user 1."""
    return session.range(n_rows, numPartitions=2).selectExpr(
        "id AS ts",
        "IF(id % 5 = 0, 1, nullif(id div 40, 0)) AS user_id",
        "nullif(bigint(pmod(hash(id, 2), 200)), 0) AS item_id",
        "(1 + pmod(hash(id, 3), 10)) / 2D AS rating",
        "nullif(string(pmod(hash(id, 4), 3)), '0') AS genre",
        "nullif(pmod(hash(id, 5), 3), 0) AS release_year",
    )


def _count_shuffled_rows(spark, job_group: str) -> int:
    """Return the number of shuffle records written by a job group."""
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Long sessions soon evict skipped stages from the status store. Check no completed task is lost.
    executed_stages = [
        info
        for info in map(tracker.getStageInfo, stage_ids)
        if info and info.numCompletedTasks
    ]
    n_tasks = sum(store.job(job_id).numCompletedTasks() for job_id in job_ids)
    assert sum(info.numCompletedTasks for info in executed_stages) == n_tasks
    return sum(
        store.lastStageAttempt(info.stageId).shuffleWriteRecords()
        for info in executed_stages
    )


def test_rows_are_not_shuffled_when_movies_are_too_large_to_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(trials, "BLOCK_ROWS", 8000)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    facts = _make_skewed_facts(session, 20_000)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "ridge sweep")
    try:
        _, curve = sweeps.sweep_lambda(facts, facts, ModelSpec.ridge, [0, 2])
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

    assert 0 < _count_shuffled_rows(spark, "ridge sweep") < 2000
    family = fitting.fit_family(facts, [ModelSpec.ridge(0), ModelSpec.ridge(2)])
    assert_same_rows(curve.drop("is_best"), family.score(facts, lam=[0.0, 2.0]))


@pytest.mark.parametrize("is_trained", [True, False])
def test_salting_a_user_across_blocks_does_not_change_scores(
    spark, monkeypatch, is_trained
):
    facts = _make_skewed_facts(spark, 3000)
    hot_keys_df = spark.createDataFrame([(1, 4)], "user_id long, _n_salts int")
    monkeypatch.setattr(trials, "BLOCK_ROWS", 1000)
    monkeypatch.setattr(
        trials, "Salts", Mock(sample=lambda df, keys: Salts(keys, hot_keys_df))
    )
    train = facts.filter(f"ts % 7 > 0 AND ({is_trained} OR NOT user_id <=> 1)")
    validation = facts.filter("ts % 7 = 0")
    specs = [
        ModelSpec.ridge(3),
        ModelSpec.regularized(1),
        ModelSpec.plain()._replace(user=None),
    ]

    scores = trials.evaluate_models(train, validation, specs, no=range(3)).scores
    assert_same_rows(
        scores, fitting.fit_family(train, specs).score(validation, no=range(3))
    )
    assert scores.filter("n_missing > 0").count() == (0 if is_trained else 2)


def test_only_users_that_would_skew_a_block_stay_salted(spark):
    hot_keys_df = spark.createDataFrame(
        [(1, 2), (None, 16)], "user_id long, _n_salts int"
    )
    salts = Salts(["user_id"], hot_keys_df)
    assert_same_rows(salts.for_tasks(2).busy, [(None, 16)])
    assert_same_rows(salts.for_tasks(8).busy, hot_keys_df)
