"""Test streaming jobs with out-of-order events, small micro-batches, interruptions and restarts."""

import os
import random
from pathlib import Path

import pytest

from halfstar.models.fitting import fit
from halfstar.models.spec import ModelSpec
from halfstar.plans import streams, streams_sql
from halfstar.plans.ingestion_sql import REJECTED_RATING_LINES
from halfstar.plans.inputs import Inputs
from halfstar.plans.inputs_sql import EVENTS
from halfstar.sources.dataset import stream_input
from halfstar.sources.tables import Outputs
from halfstar.streaming import feed
from halfstar.streaming.sinks import Batch
from tests import small_tables
from tests.support import assert_matches_sql, connect_duckdb, stopping_before_write


def history_model(inputs: Inputs):
    return fit(inputs.ratings, ModelSpec.item_user())


VIEWS = {
    feed.LatestRatings: (lambda inputs: (), streams_sql.LATEST_RATINGS),
    feed.DailyGenreStats: (
        lambda inputs: (inputs.movies,),
        streams_sql.DAILY_GENRE_STATS,
    ),
    feed.ItemEffects: (lambda inputs: (), streams_sql.ITEM_EFFECTS),
    feed.UserEffects: (
        lambda inputs: (history_model(inputs),),
        streams_sql.USER_EFFECTS,
    ),
    feed.DailyErrors: (
        lambda inputs: (history_model(inputs),),
        streams_sql.DAILY_ERRORS,
    ),
}


def write_feed_files(data_dir: Path, *parts: int) -> None:
    """Randomly split the edge-case feed into four files and write the requested ones."""
    events = small_tables.edge_case_tables()["rating_feed"]
    random.Random(1).shuffle(events)
    feed_dir = data_dir / "rating_feed.parquet"
    feed_dir.mkdir(exist_ok=True)
    for part in parts:
        small_tables.write_file(
            feed_dir / f"{part}.parquet", "rating_feed", events[part::4]
        )
    if 3 in parts:
        # Simulate a file that is moved into place and keeps its old modification time.
        os.utime(feed_dir / "3.parquet", (1000, 1000))


@pytest.mark.parametrize("view_type", VIEWS)
def test_view_is_correct_after_restart(spark, odd_dir, tmp_path, view_type):
    build_args, expected = VIEWS[view_type]
    view = view_type(
        Outputs(spark, str(tmp_path / "out")), *build_args(Inputs(spark, odd_dir))
    )

    def run_stream() -> None:
        stream = stream_input(spark, str(tmp_path), "rating_feed", files_per_batch=1)
        view.start(stream).awaitTermination()

    assert view.read().isEmpty()
    write_feed_files(tmp_path, 0, 1)
    with stopping_before_write(view.outputs.table(view.name), earlier_writes=1):
        run_stream()
    assert not view.read().isEmpty()
    write_feed_files(tmp_path, 2, 3)
    run_stream()

    output_df = spark.read.parquet(str(tmp_path / "out" / view.name))
    assert_matches_sql(output_df, connect_duckdb(odd_dir), expected)


def test_events_are_scored_once_when_a_batch_is_replayed(
    shuffling_spark, odd_dir, tmp_path
):
    outputs = Outputs(shuffling_spark, str(tmp_path / "out"))
    view = feed.DailyErrors(outputs, history_model(Inputs(shuffling_spark, odd_dir)))
    write_feed_files(tmp_path, 0, 1, 2, 3)
    stream = stream_input(
        shuffling_spark, str(tmp_path), "rating_feed", files_per_batch=2
    )
    with stopping_before_write(view.outputs.table(view.name), earlier_writes=1):
        view.catch_up(stream)

    connection = connect_duckdb(odd_dir)
    assert_matches_sql(view.catch_up(stream), connection, streams_sql.DAILY_ERRORS)
    scored_df = (
        outputs.table("scored_events")
        .read()
        .filter("pred IS NOT NULL")
        .select("event_id")
    )
    assert_matches_sql(
        scored_df, connection, f"WITH {EVENTS} SELECT event_id FROM events_once"
    )


def test_heavily_duplicated_event_is_deduplicated_before_the_shuffle(spark, tmp_path):
    events = [small_tables.make_event(1, 1, 1, 4.0, 0)] * 25_000 + [
        small_tables.make_event(2, 1, 1, 3.0, 0)
    ]
    data_dir = small_tables.write(tmp_path, rating_feed=events)
    view = feed.ItemEffects(Outputs(spark, str(tmp_path / "out")))
    query = view.start(stream_input(spark, data_dir, "rating_feed"))
    query.awaitTermination()

    assert view.read().select("n", "mu").collect() == [(2, 3.5)]
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 10
    )


def test_summary_skips_already_committed_batch(spark, tmp_path):
    summary = feed.ItemEffects.summary
    table = Outputs(spark, str(tmp_path)).table("totals")
    batch_df = spark.createDataFrame([(1, 1, 4.0)], summary.schema)
    for batch_id in (0, 0, 1, 1, 2, 2):
        merged = summary.add(table, batch_df, Batch("feed", batch_id))
        assert (
            merged.frame.collect()
            == table.read().collect()
            == [(1, batch_id + 1, 4 * batch_id + 4)]
        )
    with pytest.raises(RuntimeError, match="progress was lost"):
        summary.add(table, batch_df, Batch("feed", 0))


def test_lines_that_arrive_after_the_first_run_are_loaded(spark, odd_dir, tmp_path):
    tables = small_tables.edge_case_tables()
    output_dir = str(tmp_path / "out")
    for lines in (tables["rating_lines"][::3], tables["rating_lines"]):
        data_dir = small_tables.write(
            tmp_path, rating_lines=lines, movies=tables["movies"]
        )
        facts = streams.stream_ingest_rating_files(spark, data_dir, output_dir)

    assert_matches_sql(facts, connect_duckdb(odd_dir), streams_sql.LOADED_FACTS)
    rejected_df = spark.read.parquet(f"{output_dir}/rejected_rating_lines")
    assert_matches_sql(rejected_df, connect_duckdb(odd_dir), REJECTED_RATING_LINES)


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (streams.stream_ingest_rating_files, streams_sql.LOADED_FACTS),
        (streams.stream_user_effects, streams_sql.USER_EFFECTS),
    ],
    ids=["files", "feed"],
)
def test_rerunning_a_job_is_idempotent(spark, odd_dir, tmp_path, job, expected):
    job(spark, odd_dir, str(tmp_path))
    assert_matches_sql(
        job(spark, odd_dir, str(tmp_path)), connect_duckdb(odd_dir), expected
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
