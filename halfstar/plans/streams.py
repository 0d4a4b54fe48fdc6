"""Streaming jobs that process all available input and return the table they maintain.

When rerun with the same `output_dir`, each job resumes where it left off.
"""

from threading import Event

from pyspark.sql import DataFrame, SparkSession

from halfstar.plans.inputs import Inputs
from halfstar.plans.prediction import history_model
from halfstar.sources import files
from halfstar.sources.dataset import stream_input
from halfstar.sources.scratch import scratch_scope
from halfstar.sources.tables import Outputs
from halfstar.streaming import feed
from halfstar.streaming.rating_files import RatingLoader


def stream_ingest_rating_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and enrich incoming rating lines, and append each to `facts` exactly once.

    Lines arrive as '::'-delimited text files in the `rating_files` directory, or as new files in
    the `rating_lines` table. Only one of the two sources is required. Each run reads only new or
    modified files.
    """
    loader = RatingLoader(Outputs(spark, output_dir), Inputs(spark, data_dir).movies)
    names = {"text": "rating_files", "parquet": "rating_lines.parquet"}
    sources = {fmt: files.join(data_dir, name) for fmt, name in names.items()}
    existing_sources = {
        fmt: path for fmt, path in sources.items() if files.exists(spark, path)
    }
    if not existing_sources:
        raise FileNotFoundError(
            f"{data_dir} has neither {' nor '.join(names.values())}"
        )
    for fmt, path in existing_sources.items():
        loader.announce(path, fmt)
    loader.catch_up()
    return loader.facts()


def stream_rating_folder(
    spark: SparkSession,
    inbox_dir: str,
    data_dir: str,
    output_dir: str | None = None,
    seconds: float | None = None,
    settle_seconds: float = 0,
    stop: Event | None = None,
) -> DataFrame:
    """Load the text files in `inbox_dir` into `facts` and return per-file load statistics.

    If `seconds` is given, poll at that interval until `stop` is set. `data_dir` provides `movies`.
    For files written in place, `settle_seconds` should exceed the writer's longest pause.
    """
    outputs = Outputs(spark, output_dir)
    stop = stop or Event()
    while True:
        loader = RatingLoader(outputs, Inputs(spark, data_dir).movies)
        with scratch_scope(spark):
            loader.announce(inbox_dir, "text", settle_seconds=settle_seconds)
            loader.catch_up()
        if seconds is None or stop.wait(seconds):
            return loader.delivered_files()


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest feed rating per user and movie; stale events never overwrite it."""
    return _refresh_view(feed.LatestRatings(Outputs(spark, output_dir)), data_dir)


def stream_daily_genre_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the feed's rating count, mean and stddev per genre and day, including late data."""
    movies = Inputs(spark, data_dir).movies
    return _refresh_view(
        feed.DailyGenreStats(Outputs(spark, output_dir), movies), data_dir
    )


def stream_item_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the feed's global mean rating and each movie's effect relative to it."""
    return _refresh_view(feed.ItemEffects(Outputs(spark, output_dir)), data_dir)


def stream_user_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the effects of new and existing users from the feed, holding movie effects fixed."""
    outputs = Outputs(spark, output_dir)
    model = history_model(Inputs(spark, data_dir), outputs)
    return _refresh_view(feed.UserEffects(outputs, model), data_dir)


def stream_daily_rmse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming ratings with the model fitted on historical data, and track daily error."""
    outputs = Outputs(spark, output_dir)
    model = history_model(Inputs(spark, data_dir), outputs)
    return _refresh_view(feed.DailyErrors(outputs, model), data_dir)


def _refresh_view(view: feed.FeedView, data_dir: str) -> DataFrame:
    return view.catch_up(stream_input(view.outputs.spark, data_dir, "rating_feed"))
