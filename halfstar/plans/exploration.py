"""Exploratory analysis jobs that profile the ratings and build tables for report charts."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import profile, sketches
from halfstar.plans.inputs import Inputs
from halfstar.sources.tables import Outputs


def profile_training_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise the training set by size, genre, decade and most rated titles.

    Writes the `summary`, a `preview`, the `item_activity` and `user_activity` histograms, and
    the `genres` and `decades` chart tables.
    """
    inputs = Inputs(spark, data_dir)
    tables = profile.profile_tables(inputs.split().train, inputs.movies)
    return Outputs(spark, output_dir).write_all(tables)["summary"]


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first six training rows, sorted by value so that the result is deterministic."""
    inputs = Inputs(spark, data_dir)
    return profile.preview(inputs.split().train, inputs.movies)


def activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings, fact rows and distinct users per movie, and likewise movies per user."""
    inputs = Inputs(spark, data_dir)
    return profile.activity(inputs.ratings, inputs.movies)


def title_popularity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all titles by descending fact row count."""
    return profile.rank_titles(_movie_totals(spark, data_dir))


def rating_matrix_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating, user, movie and user-movie pair counts, with density, mean and spread."""
    return profile.matrix_summary(Inputs(spark, data_dir).ratings)


def rarely_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue movies with at most one rating."""
    inputs = Inputs(spark, data_dir)
    return profile.rarely_rated(inputs.ratings, inputs.movies)


def item_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of fact rows per movie, with 30 logarithmic bins."""
    counts = profile.roll_up_totals(_movie_totals(spark, data_dir), "item_id")
    return profile.activity_histogram(counts, "n_items")


def user_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of fact rows per user, with 30 logarithmic bins."""
    inputs = Inputs(spark, data_dir)
    counts = profile.user_row_counts(inputs.ratings, inputs.movies)
    return profile.activity_histogram(counts, "n_users")


def genre_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, spread and error band per genre, ranked by count."""
    return profile.genre_chart(_movie_totals(spark, data_dir))


def genre_combination_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, spread and error band per genre combination with enough support."""
    totals = _movie_totals(spark, data_dir, split_genres=False)
    return profile.supported_genre_chart(totals).withColumnRenamed("genre", "genres")


def decade_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, spread and error band per release decade, ranked by count."""
    return profile.decade_chart(_movie_totals(spark, data_dir))


def rating_spread_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much more mean ratings vary for rarely rated movies, to motivate shrinkage."""
    return profile.spread_by_popularity(Inputs(spark, data_dir).ratings)


def user_genre_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user's genre ratings with their overall mean and find their favourite genre."""
    return profile.genre_preferences(Inputs(spark, data_dir).facts())


def approx_audience_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users and movies per genre and release decade."""
    return sketches.audience_sizes(Inputs(spark, data_dir).facts())


def approx_most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies with more than 0.2% of all ratings without computing a count for every movie."""
    return sketches.heavy_hitter_movies(Inputs(spark, data_dir).ratings)


def approx_user_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stratify users by mean rating, using approximate quartiles across all users."""
    return sketches.user_strata(Inputs(spark, data_dir).ratings)


def _movie_totals(
    spark: SparkSession, data_dir: str, split_genres: bool = True
) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return profile.movie_totals(inputs.ratings, inputs.movies, split_genres)
