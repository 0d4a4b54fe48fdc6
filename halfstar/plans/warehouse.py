"""Jobs that build, validate and update the stored ratings, catalog and fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from halfstar.functions.catalog import decade
from halfstar.functions.ratings import mean_rating, std_rating
from halfstar.operators import merge, quality
from halfstar.operators.changes import sync_aggregates, diff_versions
from halfstar.operators.facts import (
    FACT_COLUMNS,
    explode_genres,
    filter_invalid_ratings,
)
from halfstar.operators.lookup import attach, build_keyed_table
from halfstar.plans.inputs import Inputs
from halfstar.sources.delimited import get_rejected_movies
from halfstar.sources.tables import Outputs, VersionedTable

_RATING_SUMS = {"total": "rating", "total_sq": "rating * rating"}


def build_fact_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per valid rating and genre to `facts`, and rejects to `unusable_ratings`."""
    inputs = Inputs(spark, data_dir)
    tables = {
        "facts": inputs.numbered_facts(),
        "unusable_ratings": filter_invalid_ratings(inputs.table("ratings")),
    }
    return Outputs(spark, output_dir).write_all(tables)["facts"].select(*FACT_COLUMNS)


def movie_genre_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the catalog to one row per movie and genre label, with release year and decade."""
    movie_genres = explode_genres(Inputs(spark, data_dir).movies).drop("title")
    return movie_genres.withColumn("decade", decade(col("release_year")))


def rating_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls, off-scale values, unknown movies and duplicates in the rating history."""
    inputs = Inputs(spark, data_dir)
    return quality.rating_report(inputs.table("ratings"), inputs.movies)


def catalog_quality_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report catalog entries that distort statistics, with the number of ratings each affects."""
    inputs = Inputs(spark, data_dir)
    return quality.catalog_issues(inputs.movies, inputs.ratings)


def genre_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spelling variants of more common genre labels, with their movie and rating counts."""
    inputs = Inputs(spark, data_dir)
    return quality.genre_variants(inputs.movies, inputs.ratings)


def upsert_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into `latest_ratings`, which holds the latest rating per user and movie.

    The table is initialized from the rating history if it doesn't exist.
    """
    inputs = Inputs(spark, data_dir)
    table = Outputs(spark, output_dir).table("latest_ratings")
    table.read_or_create(
        lambda: merge.latest_ratings(inputs.ratings), cluster_by=merge.PAIR_KEYS
    )
    return merge.upsert_events(table, inputs.events).drop("event_id")


def rating_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, since: int = 1
) -> DataFrame:
    """Publish the feed as a version of `published_ratings` and return the inserts and updates.

    Version 1 holds the latest historical rating per user and movie. Every pair that differs from
    version `since` is returned with its `change` type and its old and new rating and timestamp.
    """
    inputs = Inputs(spark, data_dir)
    table = _published_ratings(inputs, Outputs(spark, output_dir))
    merge.apply_events(table, inputs.events)
    old_columns = "old.rating AS old_rating", "old.ts AS old_ts"
    changes = diff_versions(table, merge.PAIR_KEYS, since)
    return changes.selectExpr(
        *merge.PAIR_KEYS, "change", *old_columns, "new.rating", "new.ts"
    )


def maintain_movie_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each movie's rating count, mean and stddev, using each user's latest rating.

    The feed is merged into `published_ratings`, then the sums in `movie_totals` are updated
    incrementally from the version diff. Readers of either table keep the snapshot they opened.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    ratings = _published_ratings(inputs, outputs)
    totals = outputs.versioned("movie_totals")
    # Every ratings version needs totals, including the first and any left by an interrupted run.
    sync_aggregates(ratings, totals, ["item_id"], _RATING_SUMS)
    merge.apply_events(ratings, inputs.events)
    current_totals = sync_aggregates(ratings, totals, ["item_id"], _RATING_SUMS)
    return current_totals.select("item_id", "n", mean_rating(), std_rating())


def upsert_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming catalog files into `catalog`, which is initialized from the stored movies.

    Lines without a valid ID are written to `rejected_movie_lines`.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    existing_catalog = outputs.table("catalog").read_or_create(lambda: inputs.movies)
    tables = {
        "catalog": merge.merge_catalog(existing_catalog, inputs.delivered_movies),
        "rejected_movie_lines": get_rejected_movies(inputs.table("movie_lines")),
    }
    return outputs.write_all(tables)["catalog"]


def refresh_fact_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the `facts` rows of movies inserted or updated by incoming catalog files.

    The table is initialized from the stored catalog if it doesn't exist. `refreshed` flags movies
    whose entry differs from that catalog, regardless of earlier runs. The movies rebuilt by this
    run are written to `rebuilt_movies`.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    table = outputs.table("facts")
    table.read_or_create(inputs.numbered_facts, cluster_by=["item_id"])
    outputs.write(
        "rebuilt_movies", merge.refresh_facts(table, inputs.delivered_movies).frame
    )
    catalog = merge.merge_catalog(inputs.movies, inputs.delivered_movies)
    changed_movies = catalog.filter("outcome != 'kept'").selectExpr(
        "item_id", "true AS refreshed"
    )
    flagged_facts = attach(table.read(), build_keyed_table(changed_movies, "item_id"))
    return flagged_facts.select(*FACT_COLUMNS, "refreshed").fillna(False)


def _published_ratings(inputs: Inputs, outputs: Outputs) -> VersionedTable:
    table = outputs.versioned("published_ratings")
    table.read_or_create(
        lambda: merge.latest_ratings(inputs.ratings), cluster_by=merge.PAIR_KEYS
    )
    return table
