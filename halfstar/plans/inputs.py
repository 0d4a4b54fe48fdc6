"""Input tables of a data directory, and the derived DataFrames that many jobs use."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from halfstar.concurrency import repartition_small_scan
from halfstar.operators.facts import (
    RATING_COLUMNS,
    build_facts,
    build_numbered_facts,
    build_numbered_catalog,
    filter_valid_ratings,
)
from halfstar.operators.merge import latest_movies
from halfstar.operators.split import Split, draw_holdout, split_rows
from halfstar.sources.dataset import read_input
from halfstar.sources.scratch import store


@dataclass(frozen=True)
class Inputs:
    """Per-job access to the tables in `data_dir`. No state is shared between jobs."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read an input table as stored."""
        return read_input(self.spark, self.data_dir, name)

    @cached_property
    def movies(self) -> DataFrame:
        """The movie catalog."""
        return self.table("movies")

    @cached_property
    def ratings(self) -> DataFrame:
        """The valid rows of the rating history."""
        return filter_valid_ratings(self.table("ratings"))

    @cached_property
    def events(self) -> DataFrame:
        """The valid rows of the rating feed, including redelivered duplicates."""
        return filter_valid_ratings(self.table("rating_feed"))

    @cached_property
    def delivered_movies(self) -> DataFrame:
        """The latest record for each movie in the raw catalog files."""
        return latest_movies(self.table("movie_lines"), ["file_name", "line_no"])

    def facts(self, split_genres: bool = True) -> DataFrame:
        """Build the fact rows without titles, for single-pass use."""
        return build_facts(
            repartition_small_scan(self.ratings),
            self.movies,
            split_genres,
            titles=False,
        )

    def numbered_facts(self) -> DataFrame:
        """Build the fact rows in the `facts` table schema, with titles and `genre_no`."""
        return build_numbered_facts(
            repartition_small_scan(self.ratings), build_numbered_catalog(self.movies)
        )

    def stored_facts(self) -> DataFrame:
        """Materialize the fact rows without titles, so repeated passes don't rerun the join."""
        return store(self.facts())

    def split(self, split_genres: bool = True) -> Split:
        """Return the standard train/validation split of the fact rows."""
        return split_rows(self.facts(split_genres))

    def holdout(self) -> tuple[DataFrame, DataFrame]:
        """Split unexploded ratings into a training set and a 10% holdout with cold-start rows."""
        flagged = draw_holdout(repartition_small_scan(self.ratings))
        train = flagged.filter("NOT held_out")
        held_out = flagged.filter("held_out")
        return train.select(*RATING_COLUMNS), held_out.select(*RATING_COLUMNS)
