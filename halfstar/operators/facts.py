"""Build the fact table: ratings enriched with movie title, genre and release year."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, posexplode_outer

from halfstar.functions.catalog import genre_pieces, release_year
from halfstar.functions.ratings import is_valid_rating, invalid_reason
from halfstar.operators.lookup import KeyedTable, attach, build_keyed_table
from halfstar.sources.dataset import SCHEMAS

RATING_COLUMNS = ("user_id", "item_id", "rating", "ts")
FACT_COLUMNS = (*RATING_COLUMNS, "title", "genre", "release_year")
FACT_SCHEMA = f"{SCHEMAS['ratings']}, title string, genre string, release_year int"


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return rows with a user ID, a movie ID and a rating on the scale. Duplicates are kept."""
    return ratings.filter(is_valid_rating())


def filter_invalid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rows rejected by `filter_valid_ratings`, with a `reason` column."""
    return ratings.withColumn("reason", invalid_reason()).filter(
        col("reason").isNotNull()
    )


def explode_genres(movies: DataFrame) -> DataFrame:
    """Return one row per movie and genre, numbered from 1. Null genres yield one null label."""
    exploded = movies.select(
        "item_id",
        "title",
        release_year().alias("release_year"),
        posexplode_outer(genre_pieces()).alias("offset", "genre"),
    )
    genre_no = expr("coalesce(offset, 0) + 1 AS genre_no")
    return exploded.select("item_id", "title", genre_no, "genre", "release_year")


def movie_attributes(
    movies: DataFrame, split_genres: bool = True, titles: bool = True
) -> DataFrame:
    """Return the movie attributes that `build_facts` joins onto each rating.

    Without `split_genres` the whole genres string is one label, so the join does not fan out.
    Models don't need `titles`, which account for most of the catalog's size.
    """
    if split_genres:
        attributes = explode_genres(movies)
    else:
        attributes = movies.withColumns(
            {"genre": col("genres"), "release_year": release_year()}
        )
    return attributes.select(
        "item_id", *(["title"] if titles else []), "genre", "release_year"
    )


def build_catalog_lookup(
    movies: DataFrame, split_genres: bool = True, titles: bool = True
) -> KeyedTable:
    """Build a `movie_attributes` lookup table, computed once and reusable across `enrich` calls."""
    return build_keyed_table(movie_attributes(movies, split_genres, titles), "item_id")


def build_numbered_catalog(movies: DataFrame) -> KeyedTable:
    """Build a catalog lookup table that includes `genre_no`, for `build_numbered_facts`."""
    movie_genres = explode_genres(movies).select(
        "item_id", "title", "genre", "release_year", "genre_no"
    )
    return build_keyed_table(movie_genres, "item_id")


def enrich(ratings: DataFrame, catalog: KeyedTable) -> DataFrame:
    """Left join ratings to the catalog. An unmatched rating yields one row with null attributes."""
    attribute_columns = [
        column for column in catalog.frame.columns if column != "item_id"
    ]
    return attach(ratings, catalog).select(*ratings.columns, *attribute_columns)


def build_facts(
    ratings: DataFrame,
    movies: DataFrame,
    split_genres: bool = True,
    titles: bool = True,
) -> DataFrame:
    """Build one fact row per rating and genre. Apply `filter_valid_ratings` to `ratings` first."""
    return enrich(ratings, build_catalog_lookup(movies, split_genres, titles))


def build_numbered_facts(ratings: DataFrame, catalog: KeyedTable) -> DataFrame:
    """Build fact rows for storage, each with its `genre_no` from `build_numbered_catalog`.

    Each rating has exactly one row with `genre_no` 1, so the table can be rebuilt from itself.
    """
    return enrich(ratings, catalog).fillna({"genre_no": 1})


def with_titles(movies: DataFrame, *fact_dfs: DataFrame) -> list[DataFrame]:
    """Add `title` to fact DataFrames that were built without it to reduce their size."""
    titles = build_keyed_table(movies.select("item_id", "title"), "item_id")
    return [
        attach(df, titles).select(*FACT_COLUMNS, *df.drop(*FACT_COLUMNS).columns)
        for df in fact_dfs
    ]
