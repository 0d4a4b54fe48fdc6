"""Descriptive statistics of ratings: popularity, activity, genres and decades.

Most are derived from `movie_totals`: rating totals per movie, genre and year. Aggregating before
the catalogue join reduces the join input to one row per movie, regardless of its rating count.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    desc,
    expr,
    get,
    lit,
    row_number,
)

from halfstar.concurrency import run_concurrently
from halfstar.functions.catalog import decade, genre_count
from halfstar.functions.metrics import support_band
from halfstar.functions.ratings import (
    mean_rating,
    merged_totals,
    rating_totals,
    std_rating,
)
from halfstar.operators.facts import FACT_COLUMNS, movie_attributes
from halfstar.operators.histogram import log_histogram
from halfstar.operators.lookup import (
    attach,
    repartition_and_aggregate,
    build_keyed_table,
)
from halfstar.operators.ranking import number_rows
from halfstar.operators.skew import Salts
from halfstar.operators.split import (
    HOLDOUT_FRACTION,
    lookup_by_stratum,
    compute_strata,
    assign_stratum,
)
from halfstar.sources.scratch import freeze

# Minimum row count for a genre to be considered well supported.
MIN_SUPPORT = 100_000
ACTIVITY_BINS = 30
# Number of rows in previews and in the list of most rated titles.
HEAD_ROWS = 6

PROFILE_TABLES = (
    "summary",
    "preview",
    "item_activity",
    "user_activity",
    "genres",
    "decades",
)


def item_totals(ratings: DataFrame) -> DataFrame:
    """Compute rating totals per `item_id`."""
    return ratings.groupBy("item_id").agg(*rating_totals())


def movie_totals(
    ratings: DataFrame, movies: DataFrame, split_genres: bool = True
) -> DataFrame:
    """Compute rating totals per movie and genre without building the fact table."""
    return item_totals(ratings).join(
        movie_attributes(movies, split_genres), "item_id", "left"
    )


def roll_up_totals(totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Roll up `totals` to the coarser grain given by `keys`."""
    return totals.groupBy(*keys).agg(*merged_totals())


def error_bands(group_totals: DataFrame) -> DataFrame:
    """Compute each group's count, mean, stddev and mean +/- stddev, ranked by ascending count.

    The first column must be the grouping key.
    """
    key = group_totals.columns[0]
    ranked = number_rows(group_totals, ["n", asc_nulls_last(key)])
    return ranked.select(key, "n", mean_rating(), std_rating(), "place").selectExpr(
        key,
        "n",
        "n / 1000 AS n_thousands",
        "mean_rating",
        "std_rating",
        "mean_rating - std_rating AS band_low",
        "mean_rating + std_rating AS band_high",
        "int(place) AS place",
    )


def genre_chart(totals: DataFrame, min_support: int = MIN_SUPPORT) -> DataFrame:
    """Return `error_bands` per genre, with a `well_supported` flag."""
    bands = error_bands(roll_up_totals(totals, "genre"))
    return bands.withColumn("well_supported", col("n") >= min_support)


def supported_genre_chart(
    totals: DataFrame, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Return `error_bands` for genres with at least `min_support` rows or 1% of all rows."""
    genres = freeze(roll_up_totals(totals, "genre"))
    n_rows = roll_up_totals(genres).first().n
    return error_bands(
        genres.filter((col("n") >= min_support) | (col("n") * 100 >= n_rows))
    )


def decade_chart(totals: DataFrame) -> DataFrame:
    """Return `error_bands` per release decade."""
    return error_bands(roll_up_totals(totals, _decade()))


def rank_titles(totals: DataFrame) -> DataFrame:
    """Rank titles by descending `num_ratings`, combining movies that share a title."""
    titles = totals.groupBy("title").agg(expr("sum(n) AS num_ratings"))
    ranked = number_rows(titles, [desc("num_ratings"), asc_nulls_last("title")])
    return ranked.select("place", "title", "num_ratings")


def most_rated(title_totals: DataFrame, k: int = HEAD_ROWS) -> DataFrame:
    """Return the totals of the top `k` titles by row count."""
    return title_totals.orderBy(desc("n"), asc_nulls_last("title")).limit(k)


def rarely_rated(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return catalogue movies with at most one rating, including that rating if present."""
    return (
        movies.join(item_totals(ratings), "item_id", "left")
        .selectExpr(
            "item_id", "title", "coalesce(n, 0) AS n_ratings", "total AS rating"
        )
        .filter("n_ratings < 2")
    )


def preview(facts: DataFrame, movies: DataFrame, k: int = HEAD_ROWS) -> DataFrame:
    """Return the first `k` fact rows in sorted order, with `row_no` and titles."""
    order = [
        asc_nulls_last(name) for name in ("user_id", "item_id", "rating", "ts", "genre")
    ]
    # The top rows end up sorted in a single partition, so row ids are consecutive from zero.
    top_k = facts.drop("title").orderBy(*order).limit(k)
    top_k = freeze(
        top_k.withColumn("row_no", expr("int(monotonically_increasing_id()) + 1"))
    )
    titles = movies.select("item_id", "title").join(
        broadcast(top_k), "item_id", "left_semi"
    )
    return top_k.join(broadcast(titles), "item_id", "left").select(
        "row_no", *FACT_COLUMNS
    )


def activity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count ratings, fact rows and distinct users per movie, and likewise movies per user."""
    pairs = _aggregate_by_pair(
        ratings,
        _with_genre_counts(ratings, movies),
        [expr("count(1) AS n_ratings"), expr("sum(n_genres) AS n_rows")],
    )
    return (
        pairs.withColumnsRenamed({"item_id": "item", "user_id": "user"})
        .unpivot(["n_ratings", "n_rows"], ["item", "user"], "dimension", "entity_id")
        .groupBy("dimension", "entity_id")
        .agg(
            expr("sum(n_ratings) AS n_ratings"),
            expr("sum(n_rows) AS n_rows"),
            expr("count(1) AS n_distinct"),
        )
    )


def user_row_counts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count fact rows per user as `n`, without building the fact table."""
    return (
        _with_genre_counts(ratings, movies)
        .groupBy("user_id")
        .agg(expr("sum(n_genres) AS n"))
    )


def activity_histogram(
    counts: DataFrame, name: str, bins: int = ACTIVITY_BINS
) -> DataFrame:
    """Build a log-scale histogram of `n`, with the number of keys per bin in column `name`."""
    return log_histogram(freeze(counts.select("n")), "n", bins).withColumnRenamed(
        "n_values", name
    )


def matrix_summary(ratings: DataFrame) -> DataFrame:
    """Summarise the user-item matrix in one row: dimensions, density, mean and stddev."""
    pairs = _aggregate_by_pair(ratings, ratings, rating_totals())
    # Each pair appears once for its movie and once for its user, so sum only the movie rows.
    entity_totals = (
        pairs.selectExpr(
            "*", "stack(2, true, item_id, false, user_id) AS (is_item, entity_id)"
        )
        .groupBy("is_item", "entity_id")
        .agg(expr("count(1) AS n_pairs"), *merged_totals())
    )
    overall = entity_totals.selectExpr(
        "count_if(NOT is_item) AS n_users",
        "count_if(is_item) AS n_items",
        *(
            f"coalesce(sum({name}) FILTER (WHERE is_item), 0) AS {name}"
            for name in ("n_pairs", "n", "total", "total_sq")
        ),
    )
    return overall.select(
        col("n").alias("n_ratings"),
        "n_users",
        "n_items",
        "n_pairs",
        expr(
            "try_divide(1e6 * n_pairs, double(n_users) * n_items) AS pairs_per_million"
        ),
        mean_rating(),
        std_rating(),
    )


def spread_by_popularity(ratings: DataFrame) -> DataFrame:
    """Summarise the distribution of movie mean ratings per power-of-two band of rating count."""
    return (
        item_totals(ratings)
        .select("n", mean_rating())
        .groupBy(support_band("n").alias("support_band"))
        .agg(
            expr("count(1) AS n_items"),
            expr("sum(n) AS n_ratings"),
            expr("avg(mean_rating) AS mean_of_means"),
            expr("stddev_samp(mean_rating) AS std_of_means"),
            expr("min(mean_rating) AS min_mean"),
            expr("max(mean_rating) AS max_mean"),
        )
    )


def genre_preferences(facts: DataFrame) -> DataFrame:
    """Compute each user's genre means and `lift` over their overall mean, and flag one favourite."""
    # Each window partition has one row per genre, regardless of the user's rating count.
    user_window = Window.partitionBy("user_id")
    rank_window = user_window.orderBy(
        desc("mean_rating"), desc("n"), asc_nulls_last("genre")
    )
    user_mean = F.sum("total").over(user_window) / F.sum("n").over(user_window)
    return (
        facts.groupBy("user_id", "genre")
        .agg(*rating_totals())
        .select("*", mean_rating())
        .select(
            "user_id",
            "genre",
            "n",
            "mean_rating",
            (col("mean_rating") - user_mean).alias("lift"),
            (row_number().over(rank_window) == 1).alias("is_favorite"),
        )
    )


def describe_strata(
    ratings: DataFrame, movies: DataFrame, fraction: float = HOLDOUT_FRACTION
) -> DataFrame:
    """Return each stratum's bounds, size and holdout quota for a stratified split of fact rows."""
    by_movie = (
        ratings.groupBy("item_id", "rating").count().join(movies, "item_id", "left")
    )
    n_facts = F.sum(col("count") * genre_count())
    counts = freeze(by_movie.groupBy("rating").agg(n_facts.alias("n")))
    strata = compute_strata(counts, fraction)
    cut_points = lit(strata.cut_points).cast("array<double>")
    return (
        counts.withColumn("stratum", assign_stratum(col("rating"), strata.cut_points))
        .groupBy("stratum")
        .agg(
            get(cut_points, "stratum").alias("upper_cut"),
            expr("min(rating) AS min_rating"),
            expr("max(rating) AS max_rating"),
            expr("sum(n) AS n"),
            lookup_by_stratum(strata.quotas).alias("n_holdout"),
        )
    )


def profile_tables(
    facts: DataFrame, movies: DataFrame, min_support: int = MIN_SUPPORT
) -> dict[str, DataFrame]:
    """Build the `PROFILE_TABLES` in three passes over `facts`."""
    totals, user_activity, preview_rows = run_concurrently(
        facts.sparkSession,
        partial(
            freeze,
            facts.groupBy("item_id", "genre", "release_year").agg(*rating_totals()),
        ),
        partial(
            activity_histogram,
            facts.groupBy("user_id").agg(*rating_totals()),
            "n_users",
        ),
        partial(preview, facts, movies),
    )
    summary, item_activity, genres, decades = run_concurrently(
        facts.sparkSession,
        partial(_build_summary, totals, user_activity, movies, min_support),
        partial(activity_histogram, roll_up_totals(totals, "item_id"), "n_items"),
        partial(genre_chart, totals, min_support),
        partial(decade_chart, totals),
    )
    tables = (summary, preview_rows, item_activity, user_activity, genres, decades)
    return dict(zip(PROFILE_TABLES, tables))


def _build_summary(
    totals: DataFrame, user_activity: DataFrame, movies: DataFrame, min_support: int
) -> DataFrame:
    catalog = movies.select("item_id", "title")
    items = freeze(roll_up_totals(totals, "item_id").join(catalog, "item_id", "full"))
    rated = items.filter("n IS NOT NULL")
    titles = roll_up_totals(rated, "title")
    sections = [
        _statistics("overall", roll_up_totals(totals), "NULL"),
        _statistics(
            "genre",
            roll_up_totals(totals, "genre").filter(col("n") >= min_support),
            "genre",
        ),
        _statistics("decade", roll_up_totals(totals, _decade()), "decade"),
        _statistics("top_title", most_rated(titles), "title"),
        _counts(user_activity, users="coalesce(sum(n_users), 0)"),
        _counts(items, items="count(n)", movies_never_rated="count_if(n IS NULL)"),
        _counts(titles, titles_rated_once="count_if(n = 1)"),
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), sections)


def _statistics(section: str, totals: DataFrame, label: str) -> DataFrame:
    label_cols = lit(section).alias("section"), expr(f"string({label}) AS label")
    return totals.select(*label_cols, "n", mean_rating(), std_rating())


def _counts(df: DataFrame, **aggregates: str) -> DataFrame:
    counts = df.selectExpr(
        "'count' AS section", *(f"{a} AS {n}" for n, a in aggregates.items())
    )
    return counts.unpivot("section", list(aggregates), "label", "n")


def _decade() -> Column:
    return decade(col("release_year")).alias("decade")


def _aggregate_by_pair(
    ratings: DataFrame, rows: DataFrame, totals: list[Column]
) -> DataFrame:
    """Compute `totals` per user and movie over `rows`, which must map one-to-one to `ratings`.

    Pairs are nearly unique, so map-side aggregation would hold a whole file split in memory.
    """
    keys = ["user_id", "item_id"]
    salts = Salts.sample(ratings, keys)
    return repartition_and_aggregate(
        rows, ratings.count(), salts, lambda df: df.groupBy(keys).agg(*totals)
    )


def _with_genre_counts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    counts = build_keyed_table(
        movies.select("item_id", genre_count().alias("n_genres")), "item_id"
    )
    return attach(ratings, counts).fillna({"n_genres": 1})
