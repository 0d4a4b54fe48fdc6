"""Data quality checks for archives, ratings, the movie catalogue and train/validation splits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_remove,
    array_size,
    col,
    count_if,
    explode,
    expr,
    sha2,
    when,
)

from halfstar.functions.catalog import (
    normalise_label,
    genre_count,
    genre_pieces,
    release_year,
)
from halfstar.functions.ratings import is_on_scale
from halfstar.operators.facts import RATING_COLUMNS, filter_valid_ratings
from halfstar.operators.lookup import attach, build_keyed_table
from halfstar.operators.split import union_with_subset_label
from halfstar.sources.archives import MOVIES_MEMBER, RATINGS_MEMBER, is_member, unpack
from halfstar.sources.scratch import freeze


def audit_archives(archives: DataFrame) -> DataFrame:
    """Report each archive's line counts and flag corrupt or duplicate archives.

    `copy_of` is the first valid archive with identical content. `fetch_again` flags a corrupt
    archive when no valid archive has the same file name.
    """
    is_valid = F.max("problem").isNull()

    def count_lines(member: str):
        return when(
            is_valid, F.sum(when(is_member(member), col("n_lines")).otherwise(0))
        )

    archive_stats = freeze(
        unpack(archives.withColumn("digest", sha2("content", 256)))
        .groupBy("archive_id", "file_name", "digest")
        .agg(
            (~is_valid).alias("damaged"),
            count_lines(RATINGS_MEMBER).alias("n_rating_lines"),
            count_lines(MOVIES_MEMBER).alias("n_movie_lines"),
        )
    )
    valid_df = archive_stats.filter("NOT damaged")
    originals = build_keyed_table(
        valid_df.groupBy("digest").agg(expr("min(archive_id) AS original")), "digest"
    )
    valid_counts = build_keyed_table(
        valid_df.groupBy("file_name").agg(expr("count(1) AS n_sound")), "file_name"
    )
    return attach(archive_stats, originals, valid_counts).selectExpr(
        "archive_id",
        "file_name",
        "damaged",
        "n_rating_lines",
        "n_movie_lines",
        "nullif(original, archive_id) AS copy_of",
        "n_sound IS NULL AS fetch_again",
    )


def rating_report(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one row counting nulls, off-scale ratings, unknown movies and duplicates.

    `n_usable` and the columns after it count valid rows only.
    """
    validity_counts = ratings.agg(
        expr("count(1) AS n_rows"),
        expr("count_if(user_id IS NULL) AS n_null_user"),
        expr("count_if(item_id IS NULL) AS n_null_item"),
        expr("count_if(rating IS NULL) AS n_null_rating"),
        expr("count_if(ts IS NULL) AS n_null_ts"),
        count_if(~is_on_scale()).alias("n_off_scale"),
    )
    pair_stats = (
        filter_valid_ratings(ratings)
        .groupBy(*RATING_COLUMNS)
        .count()
        .groupBy("user_id", "item_id")
        .agg(
            expr("sum(count) AS n"),
            expr("count(1) AS n_different"),
            expr("min(rating) < max(rating) AS conflicts"),
        )
    )
    item_stats = pair_stats.groupBy("item_id").agg(
        expr("sum(n) AS n"),
        expr("sum(n_different) AS n_different"),
        expr("count(1) AS n_pairs"),
        expr("count_if(conflicts) AS n_conflicts"),
    )
    integrity_counts = item_stats.join(
        movies.selectExpr("item_id", "true AS listed"), "item_id", "left"
    ).agg(
        expr("sum(n) AS n_usable"),
        expr("sum(n) FILTER (WHERE listed IS NULL) AS n_unknown_movie"),
        expr("sum(n - n_different) AS n_repeated_rows"),
        expr("sum(n - n_pairs) AS n_repeated_pairs"),
        expr("sum(n_conflicts) AS n_conflicting_pairs"),
    )
    metrics = validity_counts.unionByName(integrity_counts, allowMissingColumns=True)
    return metrics.selectExpr(
        *(f"coalesce(max({name}), 0) AS {name}" for name in metrics.columns)
    )


def catalog_issues(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return one row per movie and catalogue `issue`, with the number of affected ratings."""
    title_counts = (
        movies.filter("title IS NOT NULL")
        .groupBy("title")
        .agg(expr("count(1) AS n_movies"))
    )
    duplicate_titles = build_keyed_table(title_counts.filter("n_movies > 1"), "title")
    labels = array_remove(genre_pieces(), "")
    checks = {
        "no_year": release_year().isNull(),
        "doubtful_year": release_year().isNotNull()
        & ~col("title").rlike(r"\([0-9]{4}\)\z"),
        "no_genres": expr("coalesce(genres, '') = ''"),
        "empty_genre": (col("genres") != "") & array_contains(genre_pieces(), ""),
        "repeated_genre": array_size(labels) > array_size(array_distinct(labels)),
        "shared_title": col("n_movies").isNotNull(),
    }
    issues = explode(
        array(*(when(condition, issue) for issue, condition in checks.items()))
    )
    return (
        attach(movies, duplicate_titles)
        .select("item_id", issues.alias("issue"))
        .filter("issue IS NOT NULL")
        .join(ratings.groupBy("item_id").count(), "item_id", "left")
        .selectExpr("item_id", "issue", "coalesce(count, 0) AS n_ratings")
    )


def genre_variants(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Find case, padding and encoding variants of each genre's most common label, `usual_genre`.

    Other operators use labels verbatim, so each variant becomes a small genre with its own effect.
    """
    label_stats = freeze(
        movies.join(ratings.groupBy("item_id").count(), "item_id", "left")
        .select(explode(array_distinct(genre_pieces())).alias("genre"), "count")
        .groupBy("genre")
        .agg(expr("count(1) AS n_movies"), expr("coalesce(sum(count), 0) AS n_ratings"))
        .withColumn("folded", normalise_label("genre"))
    )
    most_common = expr("min(struct(-n_movies, genre)).genre AS usual_genre")
    return (
        attach(
            label_stats,
            build_keyed_table(label_stats.groupBy("folded").agg(most_common), "folded"),
        )
        .filter("genre != usual_genre")
        .select("genre", "usual_genre", "n_movies", "n_ratings")
    )


def split_leakage(
    train: DataFrame, validation: DataFrame, movies: DataFrame
) -> DataFrame:
    """Count validation rows whose rating or user-movie pair is also in `train`, by genre count.

    The sets are unioned and rolled up in stages to avoid a many-to-many join on duplicate rows.
    """
    rating_counts = (
        union_with_subset_label(train, validation)
        .groupBy(*RATING_COLUMNS)
        .agg(
            expr("count_if(subset = 'validation') AS n"),
            expr("any(subset = 'train') AS seen"),
        )
    )
    pair_counts = rating_counts.groupBy("user_id", "item_id").agg(
        expr("sum(n) AS n_validation"),
        expr("sum(IF(seen, n, 0)) AS n_leaked"),
        expr("IF(any(seen), sum(n), 0) AS n_same_pair"),
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("n_validation", "n_leaked", "n_same_pair")
    ]
    return (
        pair_counts.filter("n_validation > 0")
        .groupBy("item_id")
        .agg(*sum_exprs)
        .join(movies, "item_id", "left")
        .groupBy(genre_count().alias("n_genres"))
        .agg(*sum_exprs)
        .withColumn("leaked_share", expr("n_leaked / n_validation"))
    )
