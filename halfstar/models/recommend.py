"""Top-k recommendations from a single global movie ranking.

An additive model ranks movies identically for all users, so a user's recommendations are the
highest-ranked movies they haven't rated. Finding them needs no cross join of users and movies.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    bit_or,
    col,
    collect_list,
    explode,
    expr,
    sort_array,
    xxhash64,
)

from halfstar.concurrency import run_concurrently, shuffle_partitions
from halfstar.functions import wide
from halfstar.functions.catalog import genre_pieces
from halfstar.models.additive import AdditiveModel
from halfstar.models.spec import ITEM, USER
from halfstar.operators.lookup import (
    KeyedTable,
    attach,
    build_keyed_table,
    as_keyed_table,
)
from halfstar.operators.ranking import TIE_DECIMALS, number_rows, top_k_per_group
from halfstar.sources.scratch import freeze

DEFAULT_TOP_K = 10
# Ratings at or above this threshold count as likes.
MIN_LIKED_RATING = 4.0


def recommend(
    model: AdditiveModel, ratings: DataFrame, movies: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each user's top `k` unrated catalogue movies by `pred`, with their rank as `place`.

    `model` must have movie and user effects and be fitted on `ratings`.
    """
    ranking = rank_movies(model, movies, _item_effect_sort_key())
    return top_k_unrated(ranking, model.tables[USER], ratings, k).selectExpr(
        "user_id", "place", "item_id", f"{wide.double(model.mu)} + b_i + b_u AS pred"
    )


def top_movies_per_genre(
    model: AdditiveModel, movies: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top `k` rated movies by mean plus movie effect for each non-empty genre label."""
    genres = array_distinct(array_remove(genre_pieces(), ""))
    scored_movies = (
        model.tables[ITEM]
        .frame.join(movies, "item_id")
        .withColumn("score", expr(f"{wide.double(model.mu)} + b_i"))
        .withColumn("genre", explode(genres))
    )
    order = [F.round("score", TIE_DECIMALS).desc(), "item_id"]
    return top_k_per_group(scored_movies, "genre", order, k).selectExpr(
        "genre", "place", "item_id", "title", "n_item AS n", "score"
    )


def hit_rates(
    model: AdditiveModel,
    ratings: DataFrame,
    movies: DataFrame,
    holdout_ratings: DataFrame,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Compute hits, precision and recall at `k` for ranking by effect and by popularity.

    A hit is a recommended movie that a known user liked in `holdout_ratings` and hadn't rated before.
    """
    join_keys = ["user_id", "item_id"]
    likes = holdout_ratings.filter(col("rating") >= MIN_LIKED_RATING).selectExpr(
        *join_keys, "true AS liked"
    )
    liked = build_keyed_table(likes.distinct(), *join_keys)
    already_rated = attach(ratings, liked).filter("liked").select(*join_keys).distinct()
    newly_liked = freeze(liked.frame.join(already_rated, join_keys, "left_anti"))
    like_counts = newly_liked.groupBy("user_id").agg(expr("count(1) AS n_liked"))
    users = build_keyed_table(
        model.tables[USER].frame.join(like_counts, "user_id"), "user_id"
    )
    n_liked = users.frame.agg(F.sum("n_liked")).first()[0] or 0

    def count_hits(strategy: str, sort_key: Column) -> DataFrame:
        recommendations = top_k_unrated(
            rank_movies(model, movies, sort_key), users, ratings, k
        )
        return recommendations.join(newly_liked, join_keys, "left_semi").selectExpr(
            f"'{strategy}' AS strategy",
            f"{users.n_rows}L AS n_users",
            f"{n_liked}L AS n_liked",
            "count(1) AS n_hits",
        )

    strategies = {"effect": _item_effect_sort_key(), "popularity": col(ITEM.support)}
    counts = run_concurrently(
        model.spark, *(partial(count_hits, *s) for s in strategies.items())
    )
    return reduce(DataFrame.unionByName, counts).selectExpr(
        "*",
        f"try_divide(n_hits, {k} * n_users) AS precision_at_{k}",
        f"try_divide(n_hits, n_liked) AS recall_at_{k}",
    )


def rank_movies(model: AdditiveModel, movies: DataFrame, sort_key: Column) -> DataFrame:
    """Return the model's movies that are in the catalogue, with a `rank` by descending `sort_key`."""
    catalog_items = model.tables[ITEM].frame.join(movies, "item_id", "left_semi")
    return number_rows(catalog_items, [sort_key.desc(), "item_id"], "rank")


def top_k_unrated(
    ranking: DataFrame, users: KeyedTable, ratings: DataFrame, k: int
) -> DataFrame:
    """Return the first `k` unrated rows of `ranking` for each of `users`, numbered by `place`.

    This is a gaps-and-islands problem: a user's rated movies split the ranking into unrated gaps.
    Only the edges of the first `k` gaps are collected, so a user who has rated nearly everything
    causes no task skew. `users` must include each user's rating count as `n_user`.
    """
    # For a user with n ratings, the top k unrated movies lie within the first n + k ranks.
    max_rank = (users.frame.agg(F.max(USER.support)).first()[0] or 0) + k
    candidates = as_keyed_table(ranking.filter(col("rank") <= max_rank), "rank")
    ranked = attach(ratings, candidates.keyed_by("item_id").select("rank")).filter(
        "rank IS NOT NULL"
    )
    rated = attach(ranked, users.select(USER.support)).filter(
        f"rank <= {USER.support} + {k}"
    )

    # An edge is a rank that is rated while the previous one is not, or vice versa. With rank 0
    # treated as rated, edges alternate between a gap's inclusive start and its exclusive end.
    markers = rated.selectExpr(
        "user_id", "stack(2, rank, 1, rank + 1, 2) AS (edge, side)"
    ).union(users.frame.selectExpr("user_id", "1L", "2"))
    edges = (
        markers.groupBy("user_id", "edge")
        .agg(bit_or("side").alias("sides"))
        .filter("sides < 3")
    )
    gaps = f"""
        transform(
            sequence(0, size(edges) - 1, 2),
            i -> sequence(edges[i], least(edges[i] + {k}, get(edges, i + 1)) - 1))"""
    unrated_ranks = (
        top_k_per_group(edges, "user_id", ["edge"], 2 * k)
        .groupBy("user_id")
        .agg(sort_array(collect_list("edge")).alias("edges"))
        .join(users.frame, "user_id")
        # Each small user row explodes into k rows, so avoid coalescing them into few partitions.
        .repartition(shuffle_partitions(ratings.sparkSession), xxhash64("user_id"))
        .selectExpr("*", f"posexplode(slice(flatten({gaps}), 1, {k})) AS (i, rank)")
    )
    recommendations = attach(unrated_ranks, candidates).filter("item_id IS NOT NULL")
    return recommendations.withColumn("place", col("i") + 1).drop("edges", "i")


def _item_effect_sort_key() -> Column:
    return F.round(ITEM.column, TIE_DECIMALS)
