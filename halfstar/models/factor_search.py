"""Exact top-k unrated movies per user under a factor model, without scoring every pair.

Each user is first scored against one block of the highest-priority movies, and their k-th best
score becomes a pruning threshold. The remaining movies are bucketed by bias and by the norm and
direction of their factors, and a user only searches buckets whose upper bound meets the threshold.
Based on Teflioudi, Gemulla and Mykytiuk, "LEMP: fast retrieval of large entries in a matrix
product" (2015). Factors are multiplied in tiles of bounded size, and the ratings are read once.

Buckets are packed into large blocks in priority order, so a user is shuffled to few blocks however
many buckets qualify. Within a tile, bounds on small groups of similar movies prune most pairs.
"""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    expr,
    lit,
    percentile_approx,
)

from halfstar.concurrency import shuffle_partitions
from halfstar.functions import wide
from halfstar.functions.ratings import clip_to_scale
from halfstar.functions.vectors import to_matrix
from halfstar.models.factors import FactorModel
from halfstar.models.recommend import DEFAULT_TOP_K
from halfstar.operators.lookup import attach, build_keyed_table
from halfstar.operators.ranking import top_k_per_group
from halfstar.sources.scratch import store

# Pickle by value so executors can run this module's helpers without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_MOVIES = 65_536

_USERS_PER_TILE = 65_536
_USERS_PER_STEP = 4096
_MOVIES_PER_GROUP = 128
# A tile's highest-priority movies are scored first to set the initial pruning threshold.
_INITIAL_CANDIDATE_MOVIES = 1024
_MAX_CANDIDATES = 1 << 17
_ROUNDING_TOLERANCE = 1e-9
# Quantile boundaries for biases and norms, finest at the top where they matter most. Combined with
# the signs of the first factors, they give at most 8 * 8 * 16 buckets.
_LEVEL_EDGES = [0.5, 0.75, 0.9, 0.97, 0.99, 0.997, 0.999]
_SIGNED_FACTORS = 4
_FIRST_BUCKET = -1
_FIRST_BLOCK = -1
_RESULT_SCHEMA = "user_id bigint, item_id bigint, score double"
_RESULT_ARROW_SCHEMA = pa.schema(
    {"user_id": pa.int64(), "item_id": pa.int64(), "score": pa.float64()}
)


def recommend_by_factors(
    model: FactorModel,
    ratings: DataFrame,
    movies: DataFrame,
    k: int = DEFAULT_TOP_K,
    block_movies: int = BLOCK_MOVIES,
) -> DataFrame:
    """Return the top `k` unrated catalogue movies by prediction for each user in the model.

    `place` ranks by the unclipped prediction; `pred` is clipped to the rating scale.
    """
    catalog_items = model.items.frame.join(movies, "item_id", "left_semi")
    blocked_items, bounds, sizes = _assign_blocks(catalog_items, model, block_movies)
    blocks = build_keyed_table(blocked_items, "item_id", materialise=store)
    rated = store(
        attach(ratings.select("user_id", "item_id"), blocks.select("block"))
        .filter("block IS NOT NULL")
        .groupBy("user_id", "block")
        .agg(collect_set("item_id").alias("rated"))
    )
    search = partial(
        _search_blocks, blocks=blocks.frame, rated=rated, rank=model.rank, k=k
    )

    users = model.users.frame
    no_threshold = lit(-np.inf)
    seed_columns = {"block": lit(_FIRST_BLOCK), "to_beat": no_threshold}
    seed_scores = store(search(users.withColumns(seed_columns)))
    thresholds = seed_scores.groupBy("user_id").agg(
        F.min("score").alias("last"), expr("count(1) AS n")
    )
    queries = users.join(thresholds.filter(col("n") == k), "user_id", "left").select(
        *users.columns, coalesce("last", no_threshold).alias("to_beat")
    )
    select_blocks = partial(_select_candidate_blocks, bounds, sizes, block_movies)
    other_scores = search(
        store(
            queries.mapInArrow(select_blocks, queries.selectExpr("*", "0 block").schema)
        )
    )

    top_k = top_k_per_group(
        seed_scores.unionByName(other_scores), "user_id", [desc("score"), "item_id"], k
    )
    pred = clip_to_scale(model.mu + col("score")).alias("pred")
    return top_k.select("user_id", "place", "item_id", pred)


def _factor_norm(vector_col: str, rank: int) -> Column:
    """Return the L2 norm of a vector's factors, excluding the bias."""
    return expr(
        f"sqrt({' + '.join(f'pow({vector_col}[{i}], 2)' for i in range(1, rank + 1))})"
    )


def _assign_blocks(
    items: DataFrame, model: FactorModel, block_movies: int
) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Assign each movie to a `block` of about `block_movies`; also return bucket bounds and sizes.

    Buckets fill the blocks after the first in the order returned. Only per-bucket statistics are
    collected to the driver.
    """
    bias = col("item_vector")[0]
    norm = _factor_norm("item_vector", model.rank)
    mean_user_norm = model.users.frame.agg(
        avg(_factor_norm("user_vector", model.rank))
    ).first()[0]
    priority = bias + (mean_user_norm or 0) * norm
    seed_items = items.orderBy(priority.desc(), "item_id").limit(block_movies)
    seed_items = seed_items.select("item_id", lit(_FIRST_BUCKET).alias("bucket"))

    quantiles = items.agg(
        *(percentile_approx(x, _LEVEL_EDGES) for x in (bias, norm))
    ).first()
    bucket = lit(0)
    for value, edges in zip((bias, norm), quantiles):
        level = sum(((value > edge).cast("int") for edge in edges or ()), lit(0))
        bucket = bucket * (len(_LEVEL_EDGES) + 1) + level
    for i in range(1, min(model.rank, _SIGNED_FACTORS) + 1):
        bucket = 2 * bucket + (col("item_vector")[i] > 0).cast("int")

    bucketed = items.join(broadcast(seed_items), "item_id", "left")
    bucketed = store(bucketed.withColumn("bucket", coalesce("bucket", bucket)))
    factors = [col("item_vector")[i] for i in range(1, model.rank + 1)]
    bounds_col = array(*map(F.max, (bias, norm, *factors)), *map(F.min, factors)).alias(
        "bounds"
    )
    buckets = bucketed.filter(col("bucket") != _FIRST_BUCKET).groupBy("bucket")
    buckets = buckets.agg(F.max(priority), expr("count(1) AS n"), bounds_col).collect()
    buckets.sort(key=lambda row: (-row[1], row.bucket))

    bounds = np.array([row.bounds for row in buckets]).reshape(-1, 2 + 2 * model.rank)
    sizes = np.array([row.n for row in buckets], np.int64)

    def lookup_sql(values: np.ndarray) -> str:
        by_bucket = {row.bucket: value for row, value in zip(buckets, values)}
        literals = (
            f"{by_bucket.get(i, 1)}L" for i in range(max(by_bucket, default=0) + 1)
        )
        return f"get({wide.array(literals)}, bucket)"

    position = f"{lookup_sql(sizes.cumsum() - sizes)} + pmod(xxhash64(item_id), {lookup_sql(sizes)})"
    block = f"coalesce(int(({position}) div {block_movies}), {_FIRST_BLOCK}) AS block"
    return bucketed.selectExpr(*items.columns, block), bounds, sizes


def _search_blocks(
    visits: DataFrame, blocks: DataFrame, rated: DataFrame, rank: int, k: int
) -> DataFrame:
    """Return the top `k` unrated movies scoring at least `to_beat` per user and block in `visits`."""
    spark = visits.sparkSession
    min_tiles = f"least(count(1) / {_USERS_PER_STEP}, {2 * spark.sparkContext.defaultParallelism})"
    n_tiles = expr(
        f"ceil(greatest(count(1) / {_USERS_PER_TILE}, {min_tiles})) AS n_tiles"
    )
    tile_counts = build_keyed_table(visits.groupBy("block").agg(n_tiles), "block")
    users = attach(visits, tile_counts).join(rated, ["user_id", "block"], "left")
    users = users.withColumn("tile", expr("pmod(xxhash64(user_id), n_tiles)"))
    movies = blocks.join(tile_counts.frame, "block")
    movies = movies.withColumn("tile", expr("explode(sequence(0, n_tiles - 1))"))
    users, movies = (
        df.repartition(shuffle_partitions(spark), "block", "tile").groupBy(
            "block", "tile"
        )
        for df in (users, movies)
    )
    return users.cogroup(movies).applyInArrow(
        lambda a, b: _score_tile(a, b, rank, k), _RESULT_SCHEMA
    )


def _score_upper_bounds(bounds: np.ndarray, user_factors: np.ndarray) -> np.ndarray:
    """Return an upper bound on the score, excluding user bias, for each movie set and user.

    Each row of `bounds` holds a set's maximum bias, norm and factors, then its minimum factors. A
    dot product is bounded both by the product of the norms and by the best bounding box corner.
    """
    bias, norm, corners = np.hsplit(bounds, [1, 2])
    box_bound = (
        corners @ np.hstack([user_factors.clip(min=0), user_factors.clip(max=0)]).T
    )
    return bias + np.minimum(norm * np.linalg.norm(user_factors, axis=1), box_bound)


def _select_candidate_blocks(
    bounds: np.ndarray,
    sizes: np.ndarray,
    block_movies: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit each user once per `block` that overlaps a bucket whose bound meets their threshold."""
    bucket_ends = sizes.cumsum()
    block_starts = np.arange(0, sizes.sum(), block_movies)
    spans = (
        bucket_ends.searchsorted(block_starts, "right"),
        bucket_ends.searchsorted(block_starts + block_movies) + 1,
    )
    for batch in batches:
        for start in range(0, len(batch), _USERS_PER_STEP):
            users = batch.slice(start, _USERS_PER_STEP)
            vectors = to_matrix(users["user_vector"], bounds.shape[1] // 2)
            thresholds = (
                users["to_beat"].to_numpy() - vectors[:, 0] - _ROUNDING_TOLERANCE
            )
            bucket_mask = _score_upper_bounds(bounds, vectors[:, 1:]) >= thresholds
            block_mask = [
                bucket_mask[first:end].any(axis=0) for first, end in zip(*spans)
            ]
            block, user = np.nonzero(
                np.reshape(block_mask, (len(block_starts), len(users)))
            )
            yield users.take(user).append_column("block", block.astype(np.int32))


def _score_tile(users: pa.Table, movies: pa.Table, rank: int, k: int) -> pa.Table:
    if not len(movies):
        return _RESULT_ARROW_SCHEMA.empty_table()
    movies = movies.sort_by("item_id")
    item_ids = movies["item_id"].to_numpy()
    vectors = to_matrix(movies["item_vector"].combine_chunks(), rank + 1)
    groups = _alike(vectors, np.arange(len(vectors)))
    results = []
    features = np.insert(vectors, 1, np.linalg.norm(vectors[:, 1:], axis=1), axis=1)
    bounds = np.array(
        [[*features[g].max(axis=0), *vectors[g, 1:].min(axis=0)] for g in groups]
    )
    for batch in users.combine_chunks().to_batches(_USERS_PER_STEP):
        user_bias, user_factors = np.hsplit(
            to_matrix(batch["user_vector"], rank + 1), [1]
        )
        user_bias = user_bias[:, 0]
        weights = np.insert(user_factors, 0, 1, axis=1)
        raters = np.arange(len(batch)).repeat(
            batch["rated"].value_lengths().fill_null(0)
        )
        rated = item_ids.searchsorted(batch["rated"].flatten())

        priority = (
            features[:, 0]
            + np.linalg.norm(user_factors, axis=1).mean() * features[:, 1]
        )
        seed_items = np.sort(np.argsort(-priority)[:_INITIAL_CANDIDATE_MOVIES])
        scores = weights @ vectors[seed_items].T
        is_seed = np.isin(rated, seed_items)
        scores[raters[is_seed], seed_items.searchsorted(rated[is_seed])] = -np.inf
        kth_score = (
            np.partition(scores, -k, axis=1)[:, -k] if k <= len(seed_items) else -np.inf
        )
        thresholds = (
            np.maximum(kth_score, batch["to_beat"].to_numpy() - user_bias)
            - _ROUNDING_TOLERANCE
        )

        upper_bounds = _score_upper_bounds(bounds, user_factors)
        rated_pairs = raters * len(vectors) + rated
        user, movie, score = _top_k_in_groups(
            weights, vectors, groups, upper_bounds, thresholds, rated_pairs, k
        )
        columns = [
            batch["user_id"].take(user),
            item_ids[movie],
            user_bias[user] + score,
        ]
        results.append(pa.record_batch(columns, _RESULT_ARROW_SCHEMA))
    return pa.Table.from_batches(results, _RESULT_ARROW_SCHEMA)


def _alike(vectors: np.ndarray, indices: np.ndarray) -> list[np.ndarray]:
    """Split `indices` into small groups by recursively bisecting the highest-variance dimension."""
    if len(indices) <= _MOVIES_PER_GROUP:
        return [indices]
    order = np.argsort(vectors[indices, vectors[indices].var(axis=0).argmax()])
    return [
        group
        for half in np.array_split(indices[order], 2)
        for group in _alike(vectors, half)
    ]


def _top_k_in_groups(
    weights: np.ndarray,
    vectors: np.ndarray,
    groups: list[np.ndarray],
    upper_bounds: np.ndarray,
    thresholds: np.ndarray,
    rated_pairs: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return user, movie and dot product of each user's top `k` unrated pairs meeting `thresholds`."""
    candidates, n_new = [], 0
    for group, upper_bound in zip(groups, upper_bounds):
        eligible_users = np.flatnonzero(upper_bound >= thresholds)
        is_candidate = (
            weights[eligible_users] @ vectors[group].T
            >= thresholds[eligible_users, None]
        )
        row, column = np.divmod(np.flatnonzero(is_candidate), len(group))
        candidates.append(eligible_users[row] * len(vectors) + group[column])
        n_new += len(row)
        if n_new < _MAX_CANDIDATES and group is not groups[-1]:
            continue
        pairs = np.setdiff1d(
            np.sort(np.concatenate(candidates)), rated_pairs, assume_unique=True
        )
        user, movie = np.divmod(pairs, len(vectors))
        # Compute dot products pair by pair so that equal vectors get bit-identical scores.
        score = (weights[user] * vectors[movie]).sum(axis=1)
        order = np.lexsort((-score, user))
        position = np.arange(len(user)) - user.searchsorted(user)
        top_k = order[position < k]
        kth = order[position == k - 1]
        thresholds[user[kth]] = score[kth] - _ROUNDING_TOLERANCE
        candidates, n_new = [pairs[top_k]], 0
    return user[top_k], movie[top_k], score[top_k]
