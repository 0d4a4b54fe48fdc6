"""Fit and score many additive models on one or more splits, with a single shuffle by user.

A table of every user's effect in every model would be larger than the ratings, so it is not built.

1. Training and validation rows are packed into bundles and shuffled once, into blocks of users.
2. Each block computes partial sums per movie for all splits. These are merged by movie and sent
   back, so each movie is shuffled once per block regardless of how many ratings it has.
3. Each block fits its user effects, then aggregates the training and validation residuals after
   movie and user effects by genre and year.
4. Genre and year effects are fitted to those aggregates, which also yield the errors.

Hot users are salted across several blocks and fitted in the last step, before the genre effects.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, xxhash64

from halfstar.concurrency import run_concurrently, task_count
from halfstar.functions import wide
from halfstar.models import user_blocks
from halfstar.models.additive import AdditiveModel
from halfstar.models.fitting import fit
from halfstar.models.spec import (
    EFFECTS,
    GENRE,
    ITEM,
    USER,
    YEAR,
    Effect,
    ModelSpec,
    shrinkage_sql,
)
from halfstar.operators.bundles import BUNDLE_SCHEMA, bundled, group_bundles_by_block
from halfstar.operators.skew import SALT, Salts
from halfstar.sources.scratch import freeze

BLOCK_ROWS = 1_500_000

# A block has far fewer movies than rows, so one task merges the partial sums of several blocks.
_BLOCKS_PER_MOVIE_TASK = 4
_CELL_KEYS = [GENRE.key, YEAR.key]


@dataclass(frozen=True)
class Trial:
    """The `scores` of models fitted on the `n` rows of `train`. The models are not retained."""

    train: DataFrame
    n: int
    scores: DataFrame

    def model(self, spec: ModelSpec) -> AdditiveModel:
        """Refit `spec` on the training set and return the model."""
        return fit(self.train, spec)


def evaluate_models(
    train: DataFrame,
    validation: DataFrame,
    specs: Iterable[ModelSpec],
    **labels: Iterable,
) -> Trial:
    """Fit each of `specs` on `train` and score it on `validation`, as `ModelFamily.score` does."""
    specs = list(specs)
    train_rows, validation_rows = (
        _select_required_columns(rows, specs).withColumn("validates", lit(bit))
        for bit, rows in enumerate((train, validation))
    )
    train_counts, scores = _score(
        train_rows.unionByName(validation_rows), 1, specs, labels
    )
    return Trial(train, train_counts[0], scores.drop("split"))


def score_splits(
    rows: DataFrame, n_splits: int, specs: Iterable[ModelSpec], **labels: Iterable
) -> DataFrame:
    """Return the `evaluate_models` scores for each zero-based `split` of materialized rows.

    `validates` is an integer bitmask with a bit set for each split that holds the row out.
    """
    specs = list(specs)
    return _score(
        _select_required_columns(rows, specs, "validates"), n_splits, specs, labels
    )[1]


def _select_required_columns(
    rows: DataFrame, specs: Sequence[ModelSpec], *extra_columns: str
) -> DataFrame:
    """Select the rating, all four keys and `extra_columns`. Keys no model uses become constant."""
    used_effects = {effect for spec in specs for effect in spec.effects}
    keys = (
        effect.key if effect in used_effects else f"0 AS {effect.key}"
        for effect in EFFECTS
    )
    return rows.selectExpr("rating", *keys, *extra_columns)


def _score(
    rows: DataFrame,
    n_splits: int,
    specs: Sequence[ModelSpec],
    labels: dict[str, Iterable],
) -> tuple[list[int], DataFrame]:
    """Return the training row count of each split and the scores of all models."""
    spark, splits = rows.sparkSession, range(n_splits)
    global_stats, salts = run_concurrently(
        spark,
        partial(_compute_global_stats, rows, splits),
        partial(Salts.sample, rows, [USER.key]),
    )
    means = [global_stats[f"mu_{split}"] or 0.0 for split in splits]
    bases = list(dict.fromkeys(map(_base_shrinkage, specs)))

    n_blocks = task_count(spark, global_stats["n_rows"], BLOCK_ROWS)
    # Each salted user needs separate aggregates, so salt only a few users per block.
    salts = salts.for_tasks(n_blocks)
    hot_users = (
        [] if salts.busy is None else [row[USER.key] for row in salts.busy.collect()]
    )
    block_id = pmod(xxhash64(USER.key, SALT), lit(n_blocks))
    blocks = group_bundles_by_block(
        bundled(salts.assign(rows), block_id, *rows.columns), n_blocks, "rows"
    )
    movie_totals = _movie_totals(rows, blocks, n_blocks, splits)
    # An inner join would add a filter to `blocks`, preventing shuffle reuse by its two consumers.
    partial_sums = blocks.join(movie_totals.hint("merge"), "block", "left").mapInArrow(
        partial(user_blocks.sum_cells, means, bases, hot_users),
        _prepend_key_schema(rows, _CELL_KEYS, user_blocks.CELL_SUMS_SCHEMA),
    )
    group_keys = ["split", "base", "busy_no", *_CELL_KEYS]
    cells = partial_sums.groupBy(*group_keys).agg(
        *(F.sum(c).alias(c) for c in partial_sums.drop(*group_keys).columns)
    )

    params_sql = wide.array(
        f"struct({i} AS model_no, {bases.index(_base_shrinkage(spec))} AS base,"
        f" {_shrinkage_params_sql(spec, USER)}, {_shrinkage_params_sql(spec, GENRE)}, {_shrinkage_params_sql(spec, YEAR)})"
        for i, spec in enumerate(specs)
    )
    models = spark.range(0, n_splits, 1, 1).selectExpr(
        "int(id) AS split", f"inline({params_sql})"
    )
    errors = _compute_errors(
        cells.join(broadcast(models), ["split", "base"]), bool(hot_users)
    )
    scores = models.join(errors, ["split", "model_no"], "left").fillna(
        0, ["n", "n_missing"]
    )
    label_columns = (
        lit(list(values))[col("model_no")].alias(name)
        for name, values in labels.items()
    )
    scores = scores.orderBy("split", "model_no").limit(n_splits * len(specs))
    scores = scores.select("split", *label_columns, "n", "n_missing", "rmse")
    return [global_stats[f"n_{split}"] for split in splits], freeze(scores)


def _compute_global_stats(rows: DataFrame, splits: range) -> Row:
    """Return the total row count, plus the training row count and mean rating of each split."""
    agg_exprs = ["count(1) AS n_rows"]
    for i in splits:
        is_train = f"getbit(validates, {i}) = 0"
        agg_exprs += [
            f"count_if({is_train}) AS n_{i}",
            f"avg(IF({is_train}, rating, NULL)) AS mu_{i}",
        ]
    return rows.selectExpr(*agg_exprs).first()


def _movie_totals(
    rows: DataFrame, blocks: DataFrame, n_blocks: int, splits: range
) -> DataFrame:
    """Return bundles of each block's `movies` with their global training counts and rating sums."""
    sums_schema = ", ".join(f"n_{i} bigint, total_{i} double" for i in splits)
    partial_sums = blocks.mapInArrow(
        partial(user_blocks.sum_movies, len(splits)),
        _prepend_key_schema(rows, [ITEM.key], f"sender int, {sums_schema}"),
    )
    n_tasks = math.ceil(n_blocks / _BLOCKS_PER_MOVIE_TASK)
    task_id = pmod(xxhash64(ITEM.key), lit(n_tasks))
    by_movie = group_bundles_by_block(
        bundled(partial_sums, task_id, *partial_sums.columns), n_tasks, "shares"
    )
    return group_bundles_by_block(
        by_movie.mapInArrow(user_blocks.add_up_movies, BUNDLE_SCHEMA),
        n_blocks,
        "movies",
    )


def _compute_errors(cells: DataFrame, has_hot_users: bool) -> DataFrame:
    """Fit hot-user, genre and year effects to `cells` and compute the RMSE per split and model."""
    partition_keys = {GENRE: GENRE.key, YEAR: YEAR.key}
    if has_hot_users:
        # Other users are already fitted. Their cells only need to stay distributed across tasks.
        cells = cells.withColumn("user_lam", expr("IF(busy_no = 0, NULL, user_lam)"))
        partition_keys = {
            USER: f"busy_no, IF(busy_no = 0, {GENRE.key}, NULL)",
            **partition_keys,
        }
    residual_sum = "train_sum"
    for effect, partition_key in partition_keys.items():
        window = f"OVER (PARTITION BY split, model_no, {partition_key})"
        lam = f"{effect.name}_lam"
        support = f"nullif(sum(n_train) {window}, 0)"
        estimate = shrinkage_sql(
            f"sum({residual_sum}) {window}", support, lam, f"{effect.name}_damped"
        )
        cells = cells.withColumn(
            effect.column, expr(f"IF({lam} IS NULL, 0D, {estimate})")
        )
        residual_sum += f" - n_train * {effect.column}"
    mean = "try_divide(test_sum, n_test)"
    fitted = f"({' + '.join(e.column for e in partition_keys)})"
    squared_error = f"greatest(test_squares - test_sum * {mean}, 0) + n_test * pow({mean} - {fitted}, 2)"
    totals = cells.groupBy("split", "model_no").agg(
        expr("sum(n_train) AS n_train"),
        expr("sum(n_test) AS n"),
        expr(f"sum(IF({fitted} IS NULL, n_test, n_unseen)) AS n_missing"),
        expr(f"sum({squared_error}) AS squares"),
    )
    is_scorable = "n_train > 0 AND n > 0 AND n_missing = 0"
    return totals.withColumn(
        "rmse", expr(f"IF({is_scorable}, sqrt(squares / n), NULL)")
    )


def _base_shrinkage(spec: ModelSpec) -> user_blocks.BaseShrinkage:
    return tuple(rule and astuple(rule) for rule in (spec.item, spec.user))


def _shrinkage_params_sql(spec: ModelSpec, effect: Effect) -> str:
    lam, damped = astuple(rule) if (rule := spec.shrinkage(effect)) else (None, False)
    return f"{wide.double(lam)} AS {effect.name}_lam, {damped} AS {effect.name}_damped"


def _prepend_key_schema(rows: DataFrame, keys: Sequence[str], schema: str) -> str:
    types = dict(rows.dtypes)
    return ", ".join([*(f"{key} {types[key]}" for key in keys), schema])
