"""Comparison of additive models on a validation set."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, compress, pairwise, product

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from halfstar.functions import wide
from halfstar.models.fitting import ModelFamily, fit_family
from halfstar.models.spec import EFFECTS, LAMBDAS, ModelSpec
from halfstar.models.sweeps import ModelSpecFactory, best_lambda_per_model
from halfstar.models.trials import Trial, score_splits, evaluate_models
from halfstar.operators.ranking import mark_best
from halfstar.operators.split import MAX_SEEDS, mark_splits
from halfstar.sources.scratch import materialize_result

# A model meets the target if its RMSE is below this threshold.
TARGET_RMSE = 0.8649

# The 97.5% quantile of Student's t with `freedom` degrees of freedom, accurate to within 1.5%.
_STUDENT_QUANTILE = "1.96 + 2.4 / freedom + 3 / pow(freedom, 2) + 5.4 / pow(freedom, 4)"

# Unregularised models, each adding one effect to the previous model.
NESTED_MODELS = {
    "mean": ModelSpec.plain(EFFECTS[:0]),
    "item": ModelSpec.plain(EFFECTS[:1]),
    "item_user": ModelSpec.plain(EFFECTS[:2]),
    "item_user_genre": ModelSpec.plain(EFFECTS[:3]),
    "item_user_genre_year": ModelSpec.plain(EFFECTS[:4]),
}
_NESTED_STEPS = range(1, len(NESTED_MODELS) + 1)


@dataclass(frozen=True)
class Comparison:
    """The fitted models, the regularised model's lambda `curve`, and the six-row `leaderboard`."""

    family: Trial
    curve: DataFrame
    leaderboard: DataFrame


def fit_nested(train: DataFrame) -> ModelFamily:
    """Fit the five nested models."""
    return fit_family(train, NESTED_MODELS.values())


def score_nested(family: ModelFamily, validation: DataFrame) -> DataFrame:
    """Return the RMSE of each model from `fit_nested`, labelled by `step` and `method`."""
    return family.score(validation, step=_NESTED_STEPS, method=NESTED_MODELS)


def predict_nested(family: ModelFamily, rows: DataFrame) -> DataFrame:
    """Add a prediction column for each model from `fit_nested`, named after its last term."""
    names = ["mean", *(effect.name for effect in EFFECTS)]
    predictions = [
        f"{family.prediction_sql(spec)} AS pred_{name}"
        for name, spec in zip(names, family.specs)
    ]
    return family.look_up(rows).selectExpr(*rows.columns, *predictions)


def incremental_effect_gains(family: ModelFamily, validation: DataFrame) -> DataFrame:
    """Compute the MSE reduction from each added effect and test it for significance.

    Models are scored on the same rows, so their paired difference is far more precise than either
    MSE. A user's ratings are correlated, so standard errors are clustered by user. Uses a t-test
    at 95% confidence. With fewer than two users, `std_error` and `is_significant` are null.
    """
    squared_errors = [
        f"pow(rating - {family.prediction_sql(spec)}, 2)" for spec in family.specs
    ]
    gains = wide.array(
        f"{before} - {after}" for before, after in pairwise(squared_errors)
    )
    totals = (
        family.look_up(validation)
        .selectExpr("user_id", f"posexplode({gains}) AS (i, gain)")
        .filter("gain IS NOT NULL")
        .groupBy("i", "user_id")
        .agg(expr("count(1) AS m"), expr("sum(gain) AS g"))
        .groupBy("i")
        .agg(
            expr("sum(m) AS n"),
            expr("count(1) AS n_users"),
            expr("sum(g) / sum(m) AS mse_gain"),
            expr("sum(g * g) AS g_g"),
            expr("sum(g * m) AS g_m"),
            expr("sum(double(m) * m) AS m_m"),
        )
    )
    sum_of_squares = "g_g - 2 * mse_gain * g_m + mse_gain * mse_gain * m_m"
    return totals.withColumn("freedom", expr("nullif(n_users - 1, 0)")).select(
        expr("i + 2 AS step"),
        lit([effect.name for effect in EFFECTS])[col("i")].alias("effect"),
        "n",
        "n_users",
        "mse_gain",
        expr(
            f"sqrt(greatest({sum_of_squares}, 0) * n_users / freedom) / n AS std_error"
        ),
        expr(f"mse_gain > ({_STUDENT_QUANTILE}) * std_error AS is_significant"),
    )


def compare_models(
    train: DataFrame,
    validation: DataFrame,
    spec_factory: ModelSpecFactory = ModelSpec.regularized,
    lambdas: Sequence[float] = LAMBDAS,
    target: float = TARGET_RMSE,
) -> Comparison:
    """Rank the five nested models and the best regularised model, all from a single fit."""
    regularized_step = len(NESTED_MODELS) + 1
    family = evaluate_models(
        train,
        validation,
        [*NESTED_MODELS.values(), *map(spec_factory, lambdas)],
        step=[*_NESTED_STEPS, *[regularized_step] * len(lambdas)],
        method=[*NESTED_MODELS, *["regularized"] * len(lambdas)],
        lam=[*[None] * len(NESTED_MODELS), *map(float, lambdas)],
    )
    # There is only one row per model, so use a single partition to rank without further shuffles.
    scores = family.scores.coalesce(1)
    curve = mark_best(
        scores.filter(col("step") == regularized_step).drop("step", "method"), "lam"
    )
    leaderboard = mark_best(
        best_lambda_per_model(scores, "step", "method", "n"), "step"
    ).select(
        "step",
        "method",
        "lam",
        "rmse",
        "is_best",
        coalesce(col("rmse") < target, lit(False)).alias("meets_target"),
        lit(family.n).cast("bigint").alias("n_train"),
        col("n").alias("n_validation"),
    )
    return Comparison(family, curve, leaderboard.sortWithinPartitions("step"))


def score_effect_subsets(train: DataFrame, validation: DataFrame) -> DataFrame:
    """Return the RMSE of the unregularised model for each of the sixteen subsets of effects."""
    masks = list(product([False, True], repeat=len(EFFECTS)))
    family = fit_family(
        train, (ModelSpec.plain(tuple(compress(EFFECTS, mask))) for mask in masks)
    )
    flags = {f"use_{effect.name}": used for effect, used in zip(EFFECTS, zip(*masks))}
    return family.score(validation, **flags)


def score_across_seeds(
    facts: DataFrame, seeds: Sequence[int] = (1, 2, 3, 4, 5)
) -> DataFrame:
    """Score the nested models on one train/validation split per seed, sharing the data passes."""

    def assign_splits(batch: Sequence[int]) -> DataFrame:
        return mark_splits(facts, batch).select(
            "rating", *(e.key for e in EFFECTS), "validates"
        )

    def score_seeds(batch: Sequence[int]) -> DataFrame:
        splits_df = materialize_result(
            facts.sparkSession, partial(assign_splits, batch)
        )
        specs = NESTED_MODELS.values()
        labels = {"step": _NESTED_STEPS, "method": NESTED_MODELS}
        scores = score_splits(splits_df, len(batch), specs, **labels)
        return scores.select(lit(list(batch))[col("split")].alias("seed"), "*").drop(
            "split"
        )

    return reduce(DataFrame.unionByName, map(score_seeds, batched(seeds, MAX_SEEDS)))
