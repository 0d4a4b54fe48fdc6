"""Tune the shrinkage of additive models by fitting and scoring a whole lambda grid at once."""

from collections.abc import Callable, Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, lit

from halfstar.functions import wide
from halfstar.functions.metrics import rmse, root_mean
from halfstar.models.additive import AdditiveModel
from halfstar.models.fitting import fit, fit_family
from halfstar.models.spec import ITEM, LAMBDAS, USER, ModelSpec, shrinkage_sql
from halfstar.models.trials import Trial, evaluate_models
from halfstar.operators.ranking import best_score, mark_best
from halfstar.operators.split import split_rows

# Builds a model spec for a given lambda.
ModelSpecFactory = Callable[[float], ModelSpec]


def sweep_lambda(
    train: DataFrame,
    validation: DataFrame,
    spec_factory: ModelSpecFactory = ModelSpec.regularized,
    lambdas: Sequence[float] = LAMBDAS,
) -> tuple[Trial, DataFrame]:
    """Evaluate all `lambdas` and return the trial and validation curve, with the best flagged."""
    trial = evaluate_models(
        train, validation, map(spec_factory, lambdas), lam=map(float, lambdas)
    )
    return trial, mark_best(trial.scores, "lam")


def best_lambda(curve: DataFrame) -> float | None:
    """Return the lambda flagged as best in `curve`, or None if no model could be scored."""
    best = curve.filter("is_best").first()
    return best.lam if best else None


def best_model(
    trial: Trial,
    curve: DataFrame,
    spec_factory: ModelSpecFactory = ModelSpec.regularized,
) -> AdditiveModel | None:
    """Refit the model at the best lambda in `curve`, or return None if no model could be scored."""
    lam = best_lambda(curve)
    return None if lam is None else trial.model(spec_factory(lam))


def best_lambda_per_model(scores: DataFrame, *model_columns: str) -> DataFrame:
    """Return the best `lam` and `rmse` per `model_columns` group, or nulls if it has no score."""
    best = scores.groupBy(*model_columns).agg(best_score("lam").alias("best"))
    return best.select(*model_columns, "best.lam", "best.rmse")


def tune_methods(
    train: DataFrame,
    validation: DataFrame,
    methods: Mapping[str, ModelSpecFactory],
    lambdas: Sequence[float] = LAMBDAS,
) -> DataFrame:
    """Tune each of `methods` and return one row per `method` with its best `lam` and score."""
    method_names, lam_values = zip(*product(methods, map(float, lambdas)))
    specs = (methods[name](lam) for name, lam in zip(method_names, lam_values))
    scores = evaluate_models(
        train, validation, specs, method=method_names, lam=lam_values
    ).scores
    best = best_lambda_per_model(scores, "method", "n", "n_missing")
    return best.select("method", "lam", "n", "n_missing", "rmse")


def tune_on_inner_split(
    train: DataFrame,
    validation: DataFrame,
    seed: int = 2,
    lambdas: Sequence[float] = LAMBDAS,
) -> DataFrame:
    """Tune lambda on an inner split of `train`, refit on all of `train` and score `validation`."""
    inner_split = split_rows(train, seed)
    trial, curve = sweep_lambda(
        inner_split.train, inner_split.validation, lambdas=lambdas
    )
    best = curve.orderBy(desc("is_best")).first()
    if best.is_best:
        predictions = fit(train, ModelSpec.regularized(best.lam)).predict(validation)
    else:
        predictions = validation.withColumn("pred", lit(None).cast("double"))
    return predictions.agg(
        lit(best.lam if best.is_best else None).cast("double").alias("lam"),
        lit(best.rmse).cast("double").alias("inner_rmse"),
        rmse(expr("pred - rating")).alias("rmse"),
        lit(trial.n).cast("bigint").alias("n_inner_train"),
        lit(best.n).cast("bigint").alias("n_inner_validation"),
        expr("count(1) AS n_validation"),
    )


def sweep_item_and_user_lambda(
    train: DataFrame, validation: DataFrame, lambdas: Sequence[float] = LAMBDAS
) -> DataFrame:
    """Compute the RMSE of the movie and user model for each pair of `lam_item` and `lam_user`.

    A row's error is `a - s / (n + lam_user)`, where `a` is its residual after the movie effect and
    `s` is that residual summed over the user's `n` training rows. Neither depends on `lam_user`,
    so the sums of `a * a`, `a * s` and `s * s` per `n` give the error at any `lam_user`. Rows are
    therefore processed once per `lam_item` instead of once per pair. `validation` must not contain
    unseen users or movies.
    """
    family = fit_family(train, map(ModelSpec.item_user, lambdas))
    grid_sql = wide.doubles(spec.user.lam for spec in family.variants(USER))
    b_i = shrinkage_sql("item_sum", ITEM.support, "lam_item", damped="false")
    sums_by_support = (
        family.look_up(validation)
        .selectExpr("*", "posexplode(all_b_u) AS (i, b_u)")
        .withColumn("lam_item", expr(f"{grid_sql}[i]"))
        .withColumn("a", expr(f"rating - {wide.double(family.mu)} - {b_i}"))
        .withColumn("s", expr(f"b_u * ({USER.support} + lam_item)"))
        .groupBy("lam_item", USER.support)
        .agg(
            expr("count(1) AS n"),
            expr("sum(a * a) AS a_a"),
            expr("sum(a * s) AS a_s"),
            expr("sum(s * s) AS s_s"),
        )
    )
    shrinkage = 1 / (col(USER.support) + col("lam_user"))
    squared_error = (
        col("a_a") - 2 * shrinkage * col("a_s") + shrinkage * shrinkage * col("s_s")
    )
    scores = (
        sums_by_support.withColumn("lam_user", explode(expr(grid_sql)))
        .groupBy("lam_item", "lam_user")
        .agg(root_mean(F.sum(squared_error), F.sum("n")).alias("rmse"))
    )
    item_lambdas = family.spark.tvf.explode(expr(grid_sql)).toDF("lam_item")
    param_grid = item_lambdas.withColumn("lam_user", explode(expr(grid_sql)))
    return mark_best(
        param_grid.join(scores, param_grid.columns, "left"), *param_grid.columns
    )
