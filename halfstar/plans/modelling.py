"""Jobs that fit additive models, score them and publish the comparison."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from halfstar.concurrency import run_concurrently, repartition_small_scan
from halfstar.models import backfit, comparison, sweeps
from halfstar.models.additive import AdditiveModel
from halfstar.models.fitting import fit
from halfstar.models.spec import DEFAULT_LAMBDA, EFFECTS, LAMBDAS, ModelSpec
from halfstar.operators.facts import RATING_COLUMNS, build_catalog_lookup, enrich
from halfstar.operators.split import split_rows
from halfstar.plans.inputs import Inputs
from halfstar.sources.scratch import store
from halfstar.sources.tables import Outputs


def fit_bias_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the mean and four unregularized effects on the training set, and save them as `model`."""
    model = fit(Inputs(spark, data_dir).split().train, ModelSpec.plain())
    model.save(Outputs(spark, output_dir).versioned("model"))
    return model.coefficients()


def regularized_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lam: float = DEFAULT_LAMBDA,
) -> DataFrame:
    """Fit the regularized model on all ratings, and save it as `regularized_model`."""
    model = fit(Inputs(spark, data_dir).stored_facts(), ModelSpec.regularized(lam))
    model.save(Outputs(spark, output_dir).versioned("regularized_model"))
    return model.coefficients()


def joint_ridge_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the effects that jointly minimize the ridge loss; a single pass only approximates them."""
    model = backfit.fit_jointly(Inputs(spark, data_dir).stored_facts())
    return model.coefficients().filter("effect != 'mu'")


def evaluate_nested_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation RMSE of the mean baseline and after adding each of the four effects."""
    split = Inputs(spark, data_dir).split()
    return comparison.score_nested(comparison.fit_nested(split.train), split.validation)


def validation_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation rows with predictions from the mean baseline and the four nested models."""
    split = Inputs(spark, data_dir).split()
    nested_models = comparison.fit_nested(split.train)
    return comparison.predict_nested(nested_models, split.validation).drop(
        "release_year"
    )


def split_before_explode_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the nested models, splitting before genres are exploded to prevent data leakage."""
    inputs = Inputs(spark, data_dir)
    split, catalog = run_concurrently(
        spark,
        lambda: split_rows(repartition_small_scan(inputs.ratings)),
        lambda: build_catalog_lookup(inputs.movies, titles=False),
    )
    nested_models = comparison.fit_nested(
        store(enrich(split.train.drop("ts"), catalog))
    )
    return comparison.score_nested(nested_models, enrich(split.validation, catalog))


def repeated_refit_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return RMSE and loss after each of ten backfitting iterations over the four effects."""
    split = Inputs(spark, data_dir).split()
    return backfit.refit_scores(split.train, split.validation)


def final_model_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return validation rows with the regularized model's terms and prediction at the best lambda.

    Saves the model as `regularized_model` and its RMSE as `regularized_score`. If no lambda
    can be scored, any saved model is withdrawn and the result is empty.
    """
    split = Inputs(spark, data_dir).split()
    outputs = Outputs(spark, output_dir)
    model_family, lambda_scores = sweeps.sweep_lambda(split.train, split.validation)
    lam = sweeps.best_lambda(
        outputs.write("regularized_score", lambda_scores.filter("is_best"))
    )
    model = model_family.model(
        ModelSpec.regularized(LAMBDAS[0] if lam is None else lam)
    )
    if lam is None:
        AdditiveModel.withdraw(outputs.versioned("regularized_model"))
    else:
        model.save(outputs.versioned("regularized_model"))
    return model.predict(split.validation.filter(lit(lam is not None))).select(
        *RATING_COLUMNS,
        "genre",
        "release_year",
        lit(lam).cast("double").alias("lam"),
        lit(model.mu).cast("double").alias("mu"),
        *(effect.column for effect in EFFECTS),
        "pred",
    )


def model_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the six models, and write the results to `leaderboard` and `leaderboard_csv`."""
    split = Inputs(spark, data_dir).split()
    outputs = Outputs(spark, output_dir)
    ranked = comparison.compare_models(split.train, split.validation).leaderboard
    leaderboard = outputs.write("leaderboard", ranked.drop("n_train", "n_validation"))
    outputs.write("leaderboard_csv", leaderboard, "csv")
    return leaderboard


def unexploded_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the six models with one row per rating, treating its genres as a single label.

    Writes `unexploded_leaderboard`.
    """
    split = Inputs(spark, data_dir).split(split_genres=False)
    ranked = comparison.compare_models(split.train, split.validation).leaderboard
    return Outputs(spark, output_dir).write("unexploded_leaderboard", ranked)
