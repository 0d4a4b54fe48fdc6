"""Jobs that tune regularization strength and assess the reliability of validation scores."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.concurrency import repartition_small_scan
from halfstar.models import backtest, bootstrap, comparison, sweeps
from halfstar.models.spec import ModelSpec
from halfstar.plans.inputs import Inputs
from halfstar.sources.tables import Outputs


def lambda_sweep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the regularized model's validation error at 41 lambda values to `lambda_curve`."""
    split = Inputs(spark, data_dir).split()
    _, curve = sweeps.sweep_lambda(split.train, split.validation)
    return Outputs(spark, output_dir).write("lambda_curve", curve)


def ridge_lambda_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep lambda with the same penalty on all four effects, so genre and year don't vanish."""
    split = Inputs(spark, data_dir).split()
    _, curve = sweeps.sweep_lambda(split.train, split.validation, ModelSpec.ridge)
    return curve


def regularized_three_effect_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the regularized model with and without the year effect, tuning lambda for each."""
    split = Inputs(spark, data_dir).split()
    methods = {
        "regularized": ModelSpec.regularized,
        "regularized_no_year": lambda lam: ModelSpec.regularized(lam)._replace(
            year=None
        ),
    }
    return sweeps.tune_methods(split.train, split.validation, methods)


def item_user_lambda_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation error over a 41 x 41 grid of lambdas for the movie and user effects."""
    split = Inputs(spark, data_dir).split()
    return sweeps.sweep_item_and_user_lambda(split.train, split.validation)


def tune_without_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the regularized model's validation error with lambda tuned on training data only."""
    split = Inputs(spark, data_dir).split()
    return sweeps.tune_on_inner_split(split.train, split.validation)


def cross_validated_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation of the movie and user effects model at 41 lambda values."""
    return backtest.cross_validate(
        repartition_small_scan(Inputs(spark, data_dir).ratings)
    )


def temporal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest movie and user effects on each calendar year, training on all earlier years."""
    return backtest.backtest_by_year(
        repartition_small_scan(Inputs(spark, data_dir).ratings)
    )


def split_seed_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the nested models on five split seeds to separate real gains from sampling noise."""
    return comparison.score_across_seeds(Inputs(spark, data_dir).facts())


def nested_model_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each added effect gives a statistically significant drop in validation error."""
    split = Inputs(spark, data_dir).split()
    return comparison.incremental_effect_gains(
        comparison.fit_nested(split.train), split.validation
    )


def bootstrap_rmse_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each nested model's RMSE on the validation set."""
    split = Inputs(spark, data_dir).split()
    return bootstrap.rmse_intervals(
        comparison.fit_nested(split.train), split.validation
    )
