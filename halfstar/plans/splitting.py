"""Jobs that split ratings into training and validation sets and audit the split."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.concurrency import repartition_small_scan
from halfstar.operators.facts import with_titles
from halfstar.operators.profile import describe_strata
from halfstar.operators.quality import split_leakage
from halfstar.operators.split import draw_holdout, union_with_subset_label
from halfstar.plans.inputs import Inputs
from halfstar.sources.tables import Outputs


def split_train_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the fact rows 90/10 into `train` and `validation`; return both, labeled by `subset`."""
    inputs = Inputs(spark, data_dir)
    split = inputs.split()
    train, validation = with_titles(inputs.movies, split.train, split.validation)
    subsets = {"train": train, "validation": validation}
    return union_with_subset_label(**Outputs(spark, output_dir).write_all(subsets))


def rating_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rating-quartile strata of the fact rows, including each holdout size."""
    inputs = Inputs(spark, data_dir)
    return describe_strata(inputs.ratings, inputs.movies)


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid rating with its stratum and a flag for that stratum's 10% holdout."""
    return draw_holdout(repartition_small_scan(Inputs(spark, data_dir).ratings))


def cold_start_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout rows moved back to training because their user or movie is unseen."""
    inputs = Inputs(spark, data_dir)
    return with_titles(inputs.movies, inputs.split().cold)[0]


def split_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation rows whose rating also appears in the training set.

    This leakage occurs because genres are exploded before the holdout is sampled.
    """
    inputs = Inputs(spark, data_dir)
    split = inputs.split()
    return split_leakage(split.train, split.validation, inputs.movies)
