"""Jobs that prepare the rating history for modelling: audits, k-core filtering and features."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.concurrency import repartition_small_scan
from halfstar.operators.accounts import audit_accounts
from halfstar.operators.dense_core import dense_core
from halfstar.operators.history import with_history
from halfstar.plans.inputs import Inputs
from halfstar.sources import files
from halfstar.sources.tables import Outputs


def audit_user_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each account for activity bursts, uniform ratings and disagreement with other users."""
    return audit_accounts(repartition_small_scan(Inputs(spark, data_dir).ratings))


def dense_rating_core(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the 20-core of the ratings: at least 20 movies per user and 20 users per movie.

    Writes `ratings.parquet` along with a copy of the catalog, if one exists, so other jobs can use
    the output directory as their `data_dir`.
    """
    inputs = Inputs(spark, data_dir)
    tables = {"ratings.parquet": dense_core(inputs.ratings)}
    if files.exists(spark, files.join(data_dir, "movies.parquet")):
        tables["movies.parquet"] = inputs.movies
    return Outputs(spark, output_dir).write_all(tables)["ratings.parquet"]


def point_in_time_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `rating_features`: each rating with movie and user features from earlier ratings."""
    features = with_history(repartition_small_scan(Inputs(spark, data_dir).ratings))
    return Outputs(spark, output_dir).write("rating_features", features)
