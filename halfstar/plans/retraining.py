"""Recurring job that ingests new data, retrains, and promotes the better model to serving."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from halfstar.concurrency import run_concurrently
from halfstar.models.additive import AdditiveModel
from halfstar.models.fitting import fit
from halfstar.models.serving import score_events
from halfstar.models.spec import ModelSpec
from halfstar.operators.merge import refresh_facts
from halfstar.operators.ranking import TIE_DECIMALS
from halfstar.plans import streams, warehouse
from halfstar.plans.inputs import Inputs
from halfstar.sources.scratch import freeze, store
from halfstar.sources.tables import Outputs, VersionedTable


def retrain_and_promote(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain on all ingested data, and promote the candidate if its RMSE on the feed is lower.

    Rating files and catalog updates are loaded into `facts` and `catalog`, and invalid lines are
    quarantined. `model_current` is trained on the stored input tables only, and `model_candidate`
    on `facts`. Their scores are written to `model_comparison` and the better model to
    `serving_model`; ties favor the current model.
    Every step is idempotent and safe to interrupt. A model whose training rows are unchanged is not
    refitted or republished, and a promotion never affects a job that has already loaded a model.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    events = store(inputs.events.dropDuplicates(["event_id"]))

    def fit_and_score(name: str, facts: DataFrame, movies: DataFrame) -> DataFrame:
        model = _load_or_fit_model(outputs.versioned(f"model_{name}"), facts)
        return freeze(
            score_events(model, events, movies).select(lit(name).alias("model"), "*")
        )

    current_score, candidate_score = run_concurrently(
        spark,
        lambda: fit_and_score("current", inputs.stored_facts(), inputs.movies),
        lambda: fit_and_score("candidate", *_load_deliveries(inputs, outputs)),
    )
    scores = current_score.unionByName(candidate_score)
    sort_keys = (
        F.round("rmse", TIE_DECIMALS).asc_nulls_last(),
        col("model") != "current",
    )
    best_name = scores.orderBy(*sort_keys).first().model
    flagged_scores = scores.withColumn("is_serving", col("model") == best_name)
    comparison = outputs.write("model_comparison", flagged_scores)
    best = outputs.versioned(f"model_{best_name}")
    serving = outputs.versioned("serving_model")
    if (tag := best.last_commit().tag) != serving.last_commit().tag:
        serving.replace(best.read(), tag)
    return comparison


def _load_or_fit_model(model_table: VersionedTable, facts: DataFrame) -> AdditiveModel:
    """Load the saved model if it was trained on `facts`; otherwise fit and save a new one.

    The commit is tagged with an order-independent digest of the training rows.
    """
    spec = ModelSpec.plain()
    row_hash = xxhash64("rating", *(effect.key for effect in spec.effects))
    digest = "{}:{}".format(
        *facts.agg(count("*"), F.sum(row_hash.cast("decimal(28)"))).first()
    )
    if model_table.last_commit().tag == digest:
        return AdditiveModel.load(model_table)
    model = fit(facts, spec)
    model.save(model_table, digest)
    return model


def _load_deliveries(inputs: Inputs, outputs: Outputs) -> tuple[DataFrame, DataFrame]:
    """Ingest all raw rating and movie lines, and return the updated fact table and catalog."""
    fact_table = outputs.table("facts")
    fact_table.read_or_create(inputs.numbered_facts, cluster_by=["item_id"])
    streams.stream_ingest_rating_files(inputs.spark, inputs.data_dir, outputs.folder)
    catalog = warehouse.upsert_catalog(inputs.spark, inputs.data_dir, outputs.folder)
    refresh_facts(fact_table, catalog)
    return fact_table.read(), catalog
