"""The end-to-end analysis pipeline, from zip archives to the leaderboard, in resumable stages."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from halfstar.concurrency import run_concurrently
from halfstar.models.additive import AdditiveModel
from halfstar.models.comparison import compare_models
from halfstar.models.diagnostics import effect_distributions
from halfstar.models.spec import ModelSpec
from halfstar.models.sweeps import best_model
from halfstar.operators.facts import FACT_SCHEMA, build_facts, with_titles
from halfstar.operators.profile import PROFILE_TABLES, profile_tables
from halfstar.operators.split import split_rows
from halfstar.plans.ingestion import (
    INGESTED_TABLES,
    load_archive_folder,
    load_stored_archives,
)
from halfstar.sources.archives import fingerprint, list_archives
from halfstar.sources.dataset import SCHEMAS, read_input
from halfstar.sources.tables import Outputs

SPLIT_TABLES = ("train", "validation")


class Stage(NamedTuple):
    """A pipeline stage that is complete once its output `tables` have been written."""

    tables: Sequence[str]
    run: Callable[[Outputs], object]

    def resume(self, outputs: Outputs) -> None:
        """Run the stage unless it has already completed for the same input."""
        if not outputs.finished(*self.tables):
            self.run(outputs)


def analyse_archive_folder(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str,
    split_genres: bool = True,
    seed: int = 1,
) -> DataFrame:
    """Ingest, split, profile, fit and tune; write every table and return the leaderboard.

    Rerunning after an interruption skips completed stages. If the zip files or the settings have
    changed, all stages run again.
    """
    source_fingerprint = fingerprint(list_archives(spark, archive_dir))
    ingest = partial(load_archive_folder, archive_dir)
    return _analyse(spark, ingest, source_fingerprint, output_dir, split_genres, seed)


def archives_to_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline on the stored zip archives and compare six rating predictors."""
    source_fingerprint = fingerprint(read_input(spark, data_dir, "rating_archives"))
    return _analyse(
        spark, partial(load_stored_archives, data_dir), source_fingerprint, output_dir
    )


def _analyse(
    spark: SparkSession,
    ingest: Callable[[Outputs], object],
    source: str,
    output_dir: str | None,
    split_genres: bool = True,
    seed: int = 1,
) -> DataFrame:
    settings_tag = f"{'split' if split_genres else 'whole'}_genres_seed{seed}".replace(
        "-", "minus"
    )
    outputs = Outputs(spark, output_dir, tag=f"{source}_{settings_tag}")
    Stage(INGESTED_TABLES, ingest).resume(outputs)
    Stage(
        SPLIT_TABLES, partial(_run_split_stage, split_genres=split_genres, seed=seed)
    ).resume(outputs)
    run_concurrently(
        spark,
        partial(Stage(PROFILE_TABLES, _run_profile_stage).resume, outputs),
        partial(Stage(["leaderboard"], _run_comparison_stage).resume, outputs),
    )
    leaderboard = outputs.table("leaderboard").read()
    return leaderboard.select(
        "step", "method", "lam", "n_train", "n_validation", "rmse", "is_best"
    )


def _run_split_stage(outputs: Outputs, split_genres: bool, seed: int) -> None:
    ratings, movies = (
        outputs.table(name).read(SCHEMAS[name]) for name in ("ratings", "movies")
    )
    split = split_rows(build_facts(ratings, movies, split_genres, titles=False), seed)
    outputs.write_all(
        dict(zip(SPLIT_TABLES, with_titles(movies, split.train, split.validation)))
    )


def _run_profile_stage(outputs: Outputs) -> None:
    train = outputs.table("train").read(FACT_SCHEMA)
    outputs.write_all(
        profile_tables(train, outputs.table("movies").read(SCHEMAS["movies"]))
    )


def _run_comparison_stage(outputs: Outputs) -> None:
    """Write both models and their chart tables, then the leaderboard to mark the stage complete."""
    comparison = compare_models(
        *(outputs.table(name).read(FACT_SCHEMA) for name in SPLIT_TABLES)
    )
    models = {
        "model": comparison.family.model(ModelSpec.plain()),
        "regularized_model": best_model(comparison.family, comparison.curve),
    }
    run_concurrently(
        outputs.spark,
        lambda: outputs.write("lambda_curve", comparison.curve),
        lambda: outputs.write(
            "effect_histograms", effect_distributions(models["model"])
        ),
        *(
            partial(
                m.save if m else AdditiveModel.withdraw,
                outputs.versioned(name),
                outputs.tag,
            )
            for name, m in models.items()
        ),
    )
    outputs.write("leaderboard", comparison.leaderboard)
