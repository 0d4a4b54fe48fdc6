"""Command-line interface for `python -m halfstar`."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from halfstar.plans import (
    analysis,
    diagnosis,
    exploration,
    ingestion,
    modelling,
    prediction,
    preparation,
    retraining,
    splitting,
    streams,
    tuning,
    warehouse,
)
from halfstar.session import build_session
from halfstar.sources.scratch import scratch_scope
from halfstar.sources.tables import Outputs

_JOB_MODULES = (
    analysis,
    ingestion,
    warehouse,
    preparation,
    splitting,
    exploration,
    modelling,
    tuning,
    diagnosis,
    prediction,
    retraining,
    streams,
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find public `halfstar.plans` functions that take a data directory and return a DataFrame."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and inspect.signature(function).return_annotation is DataFrame
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    spark = build_session(options.master)
    with scratch_scope(spark):
        handlers = {
            "analyse": _analyse,
            "follow": _follow,
            "run": _run,
            "versions": _versions,
        }
        handlers[options.command](spark, options).show(options.rows, truncate=60)


def _analyse(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return analysis.analyse_archive_folder(
        spark,
        options.archive_dir,
        options.output_dir,
        not options.whole_genres,
        options.seed,
    )


def _follow(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    settle_seconds = (options.every or 0) if options.settle is None else options.settle
    return streams.stream_rating_folder(
        spark,
        options.inbox_dir,
        options.data_dir,
        options.output_dir,
        options.every,
        settle_seconds,
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = jobs()[options.job]
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, options.data_dir, options.output_dir)
    return Outputs(spark, options.output_dir).write(
        options.job, job(spark, options.data_dir)
    )


def _versions(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    table = Outputs(spark, options.output_dir).versioned(options.table)
    if not table.exists():
        raise FileNotFoundError(f"There is no versioned table in {table.path}")
    if options.restore is not None:
        table.restore(options.restore)
    return table.history().orderBy("version", ascending=False)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="Spark master URL; by default the launcher's"
    )
    common_parser.add_argument(
        "--rows", type=int, default=20, help="result rows to print"
    )

    parser = argparse.ArgumentParser(
        prog="halfstar", description="Rating analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    analyse = subparsers.add_parser(
        "analyse", parents=[common_parser], help="analyse zipped exports"
    )
    analyse.add_argument("archive_dir", help="folder of zip files")
    analyse.add_argument("output_dir", help="folder for the tables; reuse it to resume")
    analyse.add_argument(
        "--whole-genres", action="store_true", help="don't split genre lists"
    )
    analyse.add_argument("--seed", type=int, default=1, help="seed of the split")

    follow = subparsers.add_parser(
        "follow", parents=[common_parser], help="load arriving rating files"
    )
    follow.add_argument("inbox_dir", help="folder of '::'-delimited text files")
    follow.add_argument("data_dir", help="folder that holds movies.parquet")
    follow.add_argument("output_dir", help="folder for the tables; reuse it to go on")
    follow.add_argument(
        "--every", type=float, help="seconds between looks; by default look once"
    )
    follow.add_argument(
        "--settle",
        type=float,
        help="quiet seconds that make a file complete; by default --every",
    )

    run = subparsers.add_parser(
        "run", parents=[common_parser], help="run one job over a data folder"
    )
    run.add_argument("job", choices=jobs(), metavar="job", help="a name from `list`")
    run.add_argument("data_dir", help="folder of Parquet input tables")
    run.add_argument(
        "output_dir", help="folder for the job's tables, or else for its result"
    )

    versions = subparsers.add_parser(
        "versions", parents=[common_parser], help="list a table's versions"
    )
    versions.add_argument("output_dir", help="folder that holds the table")
    versions.add_argument(
        "table", help="name of a versioned table, such as serving_model"
    )
    versions.add_argument(
        "--restore", type=int, metavar="N", help="first publish version N again"
    )
    return parser
