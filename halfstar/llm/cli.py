"""Command-line interface for `python -m halfstar.llm`."""

import argparse
import inspect
from collections.abc import Sequence

from halfstar.llm import jobs
from halfstar.session import build_session
from halfstar.sources import files
from halfstar.sources.scratch import scratch_scope
from halfstar.sources.tables import Outputs

JOBS = {
    name: function
    for name, function in inspect.getmembers(jobs, inspect.isfunction)
    if function.__module__ == jobs.__name__
    and not name.startswith("_")
    and "data_dir" in inspect.signature(function).parameters
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result to a table named after the job."""
    parser = argparse.ArgumentParser(
        prog="halfstar.llm", description="Corpus jobs on Spark."
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("data_dir", help="folder of Parquet input tables")
    parser.add_argument(
        "output_dir", help="folder for the result, and for any `files` of the job"
    )
    parser.add_argument("--master", help="Spark master URL; by default the launcher's")
    options = parser.parse_args(argv)

    spark = build_session(options.master)
    job = JOBS[options.job]
    writes_files = "output_dir" in inspect.signature(job).parameters
    extra_args = [files.join(options.output_dir, "files")] if writes_files else []
    with scratch_scope(spark):
        result_df = job(spark, options.data_dir, *extra_args)
        Outputs(spark, options.output_dir).write(options.job, result_df).show(
            truncate=60
        )
