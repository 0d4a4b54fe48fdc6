"""Helpers that improve cluster utilisation for small jobs and inputs."""

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

T = TypeVar("T")

_MAX_CONCURRENT_JOBS = 8
_ROWS_PER_RUN = 1024
_MIN_ROWS_PER_TASK = 50_000


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(spark: SparkSession, n_rows: int, max_rows_per_task: int) -> int:
    """Return the number of tasks for `n_rows`, with at most `max_rows_per_task` rows each.

    Rounds up to a multiple of the core count unless that would make the tasks too small.
    """
    cores = spark.sparkContext.defaultParallelism
    min_tasks = math.ceil(n_rows / max_rows_per_task)
    return max(
        min_tasks,
        min(cores * math.ceil(min_tasks / cores), n_rows // _MIN_ROWS_PER_TASK),
        1,
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a file scan across all cores if it has too few splits; otherwise return it as is.

    The shuffle pays off before expensive per-row work such as hashing. Rows are shuffled in
    contiguous runs to preserve locality and keep map-side aggregation effective.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > cores:
        return df
    return df.repartition(
        cores, expr(f"monotonically_increasing_id() div {_ROWS_PER_RUN}")
    )
