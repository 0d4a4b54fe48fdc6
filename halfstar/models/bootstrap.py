"""Poisson bootstrap confidence intervals for validation RMSE.

Instead of sampling rows, each resample gives every row a Poisson(1) weight, so a group of c
duplicate rows gets a Poisson(c) weight. This takes one pass and no coordination between tasks.
The weights are seeded by a hash of the row, so the intervals are reproducible regardless of row
order.
"""

import math
import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    percentile,
    stddev_samp,
    when,
    xxhash64,
)

from halfstar.functions import wide
from halfstar.functions.vectors import to_lists, to_matrix
from halfstar.models.comparison import NESTED_MODELS
from halfstar.models.fitting import ModelFamily
from halfstar.sources.scratch import store

# Pickle by value so that executors can run these helpers without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESAMPLES = 200


def rmse_intervals(
    family: ModelFamily,
    validation: DataFrame,
    resamples: int = RESAMPLES,
    confidence: float = 0.95,
    seed: int = 1,
) -> DataFrame:
    """Return the RMSE of each nested model with its standard error and confidence interval.

    Rows are deduplicated and counted before the join widens them, so effects are looked up once
    per distinct row. The original validation set is scored in the same pass, as an extra resample.
    """
    row_counts = store(
        validation.groupBy(*validation.columns).agg(expr("count(1) AS _copies"))
    )
    # A null prediction becomes NaN, which propagates through the sums and nulls the model's RMSE.
    squared_errors = [
        f"coalesce(pow(rating - {family.prediction_sql(spec)}, 2), double('NaN'))"
        for spec in family.specs
    ]
    distinct_rows = family.look_up(row_counts).select(
        xxhash64(lit(seed), *validation.columns).alias("row_hash"),
        col("_copies").alias("copies"),
        expr(f"{wide.array(['1D', *squared_errors])} AS terms"),
    )
    sum_partition = partial(_weighted_sums, resamples, len(squared_errors) + 1)
    partial_sums = distinct_rows.mapInArrow(
        sum_partition, "resample bigint, sums array<double>"
    )
    rmse_sql = wide.array(
        f"nanvl(sqrt(try_divide(sum(sums[{i + 1}]), sum(sums[0]))), NULL)"
        for i in range(len(squared_errors))
    )
    tail_prob = (1 - confidence) / 2
    is_bootstrap = col("resample") < resamples
    bootstrap_rmse = when(is_bootstrap, col("error"))
    intervals = (
        partial_sums.groupBy("resample")
        .agg(expr("bigint(sum(sums[0])) AS n"), expr(f"{rmse_sql} AS errors"))
        .selectExpr("resample", "n", "posexplode(errors) AS (model_no, error)")
        .groupBy(expr("model_no + 1 AS step"))
        .agg(
            F.max(when(~is_bootstrap, col("n"))).alias("n"),
            F.max(when(~is_bootstrap, col("error"))).alias("rmse"),
            stddev_samp(bootstrap_rmse).alias("std_error"),
            percentile(bootstrap_rmse, tail_prob).alias("ci_low"),
            percentile(bootstrap_rmse, 1 - tail_prob).alias("ci_high"),
        )
    )
    methods = family.spark.tvf.posexplode(lit(list(NESTED_MODELS)))
    steps = methods.selectExpr("pos + 1 AS step", "col AS method")
    return steps.join(intervals, "step", "left").fillna(0, ["n"])


def poisson_weights(
    row_hashes: np.ndarray, counts: np.ndarray, resamples: int
) -> np.ndarray:
    """Return bootstrap weights, with one row per group of duplicates and one column per resample.

    Uses inverse transform sampling: each (group, resample) pair is hashed to a uniform value and
    mapped through the inverse CDF of Poisson(group size). The constants come from SplitMix64.
    """
    increments = np.arange(1, resamples + 1, dtype=np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    bits = row_hashes.view(np.uint64)[:, None] + increments
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> np.uint64(shift)
        bits *= np.uint64(multiplier)
    uniforms = bits / 2.0**64
    weights = np.empty(bits.shape, np.int64)
    for size in np.unique(counts):
        lower_bound, cdf = _poisson_cdf(size)
        weights[counts == size] = lower_bound + np.searchsorted(
            cdf, uniforms[counts == size]
        )
    return weights


def _poisson_cdf(mean: int) -> tuple[int, np.ndarray]:
    """Return the lower bound and values of a truncated Poisson CDF. Omitted mass is below 1e-20."""
    half_width = 10 * math.isqrt(mean) + 30
    lower_bound = max(mean - half_width, 0)
    log_ratios = np.log(mean / np.arange(lower_bound + 1, mean + half_width))
    cdf = np.cumsum(np.exp(np.cumsum(np.append(0, log_ratios))))
    return lower_bound, cdf / cdf[-1]


def _weighted_sums(
    resamples: int, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's weighted sums per resample, with the original sample as the last row."""
    sums = np.zeros((resamples + 1, width))
    for batch in filter(len, batches):
        counts = batch["copies"].to_numpy()
        terms = to_matrix(batch["terms"], width)
        weights = poisson_weights(
            batch["row_hash"].to_numpy(), counts, resamples
        ).astype(float)
        sums[:-1] += weights.T @ terms
        sums[-1] += counts @ terms
    yield pa.record_batch({"resample": np.arange(len(sums)), "sums": to_lists(sums)})
