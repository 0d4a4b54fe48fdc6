"""Ranking and top-k selection that avoid shuffling a large table or group into a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, inline, struct, when

from halfstar.functions import wide
from halfstar.sources.scratch import freeze

# Scores equal to this many decimals are tied, so summation order cannot affect which ranks first.
TIE_DECIMALS = 9


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str = "place",
    materialise: Callable[[DataFrame], DataFrame] = freeze,
) -> DataFrame:
    """Add consecutive row numbers, starting at 1 and ordered by `order_by`.

    An unpartitioned window would sort everything in one task. Instead, a range sort numbers rows
    within each partition, and only per-partition statistics are collected to compute offsets.
    """
    sorted_df = materialise(
        df.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS _partition",
            "monotonically_increasing_id() AS _id",
        )
    )
    partition_stats = (
        sorted_df.groupBy("_partition").agg(F.min("_id"), count("_id")).collect()
    )
    offsets, next_row_number = {}, 1
    for partition_id, first_id, n_rows in sorted(partition_stats):
        offsets[partition_id] = next_row_number - first_id
        next_row_number += n_rows
    offsets_sql = wide.array(
        f"{offsets.get(i, 0)}L" for i in range(max(offsets, default=0) + 1)
    )
    row_number = expr(f"_id + {offsets_sql}[_partition]")
    return sorted_df.withColumn(output_col, row_number).drop("_partition", "_id")


def top_k_per_group(
    df: DataFrame,
    group_by: str | list[str],
    order_by: Sequence[Column | str],
    k: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the top `k` rows of each group with their rank.

    Spark limits each group to `k` rows per task before the shuffle, provided `k` is within
    `spark.sql.optimizer.windowGroupLimitThreshold`, so a large group is never shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(group_by).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= k)


def best_score(*tie_breakers: str) -> Column:
    """Aggregate to a struct of the lowest non-null `rmse` and its lowest `tie_breakers` values."""
    return F.min(when(col("rmse").isNotNull(), _score_sort_key(tie_breakers)))


def mark_best(scores: DataFrame, *tie_breakers: str) -> DataFrame:
    """Add an `is_best` column that flags the row selected by `best_score`.

    `scores` has one row per candidate model, so its size is set by the caller, not by the data.
    """
    aggregated = scores.agg(
        collect_list(struct("*")).alias("candidates"),
        best_score(*tie_breakers).alias("best"),
    )
    return aggregated.select(inline("candidates"), "best").select(
        *scores.columns,
        _score_sort_key(tie_breakers).eqNullSafe(col("best")).alias("is_best"),
    )


def _score_sort_key(tie_breakers: Sequence[str]) -> Column:
    return struct(F.round("rmse", TIE_DECIMALS).alias("rounded"), *tie_breakers, "rmse")
