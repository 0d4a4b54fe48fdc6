"""Materialize intermediate results in the shared scratch directory and clean them up.

Staged data survives executor loss and truncates the lineage of downstream plans. A join of staged
tables also has only a shuffle on each side, which lets adaptive query execution broadcast a side
that turns out to be small, or split a skewed partition across several tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id
from pyspark.sql.types import StructType

from halfstar.functions import wide
from halfstar.sources import files
from halfstar.sources.scratch import WRITE_OPTIONS, new_scratch_path, step_settings


@dataclass(frozen=True)
class Staged:
    """A materialized DataFrame (`rows`) and the scratch directory that backs it."""

    rows: DataFrame
    _folder: str

    def discard(self) -> None:
        """Delete the staged files. Any derived DataFrames must already have been written."""
        files.remove(self.rows.sparkSession, self._folder)


def stage(df: DataFrame) -> Staged:
    """Materialize `df` in a new scratch directory."""
    path = new_scratch_path(df.sparkSession, "step")
    return Staged(write_step(df, path), path)


def write_step(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `df` as Parquet to `path`, which must not exist yet, and read it back."""
    spark = df.sparkSession
    with step_settings(spark):
        df.write.options(**WRITE_OPTIONS).partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def schema_with(df: DataFrame, columns_ddl: str) -> StructType:
    """Return the schema of `df` with the columns defined in `columns_ddl` appended."""
    return StructType([*df.schema, *StructType.fromDDL(columns_ddl)])


def with_start_offsets(
    df: DataFrame, order_by: Sequence[Column | str], size_col: str
) -> DataFrame:
    """Add `start`, the sum of `size_col` over all preceding rows when sorted by `order_by`.

    Running totals are computed per range partition; only partition totals reach the driver.
    """
    staged = stage(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    totals = dict(staged.rows.groupBy("_range").sum(size_col).collect())
    offsets = accumulate(
        (totals.get(i, 0) for i in range(max(totals, default=0))), initial=0
    )
    partition_offset = expr(wide.array(f"{offset}L" for offset in offsets) + "[_range]")
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    start = partition_offset + F.sum(size_col).over(window) - col(size_col)
    return staged.rows.withColumn("start", start).drop("_range")
