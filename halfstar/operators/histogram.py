"""Histograms with right-closed bins centered on multiples of the bin width."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, log10

# Values that differ only by floating-point error go into a single bin of the fallback width.
_ZERO_RANGE_TOLERANCE = 1e-9
_FALLBACK_BIN_WIDTH = 0.1
# Keeps a value on a bin edge in the lower bin when floating-point error pushes it just above.
_EDGE_TOLERANCE = 1e-8


def histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Return the non-empty bins of `column` as `bin`, `low_edge`, `high_edge` and `n_values`.

    The bin width is `(max - min) / (bins - 1)`. `df` is scanned twice, so it should be
    materialized.
    """
    if bins < 2:
        raise ValueError(f"A histogram needs at least two bins, not {bins}")
    value_range = df.agg(F.max(column) - F.min(column)).first()[0] or 0.0
    width = (
        value_range / (bins - 1)
        if value_range >= _ZERO_RANGE_TOLERANCE
        else _FALLBACK_BIN_WIDTH
    )
    counts = df.groupBy(
        ceil(col(column) / width - 0.5 - _EDGE_TOLERANCE).alias("bin")
    ).count()
    return counts.select(
        "bin",
        ((col("bin") - 0.5) * width).alias("low_edge"),
        ((col("bin") + 0.5) * width).alias("high_edge"),
        col("count").alias("n_values"),
    )


def log_histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Return a log-scale `histogram` of positive values, with bin edges in the original units."""
    binned = histogram(df.select(log10(column).alias(column)), column, bins)
    return binned.withColumns(
        {edge: F.pow(10.0, edge) for edge in ("low_edge", "high_edge")}
    )
