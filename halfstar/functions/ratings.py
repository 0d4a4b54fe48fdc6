"""Rating scale validation and mergeable aggregates for the mean and standard deviation."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, greatest, least, lit, sqrt, when

# Valid rating values, in half-star increments.
RATING_SCALE = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
SCALE_MIDPOINT = sum(RATING_SCALE) / len(RATING_SCALE)


def is_on_scale() -> Column:
    """Check whether `rating` is in `RATING_SCALE`; null if the rating is null."""
    return expr(f"rating IN {RATING_SCALE}")


def is_valid_rating() -> Column:
    """Check that `user_id` and `item_id` are non-null and `rating` is on the scale."""
    return col("user_id").isNotNull() & col("item_id").isNotNull() & is_on_scale()


def invalid_reason() -> Column:
    """Return the first validation failure for a rating row, or null if the row is valid."""
    return (
        when(col("user_id").isNull(), "no_user")
        .when(col("item_id").isNull(), "no_item")
        .when(col("rating").isNull(), "no_rating")
        .when(~is_on_scale(), "rating_scale")
    )


def rating_totals() -> list[Column]:
    """Return the count (`n`), sum (`total`) and sum of squares (`total_sq`) of `rating`.

    Half-star values sum exactly in floating point, so partial aggregates can be merged in any
    order, across partitions or micro-batches, without changing the mean or standard deviation.
    """
    return [
        expr("count(1) AS n"),
        expr("sum(rating) AS total"),
        expr("sum(rating * rating) AS total_sq"),
    ]


def merged_totals() -> list[Column]:
    """Return expressions that merge partial aggregates from `rating_totals`."""
    return [
        expr("coalesce(sum(n), 0) AS n"),
        expr("sum(total) AS total"),
        expr("sum(total_sq) AS total_sq"),
    ]


def mean_rating() -> Column:
    """Compute the mean from rating totals; null if there are no ratings."""
    return expr("try_divide(total, n) AS mean_rating")


def squared_deviations() -> Column:
    """Compute the sum of squared deviations from the mean using rating totals."""
    return expr("greatest(total_sq - total * try_divide(total, n), 0)")


def std_rating() -> Column:
    """Compute the sample standard deviation from rating totals; null for fewer than two ratings."""
    n = col("n")
    return when(n > 1, sqrt(squared_deviations() / (n - 1))).alias("std_rating")


def clip_to_scale(prediction: Column) -> Column:
    """Clip a non-null prediction to the range of the rating scale."""
    return greatest(lit(RATING_SCALE[0]), least(lit(RATING_SCALE[-1]), prediction))
