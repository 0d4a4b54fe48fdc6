"""Convert epoch timestamps to calendar units in UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, date_from_unix_date, lit

SECONDS_PER_DAY = 86_400


def floor_divide(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full 64-bit range."""
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def epoch_day(seconds: Column) -> Column:
    """Convert epoch seconds to whole days since the Unix epoch."""
    return floor_divide(seconds, SECONDS_PER_DAY)


def week_of_day(day: Column) -> Column:
    """Convert an `epoch_day` to whole weeks since the Unix epoch."""
    return floor_divide(day, 7)


def utc_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(epoch_day(seconds).try_cast("int"))
