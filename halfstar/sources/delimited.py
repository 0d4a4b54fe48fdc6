"""Read and parse the '::'-delimited text formats for ratings and catalog entries.

Neither format has a header or quoting, and a malformed line never fails a job.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    split,
    when,
)

from halfstar.sources import files
from halfstar.sources.scratch import store

SEPARATOR = "::"

# Field validation patterns, allowing leading and trailing spaces.
_INTEGER_PATTERN = r" *[0-9]{1,18} *"
_DECIMAL_PATTERN = r" *[0-9]+(?:\.[0-9]+)? *"
_HALF_STAR_PATTERN = r" *0*(?:[0-4]\.50*|[1-5](?:\.0+)?) *"
_LAST_FIELD_PATTERN = f"(?!.*{SEPARATOR}).*"
_RATING_LINE_PATTERN = SEPARATOR.join(
    [_INTEGER_PATTERN, _INTEGER_PATTERN, _HALF_STAR_PATTERN, _LAST_FIELD_PATTERN]
)


def read_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Read the text files in `directory` as rows of `file_name` and `line`."""
    return (
        spark.read.schema("line string")
        .text(directory)
        .select(files.file_name(), "line")
    )


def read_numbered_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the text files at `paths` as rows of `file_name`, 1-based `line_no` and `line`.

    Large files are still read in parallel. Each task numbers the lines of its own block, and a
    join with per-block offsets converts those numbers to line numbers within the file.
    """
    scan = spark.read.schema("line string").text(
        [files.literal(path) for path in paths]
    )
    block_start = expr("_metadata.file_block_start AS block")
    row_id = monotonically_increasing_id().alias("row")
    lines = store(scan.select(files.file_name(), block_start, row_id, "line"))
    blocks = lines.groupBy("file_name", "block").agg(
        expr("count(1) n"), expr("max(row) last")
    )
    running_count = F.sum("n").over(Window.partitionBy("file_name").orderBy("block"))
    offsets = blocks.select(
        "file_name", "block", (running_count - col("last")).alias("shift")
    )
    lines_with_offsets = lines.join(offsets, ["file_name", "block"])
    return lines_with_offsets.selectExpr("file_name", "row + shift AS line_no", "line")


def is_rating_line() -> Column:
    """Check whether the `line` column holds a valid rating record."""
    return _matches(col("line"), _RATING_LINE_PATTERN)


def parse_valid_ratings(lines: DataFrame) -> DataFrame:
    """Parse valid `user_id::item_id::rating::ts` lines into typed columns, keeping duplicates.

    An unparseable timestamp becomes a null `ts` and doesn't invalidate the rating.
    """
    # Splitting on a single colon avoids a regex. The odd-indexed tokens are then empty.
    tokens = split("line", ":", 7)
    return lines.filter(is_rating_line()).select(
        get(tokens, 0).try_cast("bigint").alias("user_id"),
        get(tokens, 2).try_cast("bigint").alias("item_id"),
        get(tokens, 4).try_cast("double").alias("rating"),
        _parse_integer(get(tokens, 6)).alias("ts"),
    )


def get_rejected_ratings(lines: DataFrame) -> DataFrame:
    """Return the rows `parse_valid_ratings` drops, with the first failed check as `reason`."""
    fields = split("line", SEPARATOR)
    reason = (
        when(array_size(fields) != 4, "field_count")
        .when(~_matches(get(fields, 0), _INTEGER_PATTERN), "user_id")
        .when(~_matches(get(fields, 1), _INTEGER_PATTERN), "item_id")
        .when(~_matches(get(fields, 2), _DECIMAL_PATTERN), "rating_format")
        .otherwise("rating_scale")
    )
    return lines.filter(~is_rating_line()).withColumn("reason", reason)


def parse_movies(lines: DataFrame) -> DataFrame:
    """Add the fields of `item_id::title::genres` lines; `item_id` is null if it is no number.

    Missing fields are empty, and anything after the second separator belongs to `genres`.
    """
    fields = split("line", SEPARATOR, 3)
    return lines.withColumns(
        {
            "item_id": _parse_integer(get(fields, 0)),
            "title": coalesce(get(fields, 1), lit("")),
            "genres": coalesce(get(fields, 2), lit("")),
        }
    )


def get_rejected_movies(lines: DataFrame) -> DataFrame:
    """Return the catalog lines that lack a valid `item_id`, with a rejection `reason`."""
    rejected_lines = parse_movies(lines).filter(col("item_id").isNull())
    return rejected_lines.select(*lines.columns, lit("item_id").alias("reason"))


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"(?s)\A{pattern}\z")


def _parse_integer(field: Column) -> Column:
    return when(_matches(field, _INTEGER_PATTERN), field.try_cast("bigint"))
