"""Schemas and readers for a data directory's input tables, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.sources import files

SCHEMAS = {
    "ratings": "user_id bigint, item_id bigint, rating double, ts bigint",
    "movies": "item_id bigint, title string, genres string",
    "rating_archives": "archive_id bigint, file_name string, content binary",
    "rating_lines": "file_name string, line_no bigint, line string",
    "movie_lines": "file_name string, line_no bigint, line string",
    "rating_feed": (
        "event_id bigint, user_id bigint, item_id bigint, rating double, ts bigint, "
        "received_at timestamp_ltz"
    ),
    "prediction_requests": "request_id bigint, user_id bigint, item_id bigint",
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        files.join(data_dir, f"{name}.parquet")
    )


def stream_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = files.FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a stream of Parquet files, including those that arrive later."""
    reader = files.build_stream_reader(spark, SCHEMAS[name], files_per_batch)
    # A plain path must be a directory, while a glob can match a directory or a single file.
    return reader.parquet(files.join(data_dir, f"{{{name}.parquet}}"))
