"""Corpus table readers and the document column expressions shared by the operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, struct, xxhash64

from halfstar.sources import files


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the table `<name>.parquet`."""
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the optional table `<name>.parquet` exists in `data_dir`."""
    return files.exists(spark, files.join(data_dir, f"{name}.parquet"))


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit("")).alias("text")


def identity() -> Column:
    """Return a composite document key of id and text hash, as ids may be null or duplicated."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash")).alias(
        "identity"
    )


def row_struct() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with an operator's columns."""
    return struct("*").alias("row")


def tie_breaker(row: Column) -> Column:
    """Return a row hash that deterministically orders rows an operator otherwise ranks equally."""
    return xxhash64(row.cast("string"))
