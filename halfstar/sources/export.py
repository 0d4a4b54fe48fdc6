"""Export raw input stored in tables back to its original file format."""

import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, regexp_replace

from halfstar.sources import files

# Pickle by value so executors can run this module's helpers without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def as_text_lines(lines: DataFrame) -> DataFrame:
    """Select and sanitize the `line` column so that each row is written as one line of text.

    Embedded line breaks and byte order marks wouldn't round-trip, so they become U+FFFD.
    """
    return lines.select(regexp_replace("line", "[\r\n\ufeff]", "\ufffd").alias("line"))


def export_archives(archives: DataFrame, output_dir: str) -> None:
    """Write each archive's `content` to a zip file, with names that sort in `archive_id` order.

    Spark has no binary file writer, so tasks write the files directly. Retries are idempotent:
    they write the same bytes under the same names.
    """
    spark = archives.sparkSession
    files.make_folder(spark, output_dir)
    uri = files.get_qualified_uri(spark, output_dir).replace("s3a://", "s3://", 1)
    written_ids = archives.select("archive_id", "content").mapInArrow(
        lambda batches: _write_archives(batches, uri), "archive_id bigint"
    )
    written_ids.write.format("noop").mode("append").save()


def parse_archive_id() -> Column:
    """Parse the `archive_id` from an exported archive's `file_name`."""
    digits = "CAST(regexp_extract(file_name, '([0-9]+)') AS DECIMAL(20))"
    return expr(f"bigint({digits} - IF(file_name LIKE '-%', {2**63}BD, 0))")


def _write_archives(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    fs, output_dir = pyarrow.fs.FileSystem.from_uri(uri)
    for batch in batches:
        for archive_id, content in zip(
            batch["archive_id"].to_pylist(), batch["content"]
        ):
            with fs.open_output_stream(
                f"{output_dir}/{_format_file_name(archive_id)}"
            ) as file:
                file.write(content.as_py() or b"")
        yield batch.select(["archive_id"])


def _format_file_name(archive_id: int) -> str:
    """Build a sortable, zero-padded name; negative IDs are offset by 2**63 and prefixed by '-'."""
    return (
        f"{archive_id:019d}.zip"
        if archive_id >= 0
        else f"-{archive_id + 2**63:019d}.zip"
    )
