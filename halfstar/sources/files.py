"""File and directory utilities for the session's configured Hadoop file system."""

import os
import re
from collections.abc import Iterable
from contextlib import closing, suppress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, replace, substring_index, url_decode
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

# Cap the micro-batch size so that little work is lost if a job stops while processing a backlog.
FILES_PER_BATCH = 1000


def join(folder: str, *parts: str) -> str:
    """Join path segments onto the path or URI `folder`."""
    return "/".join([str(folder).rstrip("/"), *parts])


def literal(path: str) -> str:
    """Escape glob characters so that Spark readers treat `path` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def file_name(uri_col: str = "_metadata.file_path") -> Column:
    """Extract the file name from a URI column, which defaults to each row's source file."""
    encoded_name = replace(substring_index(uri_col, "/", -1), lit("+"), lit("%2B"))
    return url_decode(encoded_name).alias("file_name")


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the `file_name` of each input file of `df`, including empty files.

    The result is built in the JVM from Spark's file listing, so no paths are transferred to Python.
    """
    spark = df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    uris_jdf = spark._jsparkSession.createDataset(uris, string_encoder).toDF()
    return DataFrame(uris_jdf, spark).select(file_name("value"))


def list_file_metadata(spark: SparkSession, *locations: str) -> DataFrame:
    """Return `path`, `n_bytes` and `modified` for non-hidden, non-empty files without opening them."""
    files_df = spark.read.format("binaryFile").load(
        [literal(path) for path in locations]
    )
    return files_df.selectExpr(
        "path", "length AS n_bytes", "modificationTime AS modified"
    )


def build_stream_reader(
    spark: SparkSession, schema: StructType | str, files_per_batch: int
) -> DataStreamReader:
    """Build a file stream reader, overriding Spark's default of skipping files over a week old."""
    reader = spark.readStream.schema(schema)
    return reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge="100000d")


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the URI of `path` with its scheme and authority, as Spark would resolve it."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def get_absolute_path(spark: SparkSession, path: str) -> str:
    """Like `get_qualified_uri`, but return a path for Spark instead of a percent-encoded URI."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create `folder` and its parent directories if they don't exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in `folder`, or an empty list if it doesn't exist."""
    return [status.getPath().getName() for status in _list_statuses(spark, folder)]


def list_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the size in bytes of each entry in `folder`, keyed by name."""
    return {
        status.getPath().getName(): status.getLen()
        for status in _list_statuses(spark, folder)
    }


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def move(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a file or directory unless `target` exists, and return whether it was renamed."""
    file_system, target_path = resolve_hadoop_path(spark, target)
    if file_system.exists(target_path):
        return False
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"Can't move {source} to {target}")
    return True


def claim(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a file within its directory unless `target` exists, and return whether it succeeded.

    Only one concurrent caller succeeds. HDFS rejects a rename onto an existing file. A local rename
    would overwrite it, so a hard link is used instead where the local file system supports it.
    `source` may or may not exist afterwards.
    """
    file_system, target_path = resolve_hadoop_path(spark, target)
    paths = [
        file_system.makeQualified(path)
        for path in (resolve_hadoop_path(spark, source)[1], target_path)
    ]
    if file_system.getUri().getScheme() == "file":
        with suppress(OSError):
            os.link(*(path.toUri().getPath() for path in paths))
            return True
    if not file_system.exists(target_path) and file_system.rename(*paths):
        return True
    if not file_system.exists(target_path):
        raise OSError(f"Can't move {source} to {target}")
    return False


def move_within(
    spark: SparkSession, folder: str, moves: Iterable[Iterable[str]]
) -> None:
    """Apply renames relative to `folder` in order, skipping any whose target already exists."""
    for source, target in moves:
        move(spark, join(folder, source), join(folder, target))


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete `path`. Use only on paths that the caller created in this run."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


def _list_statuses(spark: SparkSession, folder: str) -> Iterable:
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    return (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
