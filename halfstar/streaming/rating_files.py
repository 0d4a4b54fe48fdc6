"""Incremental ingestion of rating files into the fact table, loading each line exactly once.

Two tracking tables keep the work proportional to the new data. `seen_files` records each file's
path, size and modification time, so only new or modified files are opened. `loaded_lines` is a
bitmap of ingested lines, so a file that is appended to or redelivered contributes only its new
lines. A line is identified by its `file_name` and `line_no`.

A truncated line can still look valid, so the last line of a text file that may still be growing
is deferred until the file changes again or its settle period expires.
"""

import math
import time
from collections.abc import Sequence
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, substring_index

from halfstar.concurrency import run_concurrently
from halfstar.operators.facts import (
    FACT_SCHEMA,
    build_numbered_facts,
    build_numbered_catalog,
)
from halfstar.operators.lookup import KeyedTable, attach, build_keyed_table, anti_join
from halfstar.operators.merge import find_rows
from halfstar.sources import files
from halfstar.sources.dataset import SCHEMAS
from halfstar.sources.delimited import (
    parse_valid_ratings,
    is_rating_line,
    read_numbered_lines,
    get_rejected_ratings,
)
from halfstar.sources.scratch import scratch_scope
from halfstar.sources.tables import Outputs, Table
from halfstar.streaming.sinks import Batch, AggregateSpec, append_once, start_stream

_ARRIVALS_SCHEMA = "path string, n_bytes bigint, modified timestamp_ltz, format string, is_open boolean"
# File extensions that Spark decompresses on read.
_COMPRESSED_FILE_PATTERN = r"\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"
_CLEARED_TAG = "cleared"
# Each row's `bits` is a bitmap of the 64 lines starting at `64 * word`.
_LOADED_LINES = AggregateSpec(
    "file_name string, word bigint, bits bigint",
    keys=("file_name", "word"),
    merges={"bits": "bit_or"},
)
_LINE_BIT = "shiftright(line_no, 6) AS word", "shiftleft(1L, int(line_no & 63)) AS bit"
_DELIVERED_FILES = AggregateSpec(
    "file_name string, n_lines bigint, n_loaded bigint, n_rejected bigint",
    keys=("file_name",),
    merges={"n_lines": "sum", "n_loaded": "sum", "n_rejected": "sum"},
)


def _read_stored_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return spark.read.schema(SCHEMAS["rating_lines"]).parquet(
        *map(files.literal, paths)
    )


_READERS = {"text": read_numbered_lines, "parquet": _read_stored_lines}


class RatingLoader:
    """Appends delivered lines to `facts`, or with their place to `rejected_rating_lines`.

    `delivered_files` counts for each file how many lines went which way. Text files are told apart
    by name, and may grow at their end. A line that changes after it was taken isn't read again.
    """

    def __init__(self, outputs: Outputs, movies: DataFrame):
        self.outputs, self.movies = outputs, movies
        self._arrivals = Table(outputs.spark, files.join(outputs.folder, "arrivals"))
        self._seen = outputs.table("seen_files")
        self._pending = outputs.table("pending_lines")
        self._loaded = outputs.table("loaded_lines")
        self._delivered = outputs.table("delivered_files")

    def announce(
        self,
        location: str,
        format: str = "text",
        files_per_batch: int = files.FILES_PER_BATCH,
        settle_seconds: float = 0,
    ) -> int:
        """Enqueue new and modified files from `location` in `arrivals` and return their count.

        Files are '::'-delimited 'text', or 'parquet' with columns `file_name`, `line_no` and
        `line`. They must stay in place until `catch_up` has loaded them.

        A file modified within the last `settle_seconds` is treated as open for writing. Open plain
        text files are loaded except for their last line. Other open files are deferred, since they
        cannot be read partially.
        """
        if format not in _READERS:
            raise ValueError(
                f"Rating files are {' or '.join(_READERS)}, not {format!r}"
            )
        readable_files = _filter_readable_files(
            files.list_file_metadata(self.outputs.spark, location),
            format,
            settle_seconds,
        )
        is_queue_cleared = _is_cleared(self._arrivals)
        known_files = self._seen.read(_ARRIVALS_SCHEMA).union(
            self._arrivals.read(_ARRIVALS_SCHEMA)
        )
        new_files = build_keyed_table(
            readable_files.join(known_files, readable_files.columns, "left_anti"),
            "path",
        )
        if new_files.n_rows:
            batches = new_files.frame.repartitionByRange(
                math.ceil(new_files.n_rows / files_per_batch), "path"
            )
            self._arrivals.rewrite(
                self._arrivals.data_files() if is_queue_cleared else [], batches
            )
        return new_files.n_rows

    def catch_up(self) -> None:
        """Load all queued files. Each data file of `arrivals` is processed as one micro-batch."""
        if not _is_cleared(self._arrivals):
            reader = files.build_stream_reader(
                self.outputs.spark, _ARRIVALS_SCHEMA, files_per_batch=1
            )
            queue = reader.parquet(files.literal(self._arrivals.path))
            start_stream(
                queue, self._load, self.outputs.folder, "rating_files"
            ).awaitTermination()
            for table in (self._pending, self._arrivals):
                table.replace(table.read_files([]), _CLEARED_TAG)

    def facts(self) -> DataFrame:
        """Return all fact rows loaded so far."""
        return self.outputs.table("facts").read(FACT_SCHEMA)

    def delivered_files(self) -> DataFrame:
        """Return `n_lines`, `n_loaded` and `n_rejected` for each `file_name` ingested so far."""
        return self._delivered.read(_DELIVERED_FILES.schema)

    @cached_property
    def _catalog(self) -> KeyedTable:
        return build_numbered_catalog(self.movies)

    def _load(self, arrivals: DataFrame, batch: Batch) -> None:
        # Stage the lines first so that every table gets the same input, even if the batch is
        # interrupted and its source files or the tracking table change before the retry.
        if not batch.is_in(self._pending):
            with scratch_scope(self.outputs.spark):
                self._pending.replace(
                    self._not_loaded(self._read(arrivals)), batches=batch.mark
                )
        lines = self._pending.read()
        facts = build_numbered_facts(parse_valid_ratings(lines), self._catalog)
        line_bits = lines.selectExpr("file_name", *_LINE_BIT).withColumnRenamed(
            "bit", "bits"
        )
        counts = lines.select(
            "file_name", is_rating_line().cast("bigint").alias("n_loaded")
        )
        counts = counts.selectExpr("*", "1L AS n_lines", "1 - n_loaded AS n_rejected")
        rejected_table = self.outputs.table("rejected_rating_lines")
        run_concurrently(
            self.outputs.spark,
            partial(append_once, self.outputs.table("facts"), facts, batch),
            partial(append_once, rejected_table, get_rejected_ratings(lines), batch),
            partial(append_once, self._seen, arrivals, batch),
            partial(_LOADED_LINES.add, self._loaded, line_bits, batch),
            partial(_DELIVERED_FILES.add, self._delivered, counts, batch),
        )

    def _read(self, arrivals: DataFrame) -> DataFrame:
        """Read the lines of one batch of files. `announce` bounds the number of files per batch."""
        spark = self.outputs.spark
        paths_by_format = arrivals.groupBy("format").agg(collect_set("path")).collect()
        dfs = []
        for format, paths in paths_by_format:
            lines = _READERS[format](spark, paths)
            dfs.append(
                _drop_incomplete_lines(lines, paths, arrivals)
                if format == "text"
                else lines
            )
        return reduce(DataFrame.unionByName, dfs or [_read_stored_lines(spark, [])])

    def _not_loaded(self, lines: DataFrame) -> DataFrame:
        if not self._loaded.exists():
            return lines
        keys = _LOADED_LINES.keys
        indexed_lines = lines.selectExpr("*", *_LINE_BIT)
        bitmaps = find_rows(
            self._loaded,
            build_keyed_table(indexed_lines.select(*keys).distinct(), *keys),
        )
        joined = attach(indexed_lines, build_keyed_table(bitmaps, *keys))
        return joined.filter("coalesce(bits, 0) & bit = 0").select(*lines.columns)


def _filter_readable_files(
    file_metadata: DataFrame, format: str, settle_seconds: float
) -> DataFrame:
    """Return the files that can be read now, with `format` and `is_open` columns added."""
    is_recent = col("modified").cast("double") > time.time() - settle_seconds
    is_open = lit(settle_seconds > 0) & is_recent
    is_plain_text = lit(format == "text") & ~col("path").rlike(_COMPRESSED_FILE_PATTERN)
    annotated_files = file_metadata.withColumns(
        {"format": lit(format), "is_open": is_open}
    )
    return annotated_files.filter(is_plain_text | ~col("is_open"))


def _drop_incomplete_lines(
    lines: DataFrame, paths: Sequence[str], arrivals: DataFrame
) -> DataFrame:
    """Drop the last line of each file that is open or was modified after being queued.

    `lines` must already be materialized.
    """
    current_metadata = files.list_file_metadata(lines.sparkSession, *paths)
    growing_files = current_metadata.join(
        arrivals.filter("is_open IS NOT TRUE"), current_metadata.columns, "left_anti"
    )
    file_names = [
        name
        for (name,) in growing_files.select(substring_index("path", "/", -1)).collect()
    ]
    if not file_names:
        return lines
    by_file = lines.filter(col("file_name").isin(file_names)).groupBy("file_name")
    last_lines = by_file.agg(F.max("line_no").alias("line_no"))
    return anti_join(lines, build_keyed_table(last_lines, "file_name", "line_no"))


def _is_cleared(queue: Table) -> bool:
    commit = queue.resume()
    return commit.number == 0 or commit.tag == _CLEARED_TAG
