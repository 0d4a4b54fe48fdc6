"""Range partitioning of data files, so that a key lookup reads a single file.

Ranges never overlap, except that a heavily skewed key may span several consecutive files. Key
columns must be integers, strings or dates, and nulls sort first. Range bounds are stored as JSON
and only ever compared in Spark.
"""

import json
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    explode,
    from_json,
    get,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DateType, IntegralType, StringType, StructType

from halfstar.sources import files
from halfstar.sources.commits import DataFile

# Target row count per rewritten file, increased if the table would exceed `_MAX_FILES`.
FILE_ROWS = 1_000_000
_MAX_FILES = 1 << 16
_MAX_FILES_PER_KEY = 1 << 12
_SAMPLES_PER_FILE = 32
_TIEBREAKER_COLUMN = "_tie"
# Types that round-trip through JSON losslessly.
_KEY_TYPES = (IntegralType, StringType, DateType)


class RangePartitioned(NamedTuple):
    """A DataFrame range-partitioned by `keys`, to be written as one file per partition."""

    rows: DataFrame
    keys: Sequence[str]


def partition_by_key_range(
    rows: DataFrame, keys: Sequence[str], retained_files: Sequence[DataFile] = ()
) -> RangePartitioned:
    """Range-partition `rows` by `keys` so that no partition spans any of `retained_files`.

    Without retained files, the session's shuffle settings determine the partition count. Otherwise
    the rows in each gap between them are repartitioned, splitting large files and merging small ones.
    """
    if not all(isinstance(rows.schema[key].dataType, _KEY_TYPES) for key in keys):
        raise TypeError(
            f"Only whole numbers, texts and dates can be clustered by, not {keys}"
        )
    # The hash salts skewed keys and the partition ID spreads duplicate rows. Both are stable on retry.
    salted_df = rows.withColumn(
        _TIEBREAKER_COLUMN, xxhash64(spark_partition_id(), *rows.columns)
    )
    if retained_files:
        boundaries = _compute_file_boundaries(salted_df, keys, retained_files)
        boundary_array = _sorted_array_literal(
            boundaries, salted_df.select(*keys, _TIEBREAKER_COLUMN).schema
        )
        partition_id = (
            _count_below(
                boundary_array, struct(*keys, _TIEBREAKER_COLUMN), or_equal=True
            )
            - 1
        )
        partitioned_df = salted_df.repartitionById(
            max(len(boundaries), 1), partition_id
        )
    else:
        # Truncate the hash to reduce shuffle size, since it is on every row and doesn't compress.
        short_salt = pmod(_TIEBREAKER_COLUMN, lit(_MAX_FILES_PER_KEY)).cast("short")
        partitioned_df = salted_df.withColumn(
            _TIEBREAKER_COLUMN, short_salt
        ).repartitionByRange(*keys, _TIEBREAKER_COLUMN)
    return RangePartitioned(
        partitioned_df.sortWithinPartitions(*keys).drop(_TIEBREAKER_COLUMN), keys
    )


def measure(
    df: DataFrame, keys: Sequence[str], written_files: Iterable[DataFile]
) -> list[DataFile]:
    """Return `written_files` with row counts and min/max `keys` computed from `df`, which scans them."""
    key = struct(*keys)
    stats_df = df.groupBy(files.file_name()).agg(
        F.count("*"), to_json(F.min(key)), to_json(F.max(key))
    )
    stats_by_file = {name: stats for name, *stats in stats_df.collect()}
    return [
        DataFile(*file[:3], *stats_by_file.get(file.name, [0]))
        for file in written_files
    ]


def find_covering_files(
    clustered_files: Sequence[DataFile], keys: DataFrame, or_nearest: bool = False
) -> list[str]:
    """Return the names of files whose key range contains a row of `keys`, without opening them.

    With `or_nearest`, a key between two ranges maps to the preceding file, and a key below all
    ranges maps to the first file, so it can be inserted without creating a separate file.
    """
    if not clustered_files:
        return []
    key = struct(*keys.columns)
    key_type = keys.schema
    entries = (
        f'{{"low":{f.low},"high":{f.high},"name":{json.dumps(f.name)}}}'
        for f in clustered_files
    )
    entry_type = (
        StructType().add("low", key_type).add("high", key_type).add("name", "string")
    )
    ranges = _sorted_array_literal(entries, entry_type)
    start_index = _count_below(ranges["high"], key)
    end_index = _count_below(ranges["low"], key, or_equal=True)
    spans_df = keys.select(
        start_index.alias("first"), end_index.alias("end")
    ).distinct()
    if or_nearest:
        spans_df = spans_df.withColumn("end", greatest("end", lit(1)))
        spans_df = spans_df.withColumn("first", least("first", col("end") - 1))
    file_names = F.slice(ranges["name"], col("first") + 1, col("end") - col("first"))
    return sorted({name for (name,) in spans_df.select(explode(file_names)).collect()})


def _compute_file_boundaries(
    salted_df: DataFrame, keys: Sequence[str], retained_files: Sequence[DataFile]
) -> list[str]:
    """Return new files' lower bounds: the min key and sampled splits per gap in `retained_files`."""
    rows_per_file = max(
        FILE_ROWS, sum(file.n_rows for file in retained_files) // _MAX_FILES
    )
    is_sampled = (
        col(_TIEBREAKER_COLUMN) % max(rows_per_file // _SAMPLES_PER_FILE, 1) == 0
    )
    retained_bounds = _sorted_array_literal(
        (file.low for file in retained_files), salted_df.select(*keys).schema
    )
    sorted_samples = sort_array(
        collect_list(when(is_sampled, struct(*keys, _TIEBREAKER_COLUMN)))
    )
    gaps_df = salted_df.groupBy(
        _count_below(retained_bounds, struct(*keys)).alias("_gap")
    ).agg(
        to_json(F.min(struct(*keys))),
        transform(sorted_samples, lambda sample: to_json(sample)),
    )
    boundaries = []
    for _, min_key, samples in gaps_df.collect():
        n_files = round(len(samples) / _SAMPLES_PER_FILE)
        boundaries += [
            min_key,
            *(samples[i * len(samples) // n_files] for i in range(1, n_files)),
        ]
    return boundaries


def _sorted_array_literal(json_values: Iterable[str], kind: StructType) -> Column:
    """Build a sorted array literal from JSON values. Spark parses and sorts it once, at plan time."""
    return sort_array(from_json(lit(f"[{','.join(json_values)}]"), ArrayType(kind)))


def _count_below(ascending: Column, value: Column, or_equal: bool = False) -> Column:
    """Count the elements of a sorted array that are less than `value`, using binary search."""

    def search_step(count: Column, exponent: Column) -> Column:
        step = F.pow(2, exponent).cast("int")
        probe = get(ascending, count + step - 1)
        return when(
            probe <= value if or_equal else probe < value, count + step
        ).otherwise(count)

    max_exponent = ceil(log2(size(ascending) + 1)).cast("int")
    return aggregate(sequence(max_exponent, lit(0)), lit(0), search_step)
