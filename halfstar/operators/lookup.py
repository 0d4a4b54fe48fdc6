"""Lookup joins that adapt to table size and key skew.

Catalogue and effect tables grow with the data, so none is assumed to be small. Size metrics are
collected as each table is materialised, and tables within the broadcast limit are broadcast. For
larger tables, only the entries for the most frequent keys are broadcast, so most rows avoid a
shuffle. The remaining rows use a shuffle join, with hot keys salted across several tasks.
"""

import re
from collections.abc import Callable, Iterable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from halfstar.concurrency import shuffle_partitions, task_count
from halfstar.functions import wide
from halfstar.operators.skew import SALT, KeySample, Salts, left_join
from halfstar.sources.scratch import freeze

# Spark compares its broadcast threshold to compressed file sizes; sizes here are in-memory sizes.
_MEMORY_PER_STORED_BYTE = 6
_MAX_BROADCAST_BYTES = 512 << 20
_MAX_HASHED_BYTES = 64 << 20
_BYTES_PER_ROW = 24
_BYTES_PER_VALUE = 8

# Sample fraction for finding frequent keys, and the row coverage needed to justify their broadcast.
_FREQUENCY_SAMPLE = 0.1
_MIN_FREQUENT_SHARE = 0.3

# Up to this row count, partial aggregates are small enough to shuffle even with one per row.
_MAX_ROWS_WITHOUT_REPARTITION = 50_000_000
_GATHERED_ROWS_PER_TASK = 1_000_000

# Bloom filter sizing: 64-bit words per slot (row), and the (min, max) bits per key.
_FILTER_WORDS = 16
_FILTER_BITS_PER_KEY = (2, 32)

KnownSalts = dict[tuple[str, ...], Salts]
Aggregation = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class KeyedTable:
    """A materialised lookup table of known size, joined on `keys`. Null is a valid key value."""

    frame: DataFrame
    keys: tuple[str, ...]
    n_rows: int
    variable_bytes: int
    has_null_key: bool

    @property
    def row_bytes(self) -> int:
        """Estimated in-memory size of one row, excluding variable-length data."""
        return _BYTES_PER_ROW + _BYTES_PER_VALUE * len(self.frame.columns)

    @property
    def n_bytes(self) -> int:
        """Estimated in-memory size of the table, including strings and array elements."""
        return self.n_rows * self.row_bytes + self.variable_bytes

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.n_bytes <= broadcast_limit(self.frame.sparkSession)

    def select(self, *columns: Column | str) -> "KeyedTable":
        """Select the keys and `columns`, which must not add variable-length data."""
        return replace(self, frame=self.frame.select(*self.keys, *columns))

    def keyed_by(self, *keys: str) -> "KeyedTable":
        """Return the same table with different join keys, which must be non-null."""
        return replace(self, keys=keys, has_null_key=False)


def build_keyed_table(
    frame: DataFrame, *keys: str, materialise: Callable[[DataFrame], DataFrame] = freeze
) -> KeyedTable:
    """Materialise `frame` and collect its size metrics in the same pass."""
    observation = Observation()
    stored = materialise(frame.observe(observation, *_size_metrics(frame, keys)))
    return KeyedTable(stored, keys, **observation.get)


def as_keyed_table(stored: DataFrame, *keys: str) -> KeyedTable:
    """Wrap an already materialised DataFrame with its size metrics, without copying it."""
    return KeyedTable(
        stored, keys, **stored.agg(*_size_metrics(stored, keys)).first().asDict()
    )


def attach(
    rows: DataFrame, *tables: KeyedTable, known_salts: KnownSalts | None = None
) -> DataFrame:
    """Left-join `tables` to `rows`, each on its own keys, which must all be columns of `rows`.

    If a table is too large to broadcast, the key columns of `rows` are scanned again for sampling,
    and `rows` may be evaluated twice: once for frequent keys and once for the rest. Pass all
    tables in one call so that sampling doesn't trigger an earlier join. Calls whose rows have the
    same keys can share samples through `known_salts`, which disables the partial broadcast.
    """
    large = [table for table in tables if not table.fits_broadcast]
    if not large or known_salts is not None or broadcast_limit(rows.sparkSession) <= 0:
        return _join_all(rows, tables, {} if known_salts is None else known_salts)

    join_keys = dict.fromkeys(table.keys for table in large)
    samples = {
        keys: KeySample.draw(rows, keys, _FREQUENCY_SAMPLE) for keys in join_keys
    }
    salts = {keys: Salts.of(sample) for keys, sample in samples.items()}
    frequent = {}
    for keys, sample in samples.items():
        frequent[keys] = _frequent_keys(
            sample, [table for table in large if table.keys == keys]
        )
        if frequent[keys] is None:
            return _join_all(rows, tables, salts)

    frequent_rows, remaining_rows = _split_by_keys(rows, frequent.values())
    for table in tables:
        lookup = table.frame
        if not table.fits_broadcast:
            lookup = _split_by_keys(lookup, [frequent[table.keys]])[0]
        frequent_rows = left_join(
            frequent_rows, broadcast(lookup), table.keys, table.has_null_key
        )
    return _join_all(remaining_rows, tables, salts).unionByName(frequent_rows)


def attach_sparse(rows: DataFrame, *tables: KeyedTable) -> DataFrame:
    """Left-join like `attach`, optimised for tables that match only a small fraction of `rows`.

    If a table is too large to broadcast, a Bloom filter of its keys is broadcast instead. Rows
    rejected by every filter skip the shuffle. `rows` may be evaluated several times.
    """
    large = [table for table in tables if not table.fits_broadcast]
    slot_counts = [_bloom_filter_slots(rows, table) for table in large]
    if not large or None in slot_counts:
        return attach(rows, *tables)

    joined, may_match = rows, lit(False)
    for i, (table, n_slots) in enumerate(zip(large, slot_counts)):
        joined, passes_filter = _join_bloom_filter(
            joined, table, n_slots, f"_words_{i}"
        )
        may_match |= passes_filter
    candidates, rest = (
        joined.filter(cond).select(*rows.columns) for cond in (may_match, ~may_match)
    )
    rest = _join_all(rest, [table for table in tables if table.fits_broadcast], {})
    return attach(candidates, *tables).unionByName(rest, allowMissingColumns=True)


def semi_join(rows: DataFrame, table: KeyedTable) -> DataFrame:
    """Return the `rows` whose keys are in `table`, which must have unique keys."""
    return _flag_matched_rows(rows, table).filter("_listed").select(*rows.columns)


def anti_join(rows: DataFrame, table: KeyedTable) -> DataFrame:
    """Return the `rows` whose keys are not in `table`."""
    return (
        _flag_matched_rows(rows, table).filter("_listed IS NULL").select(*rows.columns)
    )


class RepeatedLookups(AbstractContextManager):
    """Joins successive lookup tables to the same rows on the same keys, as in an iterative fit.

    The first time a table is too large to broadcast, the rows are sampled, salted, repartitioned
    by its join keys and cached. Later joins shuffle only the lookup tables. `rows` should be
    materialised so that cached partitions are cheap to recompute after an executor is lost.
    """

    def __init__(self, rows: DataFrame):
        self.rows = rows
        self._layouts: dict[tuple[str, ...], tuple[Salts, DataFrame]] = {}

    def attach(self, table: KeyedTable) -> DataFrame:
        """Left-join `table` to the rows."""
        if table.fits_broadcast:
            return attach(self.rows, table)
        if table.keys not in self._layouts:
            salts = Salts.sample(self.rows, table.keys)
            join_keys = [*table.keys, SALT]
            n_partitions = shuffle_partitions(self.rows.sparkSession)
            salted = salts.assign(self.rows).repartition(n_partitions, *join_keys)
            self._layouts[table.keys] = (
                salts,
                salted.sortWithinPartitions(*join_keys).persist(),
            )
            # Spark only uses a cache's partitioning once the cache is materialised.
            self._layouts[table.keys][1].count()
        salts, salted = self._layouts[table.keys]
        return _salted_join(salted, [table], salts)

    def __exit__(self, *error) -> None:
        for _, cached in self._layouts.values():
            cached.unpersist()


def attach_and_aggregate(
    rows: DataFrame,
    n_rows: int,
    key: str,
    tables: Sequence[KeyedTable],
    aggregate: Aggregation,
) -> DataFrame:
    """Join `tables`, then apply a per-`key` aggregation whose state is much wider than the rows.

    When a key's rows are spread across partitions, nearly every row is shuffled as a full set of
    partial aggregates. So unless the input is small and every join is a broadcast, the narrow rows
    are repartitioned by key first, and the aggregates need no shuffle.
    """
    joined = attach(rows, *tables)
    if n_rows <= _MAX_ROWS_WITHOUT_REPARTITION and all(
        table.fits_broadcast for table in tables
    ):
        return aggregate(joined)
    return repartition_and_aggregate(
        joined, n_rows, Salts.sample(rows, [key]), aggregate
    )


def repartition_and_aggregate(
    rows: DataFrame, n_rows: int, salts: Salts, aggregate: Aggregation
) -> DataFrame:
    """Repartition by `salts.keys` into partitions of bounded size, then aggregate per key.

    The few hot keys are aggregated separately, without repartitioning.
    """
    n_tasks = task_count(rows.sparkSession, n_rows, _GATHERED_ROWS_PER_TASK)
    if salts.busy is None:
        return aggregate(rows.repartition(n_tasks, *salts.keys))
    hot_rows, rest = salts.set_apart(rows)
    return aggregate(rest.repartition(n_tasks, *salts.keys)).unionByName(
        aggregate(hot_rows)
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum in-memory broadcast size in bytes; negative if broadcasting is off."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    threshold = int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
    return min(threshold * _MEMORY_PER_STORED_BYTE, _MAX_BROADCAST_BYTES)


def _size_metrics(frame: DataFrame, keys: Sequence[str]) -> list[Column]:
    lengths = [
        _variable_bytes_sql(field.name, field.dataType) for field in frame.schema
    ]
    any_null = " OR ".join(f"{key} IS NULL" for key in keys)
    return [
        expr("count(1) AS n_rows"),
        expr(f"coalesce(sum({' + '.join(lengths)}), 0) AS variable_bytes"),
        expr(f"count(CASE WHEN {any_null} THEN 1 END) > 0 AS has_null_key"),
    ]


def _variable_bytes_sql(value: str, kind: DataType) -> str:
    """Build a SQL expression for the size in bytes of a value's variable-length data."""
    match kind:
        case StringType() | BinaryType():
            return f"coalesce(octet_length({value}), 0L)"
        case ArrayType(elementType=NumericType()):
            return f"coalesce({_BYTES_PER_VALUE} * (array_size({value}) + 2L), 0L)"
        case StructType():
            sizes = (
                _variable_bytes_sql(f"{value}.{field.name}", field.dataType)
                for field in kind
            )
            return " + ".join([f"{_BYTES_PER_VALUE * (len(kind) + 1)}L", *sizes])
        case ArrayType() | MapType():
            raise TypeError(f"Can't measure {value} of type {kind.simpleString()}")
    return "0L"


def _bloom_filter_slots(rows: DataFrame, table: KeyedTable) -> int | None:
    """Return the Bloom filter's slot count, or None if it can't be broadcast or key types differ."""
    filter_row_bytes = _BYTES_PER_ROW + _BYTES_PER_VALUE * (_FILTER_WORDS + 4)
    min_slots, max_slots = (
        table.n_rows * n // (64 * _FILTER_WORDS) + 1 for n in _FILTER_BITS_PER_KEY
    )
    n_slots = min(
        broadcast_limit(rows.sparkSession) // 2 // filter_row_bytes, max_slots
    )
    keys = table.keys
    types_match = all(
        rows.schema[key].dataType == table.frame.schema[key].dataType for key in keys
    )
    return n_slots if n_slots >= min_slots and types_match else None


def _join_bloom_filter(
    rows: DataFrame, table: KeyedTable, n_slots: int, name: str
) -> tuple[DataFrame, Column]:
    """Return `rows` with their Bloom filter slot as column `name`, and the membership predicate."""
    hashed = f"xxhash64({', '.join(table.keys)})"
    slot = f"pmod({hashed} >> 16, {n_slots}) AS _slot"
    word = f"int(pmod({hashed} >> 12, {_FILTER_WORDS}))"
    mask = f"(shiftleft(1L, int({hashed} & 63)) | shiftleft(1L, int(({hashed} >> 6) & 63)))"
    words = wide.array(
        f"bit_or(IF(word = {i}, bits, 0L))" for i in range(_FILTER_WORDS)
    )
    entries = table.frame.selectExpr(slot, f"{word} AS word", f"{mask} AS bits")
    bloom = freeze(
        entries.repartition("_slot").groupBy("_slot").agg(expr(f"{words} AS {name}"))
    )

    joined = (
        rows.selectExpr("*", slot).join(broadcast(bloom), "_slot", "left").drop("_slot")
    )
    return joined, expr(f"({name}[{word}] & {mask}) <=> {mask}")


def _flag_matched_rows(rows: DataFrame, table: KeyedTable) -> DataFrame:
    return attach_sparse(rows, table.select(lit(True).alias("_listed")))


def _frequent_keys(sample: KeySample, tables: Sequence[KeyedTable]) -> DataFrame | None:
    """Return the most frequent sampled keys whose rows in `tables` fit half the broadcast limit.

    Returns None if too few rows would avoid the shuffle. Collects one row per distinct frequency.
    """
    if sample.most < 2 or sample.size < _FREQUENCY_SAMPLE * min(
        table.n_rows for table in tables
    ):
        return None
    keys = sample.keys
    entries = sample.repeated.withColumn("_bytes", lit(_BYTES_PER_VALUE * len(keys)))
    for table in tables:
        lengths = (
            _variable_bytes_sql(field.name, field.dataType)
            for field in table.frame.schema
        )
        size_sql = f"{table.row_bytes} + {' + '.join(lengths)} AS _bytes"
        entries = entries.unionByName(
            table.frame.selectExpr(*keys, "0L AS count", size_sql)
        )
    n_bytes = expr("sum(_bytes) AS _bytes")
    sizes = entries.dropna().groupBy(*keys).agg(expr("sum(count) AS count"), n_bytes)
    buckets = (
        sizes.filter("count > 0")
        .groupBy("count")
        .agg(F.sum("count"), n_bytes)
        .collect()
    )

    budget = broadcast_limit(entries.sparkSession) // 2
    n_covered = 0
    min_count = None
    for count, n_rows, bucket_bytes in sorted(buckets, reverse=True):
        if bucket_bytes > budget:
            break
        budget = budget - bucket_bytes
        n_covered = n_covered + n_rows
        min_count = count
    if n_covered < _MIN_FREQUENT_SHARE * sample.size:
        return None
    return sample.repeated.filter(col("count") >= min_count).select(*keys)


def _split_by_keys(
    rows: DataFrame, key_dfs: Iterable[DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those matching all the small `key_dfs` and the rest. Nulls never match."""
    flagged, matches_all = rows, lit(True)
    for i, keys in enumerate(key_dfs):
        flags = broadcast(keys.withColumn(f"_listed_{i}", lit(True)))
        flagged = flagged.join(flags, keys.columns, "left")
        matches_all &= col(f"_listed_{i}").isNotNull()
    return tuple(
        flagged.filter(cond).select(*rows.columns)
        for cond in (matches_all, ~matches_all)
    )


def _join_all(
    rows: DataFrame, tables: Sequence[KeyedTable], salts: KnownSalts
) -> DataFrame:
    """Left-join `tables`. Adjacent large tables with the same keys share one shuffle of `rows`."""
    joined = rows
    for (keys, fits_broadcast), group in groupby(
        tables, lambda t: (t.keys, t.fits_broadcast)
    ):
        if fits_broadcast:
            for table in group:
                joined = left_join(
                    joined, broadcast(table.frame), keys, table.has_null_key
                )
        else:
            if keys not in salts:
                salts[keys] = Salts.sample(rows, keys)
            joined = _salted_join(salts[keys].assign(joined), list(group), salts[keys])
    return joined


def _salted_join(
    salted: DataFrame, tables: Sequence[KeyedTable], salts: Salts
) -> DataFrame:
    # A shuffle hash join avoids sorting, but each task's build side must fit in memory.
    task_bytes = sum(table.n_bytes for table in tables) / shuffle_partitions(
        salted.sparkSession
    )
    strategy = "shuffle_hash" if task_bytes <= _MAX_HASHED_BYTES else "merge"
    null_safe = any(table.has_null_key for table in tables)
    for table in tables:
        replicated = salts.replicate(table.frame).hint(strategy)
        salted = left_join(salted, replicated, [*table.keys, SALT], null_safe)
    return salted.drop(SALT)
