"""Idempotent sinks that write each micro-batch exactly once.

After a restart, Spark replays the last batch with the same batch id. Each table records the last
batch committed by each stream, regardless of later writes by others, and skips the replay.
"""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from halfstar.operators.lookup import KeyedTable, build_keyed_table
from halfstar.operators.merge import find_rows, replace_rows
from halfstar.sources import files
from halfstar.sources.tables import BaseTable

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_start_lock = threading.Lock()


class Batch(NamedTuple):
    """Identifies a micro-batch by its stream name and batch id."""

    stream: str
    number: int

    @property
    def mark(self) -> dict[str, int]:
        """The marker stored in a table's commit metadata when this batch is written."""
        return {self.stream: self.number}

    def is_in(self, table: BaseTable) -> bool:
        """Return whether this batch is committed to `table`. Raise if a later batch is."""
        last_batch_id = table.resume().batches.get(self.stream, -1)
        if last_batch_id > self.number:
            raise RuntimeError(
                f"{table.path} is ahead of {self.stream}, whose progress was lost"
            )
        return last_batch_id == self.number


@dataclass(frozen=True)
class AggregateSpec:
    """Order-independent aggregates per key. `merges` maps each column to its aggregate function."""

    schema: str
    keys: tuple[str, ...]
    merges: dict[str, str]

    def add(self, table: BaseTable, rows: DataFrame, batch: Batch) -> KeyedTable:
        """Merge `rows` into `table`, unless `batch` is already committed.

        Returns the table's resulting rows for the keys in the batch.
        """
        updates = build_keyed_table(self._merge(rows), *self.keys)
        if batch.is_in(table):
            return build_keyed_table(find_rows(table, updates, self.schema), *self.keys)
        if table.exists():
            combined = find_rows(table, updates, self.schema).unionByName(updates.frame)
            updates = build_keyed_table(self._merge(combined), *self.keys)
        replace_rows(table, updates, updates.frame, batch.mark)
        return updates

    def _merge(self, rows: DataFrame) -> DataFrame:
        agg_exprs = [
            expr(f"{func}({column}) AS {column}")
            for column, func in self.merges.items()
        ]
        return rows.groupBy(*self.keys).agg(*agg_exprs)


def append_once(table: BaseTable, rows: DataFrame, batch: Batch) -> None:
    """Append `rows` to `table`, unless `batch` is already committed."""
    if not batch.is_in(table):
        table.append(rows, batch.mark)


def start_stream(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, Batch], None],
    checkpoint_root: str,
    name: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to `write_batch`.

    The checkpoint is stored in `checkpoint_root` as `<name>_progress`. With a trigger `interval`
    such as '1 minute', the query keeps running. Otherwise it processes available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(
        lambda df, batch_id: write_batch(df, Batch(name, batch_id))
    )
    writer = writer.option(
        "checkpointLocation", files.join(checkpoint_root, f"{name}_progress")
    )
    with _start_lock, _default_to_rocksdb(stream.sparkSession):
        return writer.trigger(**trigger).start()


@contextmanager
def _default_to_rocksdb(spark: SparkSession) -> Iterator[None]:
    """Use the off-heap RocksDB state store in this context, unless a provider is already set."""
    if spark.conf.get(_STATE_STORE_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)
