"""Shuffle narrow rows to their target blocks as compressed Arrow bundles.

Spark's shuffle format uses eight bytes per field and compresses poorly, as it interleaves columns.
Instead, each task serializes its rows per block into columnar bundles, and Spark shuffles those.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list

# Pickle by value so executors can run these helpers without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUNDLE_SCHEMA = "block int, bundle binary"

_BUFFERED_ROWS = 500_000


def bundled(rows: DataFrame, block: Column, *columns: str) -> DataFrame:
    """Pack the given `columns` of `rows` by target block, returning (`block`, `bundle`) rows."""
    rows_with_block = rows.select(block.cast("int").alias("block"), *columns)
    return rows_with_block.mapInArrow(_pack_batches, BUNDLE_SCHEMA)


def group_bundles_by_block(bundles: DataFrame, n_blocks: int, name: str) -> DataFrame:
    """Collect each block's bundles into the array column `name`, with one partition per block."""
    partitioned = bundles.repartitionById(n_blocks, "block")
    return partitioned.groupBy("block").agg(collect_list("bundle").alias(name))


def pack(table: pa.Table) -> bytes:
    """Serialize a table to a bundle. Strings are dictionary-encoded, as offsets compress poorly."""
    for i, field in enumerate(table.schema):
        if field.type in (pa.string(), pa.large_string()):
            table = table.set_column(i, field.name, table[i].dictionary_encode())
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def unpack(*bundles: pa.BinaryScalar) -> pa.Table:
    """Deserialize one or more bundles into a single table, preserving row order."""
    table = pa.concat_tables(
        pa.ipc.open_stream(bundle.as_buffer()).read_all() for bundle in bundles
    )
    for i, field in enumerate(table.schema):
        if pa.types.is_dictionary(field.type):
            table = table.set_column(
                i, field.name, table[i].cast(field.type.value_type)
            )
    return table


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered, n_rows = [], 0
    for batch in filter(len, batches):
        buffered.append(batch)
        n_rows += len(batch)
        if n_rows >= _BUFFERED_ROWS:
            yield pack_by_block(pa.concat_batches(buffered))
            buffered, n_rows = [], 0
    if buffered:
        yield pack_by_block(pa.concat_batches(buffered))


def pack_by_block(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Pack one bundle per `block`, preserving row order, as adjacent rows tend to be similar."""
    block_ids = batch["block"].to_numpy()
    rows = pa.table(batch.drop_columns("block"))
    sort_order = np.argsort(block_ids, kind="stable")
    blocks, offsets = np.unique(block_ids[sort_order], return_index=True)
    bundles = [
        pack(rows.take(row_idx)) for row_idx in np.split(sort_order, offsets[1:])
    ]
    return pa.record_batch({"block": blocks, "bundle": bundles})
