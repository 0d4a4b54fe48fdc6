"""Conversions between Arrow batches and flat NumPy arrays inside a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Per-row overhead added to the text size, so that batches of empty texts are also bounded.
_BYTES_PER_ROW = 64


def rebatch(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows, emitting a batch once `column` reaches `target_bytes`. Rows are never split."""
    buffered, remaining_bytes = [], target_bytes
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + _BYTES_PER_ROW
        offsets, start = run_offsets(sizes), 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            buffered.append(batch.slice(start, stop - start))
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining_bytes = [], target_bytes
    if buffered:
        yield pa.concat_batches(buffered)


def run_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated run, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element in the concatenated runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_positions(lengths: np.ndarray) -> np.ndarray:
    """Return the within-run position of each element in the concatenated runs."""
    offsets = run_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build a list column with one row per run of `values`."""
    return pa.ListArray.from_arrays(pa.array(run_offsets(lengths), pa.int32()), values)


def to_binary(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Build a binary column with the raw bytes of each run in the flat array `values`."""
    offsets = pa.array(run_offsets(lengths) * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def from_binary(
    column: pa.Array, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a non-null binary or string column into flat values and per-row lengths."""
    column = column.cast(pa.binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(column) + 1, 4 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, np.diff(offsets) // values.itemsize


def with_columns(
    batch: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Return `batch` with `columns` appended."""
    return pa.record_batch(
        [*batch.columns, *columns.values()], [*batch.schema.names, *columns]
    )
