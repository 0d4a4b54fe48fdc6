"""Coarse partitioning of a vector index, and routing of queries to its partitions.

Vectors are assigned to *cells*, and each cell is split into *blocks* of bounded size regardless of
its row count. A search pass shuffles each block to a single task once and streams that block's
queries against it, so the cost of shuffling the index is independent of the number of queries.
"""

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    from_json,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from halfstar.concurrency import shuffle_partitions
from halfstar.llm.batches import run_offsets

IS_FINITE = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"

_BLOCKS_PER_TASK = 16
_SAMPLES_PER_CELL = 8
_FIT_ITERATIONS = 8
_ROWS_PER_CHUNK = 512

# Takes a block's rows and returns a function that searches them for a batch of queries.
BlockSearchFactory = Callable[
    [pa.RecordBatch], Callable[[pa.RecordBatch], pa.RecordBatch]
]


@dataclass(frozen=True)
class IndexSizing:
    """Index granularity settings. They do not limit which rows are indexed or searched.

    The index has one cell per `cell_rows` rows, up to `max_cells`. Cell centres are fitted on a
    hash-based sample of at most `sample_rows` vectors and `sample_values` total components. A
    block holds about `block_rows` rows, or fewer if that would exceed `block_values` components.
    """

    cell_rows: int = 2048
    max_cells: int = 4096
    sample_rows: int = 1 << 15
    sample_values: int = 1 << 23
    block_rows: int = 1 << 14
    block_values: int = 1 << 22

    def n_cells(self, n_rows: int) -> int:
        """Return the number of cells for `n_rows` vectors."""
        return min(max(math.ceil(n_rows / self.cell_rows), 1), self.max_cells)

    def sample(self, df: DataFrame, n_rows: int, max_dims: int) -> pa.Array:
        """Sample `embedding` by hash from `n_rows` vectors of at most `max_dims` dimensions."""
        max_samples = max(
            min(self.sample_rows, self.sample_values // max(max_dims, 1)), 1
        )
        is_sampled = (
            pmod(xxhash64("vec_id", "embedding"), lit(max(n_rows, 1))) < max_samples
        )
        sampled = (
            df.filter(is_sampled)
            .select("vec_id", "embedding")
            .limit(max_samples)
            .toArrow()
        )
        return sampled.sort_by("vec_id")["embedding"].combine_chunks()

    def blocks(self, n_rows: np.ndarray, n_values: np.ndarray) -> "BlockLayout":
        """Allocate blocks from per-cell row and component counts, with at least one per cell."""
        n_blocks = np.maximum(n_rows / self.block_rows, n_values / self.block_values)
        return BlockLayout(run_offsets(np.maximum(np.ceil(n_blocks), 1)))


@dataclass(frozen=True)
class BlockLayout:
    """Mapping from each cell `c` to its block ids, the range `[starts[c], starts[c + 1])`."""

    starts: np.ndarray

    def one_block(self, cell: Column, key: Column) -> Column:
        """Select a block of `cell` using the integer `key` modulo the cell's block count."""
        start, end = self._span(cell)
        return (start + pmod(key, end - start)).cast("int").alias("block")

    def every_block(self, cell: Column) -> Column:
        """Explode `cell` into one row per block."""
        start, end = self._span(cell)
        return explode(sequence(start, end - 1)).alias("block")

    def visit(
        self,
        index_df: DataFrame,
        queries_df: DataFrame,
        host: BlockSearchFactory,
        schema: str,
    ) -> DataFrame:
        """Run each query against its `block` of `index_df`, using a search function from `host`.

        A block may have any number of rows and queries, including none.
        """
        n_blocks = int(self.starts[-1])
        n_partitions = shuffle_partitions(index_df.sparkSession)
        n_tasks = max(min(n_blocks, n_partitions), n_blocks // _BLOCKS_PER_TASK, 1)
        combined_df = index_df.withColumn("is_ask", lit(0)).unionByName(
            queries_df.withColumn("is_ask", lit(1)), allowMissingColumns=True
        )
        sorted_df = combined_df.repartitionById(n_tasks, "block").sortWithinPartitions(
            "block", "is_ask"
        )
        return sorted_df.mapInArrow(partial(_search_blocks, host), schema)

    def _span(self, cell: Column) -> tuple[Column, Column]:
        starts = from_json(lit(json.dumps(self.starts.tolist())), "array<int>")
        return starts[cell], starts[cell + 1]


def cell_statistics(
    df: DataFrame, cell: Column, n_cells: int, *extra_aggs: Column
) -> np.ndarray:
    """Collect each cell's row count, component count and `extra_aggs`; 0 for empty cells."""
    stats_df = df.groupBy(cell).agg(count("*"), F.sum(size("embedding")), *extra_aggs)
    stats = np.zeros((2 + len(extra_aggs), n_cells))
    for cell_id, *values in stats_df.collect():
        stats[:, cell_id] = values
    return stats


def fit_centres(sample: np.ndarray, n_centres: int, seed: int = 0) -> np.ndarray:
    """Fit up to `n_centres` distinct cluster centres, using medians for robustness to outliers."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    n_centres = min(n_centres, math.ceil(len(sample) / _SAMPLES_PER_CELL))
    centres = np.random.default_rng(seed).choice(sample, n_centres, replace=False)
    for _ in range(_FIT_ITERATIONS):
        cell_ids = nearest_centre(sample, centres)
        order = np.argsort(cell_ids)
        clusters = np.split(sample[order], np.flatnonzero(np.diff(cell_ids[order])) + 1)
        centres = np.stack([np.median(vectors, axis=0) for vectors in clusters])
    return np.unique(centres, axis=0)


def nearest_centre(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centre for each vector."""
    chunks = np.array_split(vectors, len(vectors) // _ROWS_PER_CHUNK + 1)
    return np.concatenate(
        [squared_distances(chunk, centres).argmin(axis=1) for chunk in chunks]
    )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances. Rounding error scales with the row norms."""
    squared_norms = np.square(left).sum(axis=1)[:, None] + np.square(right).sum(axis=1)
    return np.maximum(squared_norms - 2 * left @ right.T, 0)


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a list column to a float64 matrix, padding shorter rows with zeros."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks small enough to compare against every centre."""
    for batch in batches:
        yield from (
            batch.slice(i, _ROWS_PER_CHUNK)
            for i in range(0, len(batch), _ROWS_PER_CHUNK)
        )


def _search_blocks(
    host: BlockSearchFactory, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_block = None
    buffered = []
    search_fn = None
    for batch in iter_chunks(batches):
        block_ids = batch["block"].to_numpy()
        is_query = batch["is_ask"].to_numpy()
        boundaries = np.flatnonzero(np.diff(block_ids) | np.diff(is_query)) + 1
        for start, end in pairwise([0, *boundaries, len(batch)]):
            run = batch.slice(start, end - start)
            if block_ids[start] != current_block:
                current_block = block_ids[start]
                buffered = [run.slice(0, 0)]
                search_fn = None
            if is_query[start]:
                search_fn = search_fn or host(pa.concat_batches(buffered))
                yield search_fn(run)
            else:
                buffered.append(run)
