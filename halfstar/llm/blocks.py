"""Compute corpus-wide counts and join them back to the documents that need them.

A corpus has nearly as many distinct n-grams as words, so their counts are too large to broadcast,
and one row per n-gram would shuffle many times the corpus size. Instead, documents are grouped
into blocks of bounded size. Each block pre-aggregates its keys and sends them as arrays to
`exchange_counts`, which sums them across blocks. Even a hot key is sent only once per block.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    get,
    monotonically_increasing_id,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType, StructType

from halfstar.concurrency import shuffle_partitions
from halfstar.llm.batches import rebatch, to_lists
from halfstar.llm.exchange import (
    FAN_OUT,
    REQUESTS,
    CountStats,
    decode_counts,
    exchange_counts,
    plan_splits,
    partition_keys,
    encode_requests,
)
from halfstar.llm.staging import Staged, stage
from halfstar.llm.words import Words, split_words

BLOCK_BYTES = 6 << 20

_WORDS_PER_SHARD = 1_500_000
_WORD_TYPES = Words(lengths=np.int64, numbers=np.int32, hashes=np.uint64)


@dataclass(frozen=True)
class Block:
    """Executor-side view of a single block."""

    _row: pa.RecordBatch
    _n_ways: int

    def documents(self) -> pa.RecordBatch:
        """Return all document columns except `text`."""
        return pa.RecordBatch.from_struct_array(self._row["documents"].flatten())

    def words(self) -> Words:
        """Decode the documents' lowercased words."""
        packed = (self._row[name][0].as_py() for name in Words._fields)
        return Words(*map(_unshuffle_bytes, packed, _WORD_TYPES))

    def totals(self, name: str, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return corpus-wide totals for the `keys` this block sent, with one row per count array.

        Also returns a mask of the keys this block owns. Each key is owned by exactly one block.
        """
        responses = self._row[name].flatten()
        counts = decode_counts(responses.field("small"), responses.field("large"))
        inverse_order = np.empty(len(keys), np.int64)
        inverse_order[partition_keys(keys, self._n_ways)[0]] = np.arange(len(keys))
        counts = counts.reshape(len(keys), -1)[inverse_order].T
        return counts[:-1], counts[-1] > 0


# Returns a block's distinct keys and one or more count arrays of the same length.
CountFunction = Callable[[Block], tuple[np.ndarray, list[np.ndarray]]]


@dataclass(frozen=True)
class Blocks:
    """A corpus stored as a DataFrame with one row per block."""

    _rows: DataFrame
    _splits: tuple[int, ...]
    _n_tasks: int
    _steps: tuple[Staged, ...]

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        block_bytes: int = BLOCK_BYTES,
        fan_out: int = FAN_OUT,
    ) -> "Blocks":
        """Build blocks, splitting each `text` into words once and passing other columns through.

        The total word count determines the number of shards and of tasks in all later steps.
        """
        schema = StructType().add("documents", ArrayType(documents.drop("text").schema))
        for name in Words._fields:
            schema.add(name, "binary")
        blocks_df = documents.mapInArrow(
            partial(_build_blocks, block_bytes), schema.add("n_words", "long")
        )
        staged = stage(blocks_df.withColumn("block", monotonically_increasing_id()))
        n_words = staged.rows.agg(F.sum("n_words")).first()[0] or 1
        n_partitions = shuffle_partitions(documents.sparkSession)
        n_shards = n_partitions * math.ceil(n_words / n_partitions / _WORDS_PER_SHARD)
        return cls(staged.rows, plan_splits(n_shards, fan_out), n_shards, (staged,))

    def with_totals(
        self, name: str, count: CountFunction, needs: tuple[str, ...] = ()
    ) -> "Blocks":
        """Sum the output of `count` across blocks and join the totals back as column `name`.

        `needs` lists the previously added totals that `count` depends on.
        """
        blocks_df = self._rows.select("block", "documents", *Words._fields, *needs)
        requests = blocks_df.mapInArrow(
            partial(_build_count_requests, count, self._splits[0]), REQUESTS
        )
        responses = exchange_counts(requests, self._splits, self._n_tasks)
        sorted_responses = sort_array(collect_list(struct("shard", "small", "large")))
        by_block = responses.rows.withColumnRenamed("sender", "block")
        by_block = by_block.repartition(self._n_tasks, "block").groupBy("block")
        joined_df = self._rows.join(
            by_block.agg(sorted_responses.alias(name)), "block", "left"
        )
        return replace(self, _rows=joined_df, _steps=(*self._steps, responses))

    def census(self, count: int = 0) -> CountStats:
        """Return key frequency statistics for the array at index `count` in the latest totals."""
        n_fields = len(CountStats._fields)
        sums = [F.sum(get("census", count * n_fields + i)) for i in range(n_fields)]
        return CountStats(
            *(value or 0 for value in self._steps[-1].rows.agg(*sums).first())
        )

    def settled(self) -> "Blocks":
        """Materialise the blocks with their totals so the next step doesn't repeat the joins."""
        staged = self._conclude(self._rows)
        return replace(self, _rows=staged.rows, _steps=(staged,))

    def finish(
        self, transform: Callable[[Block], pa.RecordBatch], added_columns_ddl: str
    ) -> Staged:
        """Materialise each block's documents with the columns that `transform` appends.

        Discards the intermediate data, so the blocks cannot be used afterwards.
        """
        document_schema = self._rows.schema["documents"].dataType.elementType
        schema = StructType([*document_schema, *StructType.fromDDL(added_columns_ddl)])
        result_df = self._rows.mapInArrow(
            partial(_map_blocks, transform, self._splits[0]), schema
        )
        return self._conclude(result_df)

    def _conclude(self, df: DataFrame) -> Staged:
        result = stage(df)
        for step in self._steps:
            step.discard()
        return result


def _build_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, "text", block_bytes):
        words = split_words(batch["text"])
        documents = to_lists(batch.drop_columns("text").to_struct_array(), [len(batch)])
        packed = {
            name: [_shuffle_bytes(values)] for name, values in words._asdict().items()
        }
        n_words = len(words.numbers) + len(batch)
        yield pa.record_batch({"documents": documents, **packed, "n_words": [n_words]})


def _map_blocks(
    function: Callable, n_ways: int, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    for batch in batches:
        for i in range(len(batch)):
            yield function(Block(batch.slice(i, 1), n_ways))


def _build_count_requests(
    count: CountFunction, n_ways: int, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    def build_requests(block: Block) -> pa.RecordBatch:
        keys, counts = count(block)
        order, sizes = partition_keys(keys, n_ways)
        sender = block._row["block"][0].as_py()
        counts = np.stack(counts, axis=1)[order]
        return encode_requests(sender, np.arange(n_ways), sizes, keys[order], counts)

    return _map_blocks(build_requests, n_ways, batches)


def _shuffle_bytes(values: np.ndarray) -> bytes:
    """Compress `values` with Zstandard, first grouping bytes by position for a far better ratio."""
    return zstandard.compress(
        values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1
    )


def _unshuffle_bytes(packed: bytes, dtype: type) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8)
    return byte_planes.reshape(np.dtype(dtype).itemsize, -1).T.ravel().view(dtype)
