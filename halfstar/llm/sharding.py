"""Deterministically shuffle a corpus into shards whose row counts differ by at most one.

Rows are numbered in ID order, reordered by a keyed permutation, and assigned to shards
round-robin. The mapping from row number to shard and slot is arithmetic and invertible, so a
training job can compute which row it will read at any step without a lookup table.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, spark_partition_id

from halfstar.llm.corpus import tie_breaker, row_struct
from halfstar.llm.staging import stage, write_step
from halfstar.llm.words import mix_bits
from halfstar.operators.ranking import number_rows
from halfstar.sources.scratch import scratch_scope

_ROUNDS = 8


@dataclass(frozen=True)
class Permutation:
    """A pseudorandom permutation of the integers from 0 to `size` - 1.

    A Feistel network permutes all integers of an even bit width. Out-of-range results are
    re-encrypted (cycle walking). Less than 75% of the domain is out of range, so most values need
    only a few iterations.
    """

    size: int
    seed: int = 0

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Map each index to its permuted position."""
        return self._walk(indices, self._encrypt)

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Map each permuted position back to its original index."""
        return self._walk(positions, self._decrypt)

    @property
    def _half_bits(self) -> int:
        return ((self.size - 1).bit_length() + 1) // 2

    def _walk(self, values: np.ndarray, cipher: Callable) -> np.ndarray:
        values = np.array(values, np.int64).view(np.uint64)
        if np.any(values >= self.size):
            raise ValueError(f"Only numbers from 0 to {self.size - 1} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            left, right = cipher(
                *np.divmod(values[pending], np.uint64(1 << self._half_bits))
            )
            values[pending] = left << self._half_bits | right
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)

    def _encrypt(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        for key in self._keys():
            left, right = right, left ^ self._noise(right, key)
        return left, right

    def _decrypt(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        for key in self._keys()[::-1]:
            left, right = right ^ self._noise(left, key), left
        return left, right

    def _keys(self) -> np.ndarray:
        seed = mix_bits(np.array([self.seed % 2**64], np.uint64))
        return mix_bits(seed + np.arange(1, _ROUNDS + 1, dtype=np.uint64))

    def _noise(self, half: np.ndarray, key: np.uint64) -> np.ndarray:
        return mix_bits(half + key) & np.uint64((1 << self._half_bits) - 1)


def assign_shards(documents: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add each row's `shard` and `slot`, its contiguous zero-based position within the shard.

    With n rows, a slot holds the row at index
    `Permutation(n, seed).backward(slot * n_shards + shard)`. The result is independent of the
    input partitioning.

    Null IDs sort first, and ties on ID are broken by a hash of the row; duplicate rows each get a
    slot. Existing `shard` and `slot` columns are overwritten, and all other columns pass through
    unchanged. Empty input produces an empty result.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    # The source partition ID only breaks ties between exact duplicate rows.
    keyed_df = documents.select("doc_id", row_struct()).withColumns(
        {"tie_break": tie_breaker(col("row")), "origin": spark_partition_id()}
    )
    numbered_df = number_rows(
        keyed_df,
        ["doc_id", "tie_break", "origin"],
        materialise=lambda df: stage(df).rows,
    )
    permutation = Permutation(numbered_df.count(), seed)
    permute_udf = arrow_udf(
        lambda indices: pa.array(permutation.forward(indices)), "bigint"
    )
    sharded_row = col("row").withField(
        "shard", (col("position") % n_shards).cast("int")
    )
    sharded_row = sharded_row.withField("slot", expr(f"position div {n_shards}"))
    shuffled_df = numbered_df.withColumn("position", permute_udf(col("place") - 1))
    return shuffled_df.select(sharded_row.alias("row")).select("row.*")


def write_shards(
    documents: DataFrame, path: str, n_shards: int, seed: int = 0
) -> DataFrame:
    """Write the output of `assign_shards` to the new directory `path` and read it back.

    Each shard is a directory of Parquet files; reading them in filename order yields rows in slot
    order. Large shards are written by multiple tasks.
    """
    with scratch_scope(documents.sparkSession):
        sorted_df = assign_shards(documents, n_shards, seed).orderBy("shard", "slot")
        return write_step(sorted_df, path, partition_by=["shard"])
