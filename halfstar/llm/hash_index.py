"""An extendible hash index of distinct texts, stored as files in a shared folder.

The leading bits of a text's hash select a directory slot, which points to a bucket. A bucket that
would overflow is split on the next bit, and the directory doubles when the bucket's local depth
would exceed the global depth. Each bucket is a key range handled by a single task, which resolves
hash collisions by chaining and byte comparison, and writes the bucket's file.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    left,
    lit,
    octet_length,
    sha2,
    shiftrightunsigned,
    xxhash64,
)

from halfstar.concurrency import shuffle_partitions
from halfstar.llm.batches import rebatch, with_columns
from halfstar.llm.corpus import text_or_empty, tie_breaker, row_struct
from halfstar.llm.staging import stage, write_step
from halfstar.sources import files

BUCKET_BYTES = 24 << 20

_BATCH_BYTES = 8 << 20
_BYTES_PER_ENTRY = 128
# The directory has at most 2 ** _MAX_DEPTH slots, enough for 400 TB of distinct text.
_MAX_DEPTH = 24


@dataclass(frozen=True)
class Directory:
    """Maps key prefixes to buckets. A bucket id is a 1 bit followed by the bucket's prefix."""

    slots: np.ndarray

    @property
    def depth(self) -> int:
        """The global depth: the number of leading key bits used to select a slot."""
        return len(self.slots).bit_length() - 1

    def slot_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot index of each signed 64-bit key."""
        return (keys.view(np.uint64) >> 1 >> (63 - self.depth)).astype(np.int64)

    def grown(self, prefix_bytes: np.ndarray, capacity: float) -> "Directory":
        """Split buckets until each fits in `capacity` or covers a single prefix of `prefix_bytes`.

        `prefix_bytes` holds the byte count per key prefix. The prefix length must be at least the
        directory's depth.
        """
        slots = self.slots
        while True:
            bucket_sizes = np.bincount(
                slots, prefix_bytes.reshape(len(slots), -1).sum(axis=1)
            )
            needs_split = (bucket_sizes[slots] > capacity) & (slots < len(prefix_bytes))
            if not needs_split.any():
                return Directory(slots)
            if slots[needs_split].max() >= len(slots):
                slots = slots.repeat(2)
                needs_split = needs_split.repeat(2)
            half_width = np.maximum(np.bincount(slots)[slots] // 2, 1)
            next_bit = np.arange(len(slots)) // half_width % 2
            slots = np.where(needs_split, 2 * slots + next_bit, slots)


@dataclass(frozen=True)
class HashIndex:
    """An index with one row in `entries` per distinct `text`, stored as one file per `bucket`.

    Each entry has `key`, `n_bytes`, `text_sha256` and `group_size`, plus the representative row's
    id (`keep_id`) and all its columns (`row`, with the text left empty or null).
    """

    directory: Directory
    entries: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "HashIndex":
        """Open an existing index. Its directory is written last and acts as the commit marker."""
        slots = (
            spark.read.parquet(files.join(folder, "directory"))
            .toArrow()
            .sort_by("slot")
        )
        entries = spark.read.parquet(files.join(folder, "buckets"))
        return cls(Directory(slots["bucket"].to_numpy()), entries)


def hash_key() -> Column:
    """Return the hash key of each row's text. Hash collisions don't affect correctness."""
    return xxhash64(text_or_empty()).alias("key")


def build_index(
    documents: DataFrame,
    folder: str,
    base: HashIndex | None = None,
    bucket_bytes: int = BUCKET_BYTES,
) -> HashIndex:
    """Write an index of `documents` and all entries of `base` to `folder`, which must be new.

    Each batch is deduplicated before the shuffle to limit skew: a very frequent text is sent to
    its bucket's task only once per batch.
    """
    spark = documents.sparkSession
    entries = _as_entries(documents)
    if base is not None:
        entries = entries.unionByName(base.entries.select(*entries.columns))
    directory = base.directory if base else Directory(np.array([1]))
    directory = _grow_directory(entries, directory, bucket_bytes)

    buckets, owners = np.unique(directory.slots, return_inverse=True)
    schema = entries.selectExpr("*", "0L AS bucket", "0 AS owner").schema
    deduplicated = (
        entries.mapInArrow(
            partial(_assign_buckets, directory, owners.astype(np.int32)), schema
        )
        .repartitionById(len(buckets), "owner")
        .mapInArrow(_build_bucket, schema)
        .withColumn("text_sha256", sha2("text", 256))
    )
    written_entries = write_step(
        deduplicated.drop("owner"), files.join(folder, "buckets")
    )
    slots = pa.table(
        {"slot": np.arange(len(directory.slots)), "bucket": directory.slots}
    )
    write_step(
        spark.createDataFrame(slots).coalesce(1), files.join(folder, "directory")
    )
    return HashIndex(directory, written_entries)


def _as_entries(documents: DataFrame) -> DataFrame:
    row_without_text = col("row").withField("text", left("row.text", lit(0)))
    return (
        documents.select(
            hash_key(), text_or_empty(), col("doc_id").alias("keep_id"), row_struct()
        )
        .withColumn("row", row_without_text)
        .withColumns(
            {
                "n_bytes": octet_length("text"),
                "group_size": lit(1).cast("bigint"),
                "tie_break": tie_breaker(col("row")),
            }
        )
    )


def _grow_directory(
    entries: DataFrame, directory: Directory, bucket_bytes: int
) -> Directory:
    """Grow the directory from the estimated bytes per key prefix, before any text is shuffled."""
    size = F.max("n_bytes").cast("bigint") + _BYTES_PER_ENTRY
    key_sizes = stage(entries.groupBy("key").agg(size.alias("size")))
    total_bytes = key_sizes.rows.agg(F.sum("size")).first()[0] or 1
    capacity = min(
        bucket_bytes, 2 * total_bytes / shuffle_partitions(entries.sparkSession)
    )
    # Use two more prefix bits than a uniform distribution needs, so skewed buckets can split again.
    depth = min(
        max(math.ceil(math.log2(total_bytes / capacity)) + 2, directory.depth),
        _MAX_DEPTH,
    )
    prefix = shiftrightunsigned("key", 64 - depth).alias("prefix")
    sums = key_sizes.rows.groupBy(prefix).agg(F.sum("size").alias("size")).toArrow()
    key_sizes.discard()
    prefix_bytes = np.bincount(
        sums["prefix"].to_numpy(), sums["size"].to_numpy(), 1 << depth
    )
    return directory.grown(prefix_bytes, capacity)


def _assign_buckets(
    directory: Directory, owners: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in map(_merge_duplicates, rebatch(batches, "text", _BATCH_BYTES)):
        slots = directory.slot_of(batch["key"].to_numpy())
        yield with_columns(batch, bucket=directory.slots[slots], owner=owners[slots])


def _build_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate a bucket, holding only its distinct texts and one input batch in memory."""
    bucket = []
    for batch in rebatch(batches, "text", _BATCH_BYTES):
        bucket = [_merge_duplicates(pa.concat_batches([*bucket, batch]))]
    yield from rebatch(bucket, "text", _BATCH_BYTES)


def _merge_duplicates(entries: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate by text, keeping the largest id and summing group sizes, then sort by key."""
    keys = entries["key"].to_pylist()
    texts = entries["text"]
    group_sizes = entries["group_size"].to_numpy().copy()
    chains: dict[int, list[int]] = {}
    sort_order = pc.sort_indices(
        entries, [("keep_id", "descending"), ("tie_break", "descending")]
    )
    for idx in sort_order.to_pylist():
        chain = chains.setdefault(keys[idx], [])
        for existing_idx in chain:
            if texts[existing_idx].equals(texts[idx]):
                group_sizes[existing_idx] += group_sizes[idx]
                break
        else:
            chain.append(idx)
    field_idx = entries.schema.get_field_index("group_size")
    updated = entries.set_column(
        field_idx, entries.schema.field(field_idx), pa.array(group_sizes)
    )
    return updated.take(
        [entry_idx for key in sorted(chains) for entry_idx in chains[key]]
    )
