"""Distributed count aggregation by key, using messages that stay large as the corpus grows.

A message is one row with arrays of keys and counts. If every sender wrote to every shard of the
key space, the message count would grow quadratically with corpus size, and each would soon hold a
single key. Fan-out is therefore bounded. While shards are too large for one task, *relays* each
merge the messages of several senders and repartition them into finer shards. Responses follow the
reverse route, preserving key order but omitting the keys. Each level's message count is linear in
corpus size.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from halfstar.llm.batches import from_binary, run_offsets, to_binary, to_lists
from halfstar.llm.staging import Staged, stage

# Maximum number of shards that a sender or relay writes to.
FAN_OUT = 512

# Nearly all counts fit in a byte. This sentinel marks a count stored in the `large` array instead.
_LARGE = 255
_COUNTS = "sender bigint, shard int, small binary, large array<bigint>"
REQUESTS = f"{_COUNTS}, keys binary"
_RESPONSES = f"{_COUNTS}, census array<bigint>"


class CountStats(NamedTuple):
    """A count's sum over all keys, and the number of keys where it is positive, 1 and 2."""

    total: int
    n_keys: int
    n_once: int
    n_twice: int


def plan_splits(n_shards: int, fan_out: int = FAN_OUT) -> tuple[int, ...]:
    """Return the fan-out per level that produces at least `n_shards` in the fewest levels."""
    if fan_out < 2:
        raise ValueError("A level must split at least two ways")
    n_levels = 1
    while fan_out**n_levels < n_shards:
        n_levels += 1
    return (min(math.ceil(n_shards ** (1 / n_levels)), fan_out),) * n_levels


def partition_keys(
    keys: np.ndarray, fan_out: int, n_parent_shards: int = 1
) -> tuple[np.ndarray, ...]:
    """Split one parent shard's `keys` into buckets and return the send order and bucket sizes."""
    buckets = (keys // np.uint64(n_parent_shards) % np.uint64(fan_out)).astype(
        np.min_scalar_type(fan_out)
    )
    return np.argsort(buckets, kind="stable"), np.bincount(buckets)


def encode_requests(
    sender: int,
    shards: np.ndarray,
    sizes: np.ndarray,
    keys: np.ndarray,
    counts: np.ndarray,
) -> pa.RecordBatch:
    """Encode keys and counts as one message per non-empty shard; `sizes` gives keys per shard."""
    shards = shards[: len(sizes)][sizes > 0]
    sizes = sizes[sizes > 0]
    return pa.record_batch(
        {
            "sender": np.full(len(shards), sender, np.int64),
            "shard": shards.astype(np.int32),
            **_encode_counts(counts, sizes),
            "keys": to_binary(keys, sizes),
        }
    )


def decode_counts(small: pa.Array, large: pa.Array) -> np.ndarray:
    """Decode the counts from a batch of messages into one flat array."""
    counts = from_binary(small, np.uint8)[0].astype(np.int64)
    counts[counts == _LARGE] = large.flatten().to_numpy()
    return counts


def exchange_counts(requests: DataFrame, splits: Sequence[int], n_tasks: int) -> Staged:
    """Return one response per request. `requests` must already be split into `splits[0]` shards.

    A response holds each key's totals, then an ownership flag set for exactly one of its senders.
    Summing the `census` arrays of all responses gives the `CountStats` for each count.
    """
    n_shards, *remaining_splits = splits
    if not remaining_splits:
        by_shard = requests.repartitionById(n_tasks, "shard").groupBy("shard")
        return stage(by_shard.applyInArrow(_answer_requests, _RESPONSES))

    sender_group = pmod(F.hash("sender"), lit(math.prod(remaining_splits)))
    relayed = stage(
        requests.withColumn("relay", sender_group * n_shards + col("shard"))
        .repartitionById(n_tasks, "relay")
        .groupBy("relay")
        .applyInArrow(
            lambda table: _forward_requests(table, remaining_splits[0], n_shards),
            f"{REQUESTS}, relay int",
        )
    )
    forwarded = relayed.rows.where("relay IS NULL").drop("relay")
    downstream_responses = exchange_counts(
        forwarded, [n_shards * remaining_splits[0], *remaining_splits[1:]], n_tasks
    )
    receipts = relayed.rows.where("relay IS NOT NULL").select(
        "relay", "sender", "shard", "keys"
    )
    totals = downstream_responses.rows.withColumn("relay", col("sender").cast("int"))
    responses = stage(
        receipts.repartition(n_tasks, "relay")
        .groupBy("relay")
        .cogroup(totals.repartition(n_tasks, "relay").groupBy("relay"))
        .applyInArrow(_relay_responses, _RESPONSES)
    )
    relayed.discard()
    downstream_responses.discard()
    return responses


def _answer_requests(requests: pa.Table) -> pa.Table:
    _, totals, key_codes, sizes = _sum_by_key(requests)
    stats = [
        CountStats(t.sum(), (t > 0).sum(), (t == 1).sum(), (t == 2).sum())
        for t in totals
    ]
    return _encode_responses(requests, totals, True, key_codes, sizes, np.ravel(stats))


def _forward_requests(
    requests: pa.Table, fan_out: int, n_parent_shards: int
) -> pa.Table:
    """Return a relay's outgoing requests, plus receipts mapping incoming keys to positions there."""
    keys, totals, key_codes, sizes = _sum_by_key(requests)
    order, forwarded_sizes = partition_keys(keys, fan_out, n_parent_shards)
    relay, shard = (requests[name][0].as_py() for name in ("relay", "shard"))
    shards = shard + n_parent_shards * np.arange(fan_out)
    counts = np.stack(totals, axis=1)[order]
    forwarded = encode_requests(relay, shards, forwarded_sizes, keys[order], counts)
    positions = np.empty(len(keys), np.int32)
    positions[order] = np.arange(len(keys))
    receipts = requests.select(["sender", "shard", "relay"])
    receipts = receipts.append_column("keys", to_binary(positions[key_codes], sizes))
    return pa.concat_tables([pa.table(forwarded), receipts], promote_options="default")


def _relay_responses(receipts: pa.Table, answers: pa.Table) -> pa.Table:
    (answers,) = answers.sort_by("shard").combine_chunks().to_batches()
    positions, sizes = from_binary(receipts["keys"].combine_chunks(), np.int32)
    counts = decode_counts(answers["small"], answers["large"]).reshape(
        positions.max() + 1, -1
    )
    *totals, is_owner = counts.T
    stats = (
        answers["census"]
        .flatten()
        .to_numpy()
        .reshape(-1, len(totals) * len(CountStats._fields))
    )
    key_codes, distinct_positions = pd.factorize(positions)
    totals = [total[distinct_positions] for total in totals]
    return _encode_responses(
        receipts, totals, is_owner[positions], key_codes, sizes, stats.sum(axis=0)
    )


def _sum_by_key(
    requests: pa.Table,
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]:
    """Return the distinct keys, their totals, the factorized input keys, and the request sizes."""
    (requests,) = requests.combine_chunks().to_batches()
    keys, sizes = from_binary(requests["keys"], np.uint64)
    counts = decode_counts(requests["small"], requests["large"]).reshape(len(keys), -1)
    key_codes, distinct_keys = pd.factorize(keys)
    totals = [np.bincount(key_codes, count).astype(np.int64) for count in counts.T]
    return distinct_keys, totals, key_codes, sizes


def _encode_responses(
    requests: pa.Table,
    totals: list[np.ndarray],
    is_owner: np.ndarray | bool,
    key_codes: np.ndarray,
    sizes: np.ndarray,
    stats: np.ndarray,
) -> pa.Table:
    answers = np.empty((len(key_codes), len(totals) + 1), np.int64)
    for i, total in enumerate(totals):
        answers[:, i] = total[key_codes]
    # Codes follow order of appearance, so the running maximum rises at a key's first occurrence.
    answers[:, -1] = np.diff(np.maximum.accumulate(key_codes), prepend=-1) * is_owner
    return pa.table(
        {
            "sender": requests["sender"],
            "shard": requests["shard"],
            **_encode_counts(answers, sizes),
            "census": to_lists(stats, [len(stats)] + [0] * (len(sizes) - 1)),
        }
    )


def _encode_counts(counts: np.ndarray, sizes: np.ndarray) -> dict[str, pa.Array]:
    """Encode `counts` (one row per key) as bytes plus overflow; `sizes` gives keys per message."""
    flat = counts.ravel()
    lengths = sizes * counts.shape[1]
    large_indices = np.flatnonzero(flat >= _LARGE)
    n_large = np.diff(np.searchsorted(large_indices, run_offsets(lengths)))
    return {
        "small": to_binary(np.minimum(flat, _LARGE).astype(np.uint8), lengths),
        "large": to_lists(flat[large_indices].astype(np.int64), n_large),
    }
