"""Executor-side helpers for iterative refits: block packing and the per-block steps of a sweep.

A user block is stored in parts: training chunks, validation chunks, and one list per movie block
of the movies it references. Rows identify their user and movie by block-local index.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from halfstar.functions.vectors import from_bytes, to_lists
from halfstar.models.user_blocks import dictionary_encode
from halfstar.operators.bundles import pack, unpack

# Pickle by value so executors can run this module's helpers without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# For a list, `size` is its number of movies; for a chunk, the number of users in the whole block.
PARTS_SCHEMA = "block int, part int, size int, bundle binary"
ITEM_SUMS_SCHEMA = "block int, part int, bundle binary, sums binary"
ITEM_EFFECTS_SCHEMA = "block int, part int, effects binary, penalty double"
USER_EFFECTS_SCHEMA = "block int, effects binary, penalty double, totals array<double>"

# Sentinel `part` values for chunks. A movie list uses its movie block ID instead.
_TRAIN, _VALIDATION = -1, -2
_CHUNK_ROWS = 1_000_000
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def pack_block(n_item_blocks: int, is_busy: np.ndarray, bundles: pa.Table) -> pa.Table:
    """Pack a block into parts. Skewed users, identified by their cell, all get user index 0."""
    rows = unpack(*bundles["bundle"])
    cells = rows["cell"].to_numpy()
    is_validation = rows["validates"].to_numpy()
    user_ids, users = dictionary_encode(rows["user_id"].combine_chunks())
    users = np.where(is_busy[cells], 0, users.astype(np.int32) + 1)
    item_ids, items = dictionary_encode(rows["item_id"].combine_chunks())
    ratings = rows["rating"]
    n_train = np.bincount(items[~is_validation], minlength=len(item_ids))
    del rows

    ids = item_ids.fill_null(0).to_numpy()
    item_blocks = (
        ids.view(np.uint64) * np.uint64(_GOLDEN_RATIO) >> np.uint64(32)
    ) % n_item_blocks
    order = np.lexsort((ids, item_blocks))
    item_positions = np.argsort(order).astype(np.int32)
    block_ids, starts = np.unique(item_blocks[order], return_index=True)
    parts = [
        (
            block_id,
            len(idx),
            pack(pa.table({"item_id": item_ids.take(idx), "n": n_train[idx]})),
        )
        for block_id, idx in zip(block_ids.tolist(), np.split(order, starts[1:]))
    ]
    for part, mask in ((_TRAIN, ~is_validation), (_VALIDATION, is_validation)):
        row_indices = np.flatnonzero(mask)
        for idx in np.array_split(row_indices, len(row_indices) // _CHUNK_ROWS + 1):
            columns = (
                users[idx],
                item_positions[items[idx]],
                cells[idx],
                ratings.take(idx),
            )
            chunk = pa.table(columns, ["user", "item", "cell", "rating"])
            parts.append((part, len(user_ids) + 1, pack(chunk)))
    part_ids, sizes, packed = zip(*parts)
    return pa.table(
        {
            "block": pa.repeat(bundles["block"][0], len(parts)),
            "part": np.int32(part_ids),
            "size": np.int32(sizes),
            "bundle": packed,
        }
    )


def sum_items(offsets: np.ndarray, parts: pa.Table, fitted: pa.Table) -> pa.Table:
    """Return each movie list with per-movie residual sums after user effects and cell `offsets`."""
    lists = parts.filter(pc.field("part") >= 0).sort_by("part")
    ends = np.cumsum(lists["size"].to_numpy())
    b_u = (
        from_bytes(fitted["effects"][0], np.float64)
        if len(fitted)
        else np.zeros(_count_users(parts))
    )
    sums = np.zeros(ends[-1])
    for user, item, cell, rating in _iter_chunks(parts, _TRAIN):
        sums += np.bincount(item, rating - offsets[cell] - b_u[user], len(sums))
    packed_sums = [list_sums.tobytes() for list_sums in np.split(sums, ends[:-1])]
    return lists.drop_columns("size").append_column("sums", pa.array(packed_sums))


def fit_items(lam: float, lists: pa.Table) -> pa.Table:
    """Fit a movie block and return the movie effects for each list it received."""
    item_counts = unpack(*lists["bundle"])
    partial_sums = [from_bytes(packed, np.float64) for packed in lists["sums"]]
    _, items = dictionary_encode(item_counts["item_id"].combine_chunks())
    n = np.bincount(items, item_counts["n"].to_numpy())
    b_i = apply_shrinkage(np.bincount(items, np.concatenate(partial_sums)), n, lam)
    replies = np.split(
        b_i[items], np.cumsum([len(list_sums) for list_sums in partial_sums])[:-1]
    )
    return pa.table(
        {
            "block": lists["block"],
            "part": lists["part"],
            "effects": [effects.tobytes() for effects in replies],
            "penalty": np.append(b_i @ b_i, np.zeros(len(lists) - 1)),
        }
    )


def fit_users(
    mu: float, offsets: np.ndarray, lam: float, parts: pa.Table, replies: pa.Table
) -> pa.Table:
    """Fit the block's user effects and aggregate residuals after the mean, movie and user effects.

    `totals` holds each cell's count, sum and sum of squares, for training and then validation rows.
    """
    packed_effects = replies.sort_by("part")["effects"]
    b_i = np.concatenate([from_bytes(packed, np.float64) for packed in packed_effects])
    n, sums = np.zeros((2, _count_users(parts)))
    for user, item, cell, rating in _iter_chunks(parts, _TRAIN):
        n += np.bincount(user, minlength=len(n))
        sums += np.bincount(user, rating - offsets[cell] - b_i[item], len(n))
    n[0] = 0
    b_u = apply_shrinkage(sums, n, lam)

    totals = np.zeros((2, 3, len(offsets)))
    for split_totals, part in zip(totals, (_TRAIN, _VALIDATION)):
        for user, item, cell, rating in _iter_chunks(parts, part):
            residual = rating - mu - b_i[item] - b_u[user]
            split_totals += [
                np.bincount(cell, x, len(offsets))
                for x in (None, residual, residual * residual)
            ]
    return pa.table(
        {
            "block": parts["block"][:1],
            "effects": [b_u.tobytes()],
            "penalty": [replies["penalty"].to_numpy().sum() + b_u @ b_u],
            "totals": to_lists(totals.reshape(1, -1)),
        }
    )


def apply_shrinkage(sums: np.ndarray, n: np.ndarray, lam: float) -> np.ndarray:
    """Return regularised effects from residual sums, with zero for keys without training rows."""
    return np.divide(sums, n + lam, out=np.zeros(len(n)), where=n > 0)


def _count_users(parts: pa.Table) -> int:
    return parts["size"][pc.index(parts["part"], _TRAIN).as_py()].as_py()


def _iter_chunks(parts: pa.Table, part: int) -> Iterator[list[np.ndarray]]:
    for part_id, bundle in zip(parts["part"].to_pylist(), parts["bundle"]):
        if part_id == part:
            yield [column.to_numpy() for column in unpack(bundle).columns]
