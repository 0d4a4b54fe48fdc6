"""Executor-side fitting of user effects and aggregation of residuals, per block of users."""

import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from halfstar.operators.bundles import pack_by_block, unpack

# Pickle by value so executors can run these helpers without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELL_SUMS_SCHEMA = (
    "busy_no int, split int, base int, n_train bigint, train_sum double, "
    "n_test bigint, n_unseen bigint, test_sum double, test_squares double"
)

# An effect's `(lam, damped)` shrinkage settings, or None if the model excludes the effect.
ShrinkageRule = tuple[float, bool] | None
# The movie and user rules: the part of a model that is fitted before genre and year effects.
BaseShrinkage = tuple[ShrinkageRule, ShrinkageRule]


class _ResidualRows(NamedTuple):
    """Mean-centered ratings (`left`), each with its movie's training count and residual sum."""

    users: np.ndarray
    cells: np.ndarray
    left: np.ndarray
    n_item: np.ndarray
    item_sum: np.ndarray

    def after_movies(self, rule: ShrinkageRule) -> np.ndarray:
        return self.left - _apply_shrinkage(self.item_sum, self.n_item, rule)


def sum_movies(
    n_splits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's partial training count and rating sum per movie, for every split."""
    for block_id, block in _unpack_blocks(batches, "rows"):
        item_ids, item_idx = dictionary_encode(block["item_id"])
        rating = block["rating"].to_numpy().astype(float, copy=False)
        partial_sums = {
            "item_id": item_ids,
            "sender": np.full(len(item_ids), block_id, np.int32),
        }
        for split in range(n_splits):
            is_train = ~_validation_mask(block, split)
            partial_sums[f"n_{split}"] = np.bincount(
                item_idx[is_train], minlength=len(item_ids)
            )
            partial_sums[f"total_{split}"] = _sum_by_group(
                item_idx[is_train], rating[is_train], len(item_ids)
            )
        # Sorted IDs compress better.
        yield pa.record_batch(partial_sums).sort_by("item_id")


def add_up_movies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge partial sums by movie and bundle the totals for each contributing block."""
    for _, partial_sums in _unpack_blocks(batches, "shares"):
        item_ids, item_idx = dictionary_encode(partial_sums["item_id"])
        totals = {"block": partial_sums["sender"], "item_id": partial_sums["item_id"]}
        for name in partial_sums.drop_columns(["item_id", "sender"]).column_names:
            values = partial_sums[name].to_numpy()
            totals[name] = _sum_by_group(item_idx, values, len(item_ids)).astype(
                values.dtype
            )[item_idx]
        yield pack_by_block(pa.record_batch(totals))


def sum_cells(
    means: Sequence[float],
    bases: Sequence[BaseShrinkage],
    busy: Sequence,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate residuals after movie and user effects by genre and year, per split and base.

    A block holds all rows of its users, except for the hot (salted) users in `busy`. Their effects
    are therefore not subtracted here, and each is aggregated separately under a one-based
    `busy_no`. All other users have `busy_no` 0.
    """
    for _, block, movies in _unpack_blocks(batches, "rows", "movies"):
        movie_totals = movies.take(pc.index_in(block["item_id"], movies["item_id"]))
        user_ids, user_idx = dictionary_encode(block["user_id"])
        hot_user_no = (
            pc.index_in(user_ids, pa.array(busy, user_ids.type))
            .fill_null(-1)
            .to_numpy()
            + 1
        )
        cell_keys, cell_idx = _encode_cells(block, hot_user_no[user_idx])
        n_cells, is_unsalted = len(cell_keys["busy_no"]), hot_user_no == 0

        for split, mu in enumerate(means):
            train, test = _split_train_validation(
                block, movie_totals, user_idx, cell_idx, split, mu
            )
            n_user = np.bincount(train.users, minlength=len(user_ids))
            is_unseen_user = ((n_user == 0) & is_unsalted)[test.users]
            n_train, n_test = (
                np.bincount(rows.cells, minlength=n_cells) for rows in (train, test)
            )
            for base, (item_rule, user_rule) in enumerate(bases):
                residuals = train.after_movies(item_rule)
                b_u = (
                    _apply_shrinkage(
                        _sum_by_group(train.users, residuals, len(user_ids)),
                        n_user,
                        user_rule,
                    )
                    * is_unsalted
                )
                errors = test.after_movies(item_rule) - b_u[test.users]
                is_unseen = (test.n_item == 0) & bool(
                    item_rule
                ) | is_unseen_user & bool(user_rule)
                yield pa.record_batch(
                    {
                        **cell_keys,
                        **_split_and_base_columns(split, base, n_cells),
                        "n_train": n_train,
                        "train_sum": _sum_by_group(
                            train.cells, residuals - b_u[train.users], n_cells
                        ),
                        "n_test": n_test,
                        "n_unseen": np.bincount(
                            test.cells[is_unseen], minlength=n_cells
                        ),
                        "test_sum": _sum_by_group(test.cells, errors, n_cells),
                        "test_squares": _sum_by_group(
                            test.cells, errors * errors, n_cells
                        ),
                    }
                )


def dictionary_encode(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values, treating null as a value, and each row's index into them."""
    encoded = column.dictionary_encode(null_encoding="encode")
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.intp)


def _unpack_blocks(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    """Yield each block's ID, followed by the unpacked rows of each of its bundle `columns`."""
    for batch in batches:
        for i, block_id in enumerate(batch["block"].to_pylist()):
            unpacked = (
                pa.concat_batches(unpack(*batch[name][i]).to_batches())
                for name in columns
            )
            yield block_id, *unpacked


def _encode_cells(
    block: pa.RecordBatch, hot_user_no: np.ndarray
) -> tuple[dict, np.ndarray]:
    """Return the distinct (genre, year, `busy_no`) cells and each row's index into them."""
    (genres, genre_idx), (years, year_idx) = dictionary_encode(
        block["genre"]
    ), dictionary_encode(block["release_year"])
    shape = len(genres), len(years), hot_user_no.max() + 1
    codes, cell_idx = dictionary_encode(
        pa.array(np.ravel_multi_index((genre_idx, year_idx, hot_user_no), shape))
    )
    genre_idx, year_idx, hot_user_no = np.unravel_index(codes.to_numpy(), shape)
    keys = {"genre": genres.take(genre_idx), "release_year": years.take(year_idx)}
    return {**keys, "busy_no": hot_user_no.astype(np.int32)}, cell_idx


def _split_train_validation(
    block: pa.RecordBatch,
    movie_totals: pa.RecordBatch,
    user_idx: np.ndarray,
    cell_idx: np.ndarray,
    split: int,
    mu: float,
) -> tuple[_ResidualRows, _ResidualRows]:
    """Return the training and validation rows of one split, given each row's `movie_totals`."""
    numeric_columns = (
        block["rating"],
        movie_totals[f"n_{split}"],
        movie_totals[f"total_{split}"],
    )
    rating, n, total = (
        column.to_numpy().astype(float, copy=False) for column in numeric_columns
    )
    columns = (user_idx, cell_idx, rating - mu, n, total - n * mu)
    is_validation = _validation_mask(block, split)
    return tuple(
        _ResidualRows(*(column[mask] for column in columns))
        for mask in (~is_validation, is_validation)
    )


def _validation_mask(block: pa.RecordBatch, split: int) -> np.ndarray:
    return (block["validates"].to_numpy() >> split & 1).astype(bool)


def _apply_shrinkage(
    residual_sums: np.ndarray, n: np.ndarray, rule: ShrinkageRule
) -> np.ndarray:
    """Estimate each key's effect from its residual sum. Keys with no rows get zero."""
    if rule is None:
        return np.zeros(len(residual_sums))
    (lam, damped), n = rule, np.maximum(n, 1)
    return residual_sums / (n * (n + lam) if damped else n + lam)


def _sum_by_group(
    group_idx: np.ndarray, values: np.ndarray, n_groups: int
) -> np.ndarray:
    return np.bincount(group_idx, values, n_groups).astype(float, copy=False)


def _split_and_base_columns(
    split: int, base: int, n_rows: int
) -> dict[str, np.ndarray]:
    return {
        "split": np.full(n_rows, split, np.int32),
        "base": np.full(n_rows, base, np.int32),
    }
