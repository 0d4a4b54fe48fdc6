"""Iteratively refit the four effects (backfitting) without reshuffling the ratings.

Training and validation rows are shuffled once into user blocks and stored in a bucketed table.

1. Each user block sums the other effects' residuals per movie and sends them to the movie blocks.
2. The movie blocks fit their movie effects and send them back.
3. Each user block fits its users and aggregates residuals after movie and user effects per cell.

A cell is a (genre, year) pair. Only cell totals reach the driver, which fits both effects to them.
Skewed users are salted across several blocks, get their own cells, and are fitted on the driver.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import avg, broadcast, expr, lit

from halfstar.concurrency import task_count
from halfstar.models import refit_blocks
from halfstar.models.spec import DEFAULT_LAMBDA, GENRE, ITEM, USER, YEAR
from halfstar.operators.bundles import bundled
from halfstar.operators.skew import SALT, Salts, left_join
from halfstar.sources.scratch import (
    BucketedScratchTable,
    ScratchTable,
    scratch_scope,
    step_settings,
)

BLOCK_ROWS = 10_000_000

# A user whose rows exceed one such slice of a block is treated as skewed.
_SLICES_PER_BLOCK = 2
_CELL_KEYS = ["busy_no", GENRE.key, YEAR.key]
_SCORES_SCHEMA = "round_no int, train_rmse double, validation_rmse double, loss double"


class _CellEffects:
    """Effects of skewed users, genres and years. A `busy_no` of 0 represents all other users."""

    def __init__(self, cells: list[Row]):
        self._places = [_places([cell[key] for cell in cells]) for key in _CELL_KEYS]
        self._effects = [np.zeros(indices.max() + 1) for indices in self._places]
        self.is_busy = np.array([cell.busy_no > 0 for cell in cells])

    @property
    def by_cell(self) -> np.ndarray:
        """The sum of each cell's effects."""
        return sum(
            effects[indices] for indices, effects in zip(self._places, self._effects)
        )

    @property
    def penalty(self) -> float:
        """The sum of all squared effects."""
        return sum(effects @ effects for effects in self._effects)

    def refit(self, n: np.ndarray, total: np.ndarray, lam: float) -> None:
        """Refit each effect in turn from per-cell training counts and residual sums."""
        for indices, effects, counts in zip(
            self._places, self._effects, (n * self.is_busy, n, n)
        ):
            residual = total - n * (self.by_cell - effects[indices])
            sums = np.bincount(indices, residual)
            support = np.bincount(indices, counts)
            effects[:] = refit_blocks.apply_shrinkage(sums, support, lam)

    def squared_error(
        self, n: np.ndarray, total: np.ndarray, sum_squares: np.ndarray
    ) -> float:
        """Return the sum of squared errors after these effects, from per-cell residual totals."""
        mean = total / np.maximum(n, 1)
        return (
            np.maximum(sum_squares - total * mean, 0) + n * (mean - self.by_cell) ** 2
        ).sum()


def refit_scores(
    train: DataFrame,
    validation: DataFrame,
    sweeps: int = 10,
    lam: float = DEFAULT_LAMBDA,
) -> DataFrame:
    """Return training RMSE, validation RMSE and loss after each of `sweeps` backfitting rounds."""
    spark = train.sparkSession
    ids = (f"bigint({effect.key}) AS {effect.key}" for effect in (USER, ITEM))
    columns = [*ids, GENRE.key, YEAR.key, "double(rating) AS rating"]
    rows = train.selectExpr(*columns, "false AS validates").unionByName(
        validation.selectExpr(*columns, "true AS validates")
    )
    mu, n_train = train.agg(avg("rating"), expr("count(1)")).first()
    if mu is None:
        return spark.createDataFrame(
            [(i + 1, None, None, 0.0) for i in range(sweeps)], _SCORES_SCHEMA
        )

    scores, user_table = [], ScratchTable()
    n_blocks = task_count(spark, n_train + validation.count(), BLOCK_ROWS)
    with step_settings(spark), scratch_scope(spark), BucketedScratchTable(
        spark, n_blocks
    ) as blocks:
        cells = _store_blocks(rows, blocks)
        fitted = spark.createDataFrame([], refit_blocks.USER_EFFECTS_SCHEMA)
        for round_no in range(1, sweeps + 1):
            fitted = user_table.store(
                _refit_movies_and_users(blocks, fitted, mu, cells.by_cell, lam)
            )
            penalty, (train_totals, val_totals) = _aggregate_blocks(fitted)
            cells.refit(*train_totals[:2], lam)
            train_sse, n_val = cells.squared_error(*train_totals), val_totals[0].sum()
            val_rmse = (
                np.sqrt(cells.squared_error(*val_totals) / n_val) if n_val else None
            )
            metrics = (
                np.sqrt(train_sse / n_train),
                val_rmse,
                train_sse + lam * (penalty + cells.penalty),
            )
            scores.append(
                (round_no, *(None if x is None else float(x) for x in metrics))
            )
    return spark.createDataFrame(scores, _SCORES_SCHEMA)


def _store_blocks(rows: DataFrame, blocks: BucketedScratchTable) -> _CellEffects:
    """Assign cell IDs, store the rows as packed user blocks, and return the initial cell effects."""
    spark = rows.sparkSession
    dtypes = dict(rows.dtypes)
    salts = Salts.sample(rows, [USER.key], _SLICES_PER_BLOCK * blocks.n)
    rows = salts.assign(rows)
    if salts.busy is not None:
        indexed_users = [
            (row[USER.key], i) for i, row in enumerate(salts.busy.collect(), 1)
        ]
        skewed_users = spark.createDataFrame(
            indexed_users, f"{USER.key} bigint, busy_no int"
        )
        rows = left_join(rows, broadcast(skewed_users), [USER.key], True).fillna(
            {"busy_no": 0}
        )
    else:
        rows = rows.withColumn("busy_no", lit(0))

    cells = rows.select(*_CELL_KEYS).distinct().collect()
    cell_ids = spark.createDataFrame(
        [(*cell, i) for i, cell in enumerate(cells)],
        f"busy_no int, {GENRE.key} {dtypes[GENRE.key]}, {YEAR.key} {dtypes[YEAR.key]}, cell int",
    )
    effects = _CellEffects(cells)
    rows_with_cell = left_join(rows, broadcast(cell_ids), _CELL_KEYS, match_nulls=True)
    block = blocks.block_of(USER.key, SALT)
    bundles = bundled(
        rows_with_cell, block, USER.key, ITEM.key, "cell", "rating", "validates"
    )
    pack = refit_blocks.pack_block
    n = blocks.n
    is_busy = effects.is_busy
    packed = blocks.gather(bundles).applyInArrow(
        lambda x: pack(n, is_busy, x), refit_blocks.PARTS_SCHEMA
    )
    blocks.store(packed)
    return effects


def _refit_movies_and_users(
    blocks: BucketedScratchTable,
    fitted: DataFrame,
    mu: float,
    cell_effects: np.ndarray,
    lam: float,
) -> DataFrame:
    """Return each block's updated user effects and totals, given `fitted` from the previous sweep."""
    sum_items = partial(refit_blocks.sum_items, mu + cell_effects)
    fit_items = partial(refit_blocks.fit_items, lam)
    fit_users = partial(refit_blocks.fit_users, mu, mu + cell_effects, lam)
    item_sums = blocks.beside(fitted.select("block", "effects")).applyInArrow(
        lambda parts, users: sum_items(parts, users), refit_blocks.ITEM_SUMS_SCHEMA
    )
    by_item_block = item_sums.repartitionById(blocks.n, "part").groupBy("part")
    item_effects = by_item_block.applyInArrow(
        lambda sums: fit_items(sums), refit_blocks.ITEM_EFFECTS_SCHEMA
    )
    return blocks.beside(item_effects).applyInArrow(
        lambda parts, effects: fit_users(parts, effects),
        refit_blocks.USER_EFFECTS_SCHEMA,
    )


def _aggregate_blocks(fitted: DataFrame) -> tuple[float, np.ndarray]:
    """Sum the squared movie and user effects, and the per-cell totals, across all blocks."""
    terms = fitted.selectExpr(
        "posexplode(concat(array(penalty), totals)) AS (place, term)"
    )
    sums = (
        terms.groupBy("place").agg(expr("sum(term) AS term")).toArrow().sort_by("place")
    )
    penalty, totals = np.split(sums["term"].to_numpy(), [1])
    return penalty[0], totals.reshape(2, 3, -1)


def _places(keys: list) -> np.ndarray:
    """Dictionary-encode `keys` as integer indices, treating None as a regular value."""
    index_by_key = {}
    return np.array([index_by_key.setdefault(key, len(index_by_key)) for key in keys])
