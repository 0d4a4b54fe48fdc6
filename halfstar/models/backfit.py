"""Joint fitting of the four effects by backfitting, minimising L2-regularised squared error.

The loss is the sum of squared residuals plus lambda times the sum of squared effects. Each sweep
makes two passes over the ratings: one aggregates by user, the other by (movie, genre, year) cell,
and the three item-side effects are updated from the cell totals. The ratings are packed once for
each pass, so a sweep never joins or groups individual ratings.
"""

from contextlib import AbstractContextManager
from functools import partial
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    first,
    grouping,
    lit,
    monotonically_increasing_id,
    nullif,
    when,
)

from halfstar.concurrency import run_concurrently
from halfstar.functions import wide
from halfstar.models.additive import AdditiveModel
from halfstar.models.refits import refit_scores
from halfstar.models.spec import (
    DEFAULT_LAMBDA,
    EFFECTS,
    GENRE,
    ITEM,
    USER,
    YEAR,
    Effect,
    ModelSpec,
)
from halfstar.operators.lookup import KeyedTable, KnownSalts, attach, build_keyed_table
from halfstar.operators.sparse import SparseRows
from halfstar.sources.scratch import (
    ScratchTable,
    freeze,
    scratch_scope,
    step_settings,
    store,
)

__all__ = ["fit_jointly", "refit_scores"]

_ITEM_SIDE_EFFECTS = (ITEM, GENRE, YEAR)
_CELL_KEYS = [effect.key for effect in _ITEM_SIDE_EFFECTS]

# How often to extrapolate when convergence is slow, and the cap on the estimated rate.
_SWEEPS_PER_EXTRAPOLATION = 4
_MAX_CONVERGENCE_RATE = 0.98


class _EffectTables(dict[Effect, KeyedTable]):
    """Current effect estimates. Cell keys don't change between sweeps, so `salts` are reused."""

    def __init__(self):
        self.salts: KnownSalts = {}


class _PackedRatings(AbstractContextManager):
    """Training ratings as a sparse user-by-cell matrix, packed both by user and by cell ID.

    `cells` holds each cell's row count `n` and the `total` of its mean-centred ratings.
    """

    def __init__(self, train: DataFrame, mu: float | None):
        residual_sql = f"(rating - {wide.double(mu)})"
        totals = train.groupBy(*_CELL_KEYS).agg(
            expr("count(1) AS n"), expr(f"sum({residual_sql}) AS total")
        )
        indexed = totals.withColumn("cell", monotonically_increasing_id())
        cells = build_keyed_table(indexed, *_CELL_KEYS, materialise=store)
        self.cells = cells.frame
        self._mu = mu
        self._user_type = train.schema[USER.key].dataType

        # The matrix doesn't support null keys, so map a null user to an unused sentinel ID.
        user = col(USER.key)
        self._spare_id = lit(
            next(i for i in count(-1, -1) if train.filter(user == i).isEmpty())
        )
        ratings = train.select(
            self._matrix_id(), *_CELL_KEYS, col("rating").alias("value")
        )
        entries = ScratchTable()
        entries.store(attach(ratings, cells.select("cell")).drop(*_CELL_KEYS))
        self._by_user, self._by_cell = run_concurrently(
            train.sparkSession,
            partial(SparseRows, entries.rows, USER.key, "cell"),
            partial(SparseRows, entries.rows, "cell", USER.key),
        )
        entries.clear()

    def refit_users(
        self, cells: DataFrame, tables: _EffectTables, lam: float
    ) -> KeyedTable:
        """Solve for the user effects, with the other effects held fixed and pre-summed per cell."""
        offsets = _subtract_effects(cells, tables, *_ITEM_SIDE_EFFECTS).selectExpr(
            "cell", f"array({wide.double(self._mu)} + b_i + b_g + b_y) AS vector"
        )
        sums = self._by_user.sum_up(
            offsets, lambda x, v: np.vander(x - v[:, 0], 2, True)
        )
        user_effects = sums.select(
            nullif(col(USER.key), self._spare_id).cast(self._user_type).alias(USER.key),
            expr(f"bigint(vector[0]) AS {USER.support}"),
            expr(f"vector[1] / (vector[0] + {wide.double(lam)}) AS {USER.column}"),
        )
        return build_keyed_table(user_effects, USER.key, materialise=store)

    def cells_after(self, user_effects: KeyedTable) -> DataFrame:
        """Return `cells` with `total` recomputed after subtracting the mean and user effects."""
        offset = expr(f"array({wide.double(self._mu)} + {USER.column}) AS vector")
        offsets = user_effects.frame.select(self._matrix_id(), offset)
        sums = self._by_cell.sum_up(offsets, lambda x, v: x[:, None] - v)
        totals = sums.selectExpr("cell", "vector[0] AS total")
        return store(self.cells.drop("total").join(totals, "cell"))

    def __exit__(self, *error) -> None:
        self._by_user.__exit__(*error)
        self._by_cell.__exit__(*error)

    def _matrix_id(self) -> Column:
        return coalesce(USER.key, self._spare_id).cast("bigint").alias(USER.key)


def fit_jointly(
    train: DataFrame,
    lam: float = DEFAULT_LAMBDA,
    tolerance: float = 0.004,
    max_sweeps: int = 200,
) -> AdditiveModel:
    """Minimise the loss until refitting any one coefficient would change it by at most `tolerance`.

    A movie's effect is collinear with its genre and year effects, so plain backfitting takes
    dozens of sweeps to converge. Updating genres and years with the movie effects profiled out
    takes only a few. Each movie must have a single release year.
    """
    if lam <= 0:
        raise ValueError("Without shrinkage the effects have no unique joint fit")
    mu, n = train.agg(avg("rating"), F.count("rating")).first()
    tables = _EffectTables()
    deltas = []
    spark = train.sparkSession
    with step_settings(spark), scratch_scope(spark), _PackedRatings(
        train, mu
    ) as packed_ratings:
        cells = packed_ratings.cells
        for sweep in range(1, max_sweeps + 1):
            tables[GENRE] = _apply_newton_step(GENRE, cells, tables, lam)
            tables[YEAR] = _apply_newton_step(YEAR, cells, tables, lam)
            tables[ITEM] = _refit_effect(ITEM, cells, tables, lam)
            tables[USER] = packed_ratings.refit_users(cells, tables, lam)
            prev_cells, cells = cells, packed_ratings.cells_after(tables[USER])

            deltas.append(_max_refit_delta(cells, tables, lam))
            if deltas[-1] <= tolerance:
                final_tables = {
                    effect: build_keyed_table(tables[effect].frame, effect.key)
                    for effect in EFFECTS
                }
                return AdditiveModel(spark, ModelSpec.ridge(lam), mu, n, final_tables)
            if sweep % _SWEEPS_PER_EXTRAPOLATION == 0 and deltas[-2] / 2 < deltas[
                -1
            ] < min(deltas[:-1]):
                cells = _aitken_extrapolate(
                    prev_cells,
                    cells,
                    min(deltas[-1] / deltas[-2], _MAX_CONVERGENCE_RATE),
                )
    raise RuntimeError(f"The effects have not settled after {max_sweeps} sweeps")


def _subtract_effects(
    totals: DataFrame, tables: _EffectTables, *effects: Effect
) -> DataFrame:
    """Add a column per effect (zero if not yet fitted) and the `residual` net of those effects."""
    fitted = (tables[effect] for effect in effects if effect in tables)
    joined = attach(totals, *fitted, known_salts=tables.salts)
    effect_cols = {
        effect.column: (
            coalesce(effect.column, lit(0.0)) if effect in tables else lit(0.0)
        )
        for effect in effects
    }
    residual = expr(f"total - n * ({' + '.join(effect_cols)})")
    return joined.withColumns(effect_cols).withColumn("residual", residual)


def _build_effect_table(
    effect: Effect, residuals: DataFrame, estimate: Column
) -> KeyedTable:
    fitted = residuals.groupBy(effect.key).agg(
        F.sum("n").alias(effect.support), estimate.alias(effect.column)
    )
    return build_keyed_table(fitted, effect.key, materialise=store)


def _refit_effect(
    effect: Effect, totals: DataFrame, tables: _EffectTables, lam: float
) -> KeyedTable:
    """Solve for one effect with the others held fixed."""
    residuals = _subtract_effects(
        totals, tables, *(other for other in _ITEM_SIDE_EFFECTS if other != effect)
    )
    return _build_effect_table(
        effect, residuals, F.sum("residual") / (F.sum("n") + lam)
    )


def _apply_newton_step(
    effect: Effect, cells: DataFrame, tables: _EffectTables, lam: float
) -> KeyedTable:
    """Take a Newton step for each genre or year, with the movie effects profiled out of the loss.

    The step is exact for years, which share no movies. For genres the Hessian is diagonally
    dominant, so updating them simultaneously still reduces the loss.
    """
    # A movie has one cell for each genre label in its catalogue entry.
    movie_window = Window.partitionBy(ITEM.key)
    movie_count = F.sum("n").over(movie_window)
    affected_count = movie_count if effect == YEAR else col("n")
    residuals = _subtract_effects(cells, tables, GENRE, YEAR).withColumns(
        {
            "b_i": F.sum("residual").over(movie_window) / (movie_count + lam),
            "absorbed": affected_count / (movie_count + lam),
        }
    )
    estimate = first(effect.column)
    neg_gradient = expr("sum(residual - n * b_i)") - lam * estimate
    hessian_diag = expr("sum(n * (1 - absorbed))") + lam
    return _build_effect_table(
        effect, residuals, estimate + neg_gradient / hessian_diag
    )


def _aitken_extrapolate(
    prev_cells: DataFrame, cells: DataFrame, rate: float
) -> DataFrame:
    """Extrapolate totals to their limit, assuming linear convergence at `rate` (Aitken's method).

    Backfitting alone converges slowly when a user and a movie share most of their ratings.
    """
    weighted = cells.withColumn("weight", lit(1 / (1 - rate))).unionByName(
        prev_cells.withColumn("weight", lit(-rate / (1 - rate)))
    )
    by_cell = weighted.groupBy("cell", *_CELL_KEYS, "n")
    return freeze(by_cell.agg(expr("sum(weight * total) AS total")))


def _max_refit_delta(cells: DataFrame, tables: _EffectTables, lam: float) -> float:
    """Return the largest change a refit would make to a movie, genre or year effect.

    User effects are skipped because they have just been refitted.
    """
    gradient_terms = (
        _subtract_effects(cells, tables, *_ITEM_SIDE_EFFECTS)
        .groupingSets([[key] for key in _CELL_KEYS], *_CELL_KEYS)
        .agg(
            F.sum("n").alias("n"),
            F.sum("residual").alias("residual"),
            coalesce(
                *(
                    when(grouping(e.key) == 0, first(e.column))
                    for e in _ITEM_SIDE_EFFECTS
                )
            ).alias("value"),
        )
    )
    delta = F.abs(col("residual") - lam * col("value")) / (col("n") + lam)
    return gradient_terms.agg(F.max(delta)).first()[0] or 0.0
