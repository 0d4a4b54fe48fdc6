"""Iterative proportional fitting (raking) of sampling probabilities, capped at 1.

Rows with the same values in all target columns form a *cell*. A value with fewer tokens than its
target share is sampled in full, and its shortfall is redistributed to values with spare capacity,
so each target's per-value token *goals* sum to the budget. Cell weights are then scaled to each
target in turn, by the exact factor that meets its goals under the cap. Implemented entirely with
DataFrame operations.
"""

import math
import warnings
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    map_from_arrays,
    struct,
    try_element_at,
    when,
)

from halfstar.llm.staging import stage, write_step
from halfstar.operators.lookup import attach, build_keyed_table
from halfstar.sources.scratch import new_scratch_path, scratch_scope

# Tables with up to this many cells are raked in a single task to avoid shuffles.
_CELLS_PER_TASK = 100_000
_BANDS_PER_DOUBLING = 1024
# For infeasible targets, stop once the error stays above this fraction of the previous sweep's.
_IMPROVEMENT_THRESHOLD = 0.99
_PROBABILITY = "least(weight, 1)"


@dataclass(frozen=True)
class Tempered:
    """Temperature sampling: weight each value by its token count raised to `exponent`.

    An exponent of 1 keeps the original distribution, and 0 makes it uniform.
    """

    exponent: float


# Either Tempered or a value-to-weight mapping. None matches null, and unlisted values get weight 0.
Target = Tempered | Mapping[object, float]


class UnmetTargets(UserWarning):
    """Warns that the sample misses some token goals. Escalate it to an error to fail instead."""


def calibrate(
    rows: DataFrame,
    tokens_col: str,
    targets: Mapping[str, Target],
    budget: float = 0.5,
    tolerance: float = 1e-6,
    max_sweeps: int = 200,
) -> DataFrame:
    """Fit probabilities that sample a `budget` fraction of all tokens in the target proportions.

    Returns one row per `cell` (a struct of the target columns) with its `tokens`, `probability`
    and `target_error`: the maximum relative error against the budget or the goal of any of the
    cell's values.

    Fitting converges when all goals are met within `tolerance`. It also stops, with an
    `UnmetTargets` warning, once the goals are proven infeasible or after `max_sweeps`. The last
    target, and therefore the budget, is still met in those cases. If the values with positive
    weight have too few tokens to fill the budget, they are sampled in full, with the same warning.
    """
    if not targets or not 0 < budget <= 1 or max_sweeps < 1:
        raise ValueError(
            "Name a target, a budget above 0 and at most 1, and at least one sweep"
        )
    token_sum = F.sum(greatest(col(tokens_col).cast("double"), lit(0.0))).alias(
        "tokens"
    )
    cells = stage(rows.groupBy(struct(*targets).alias("cell")).agg(token_sum)).rows
    margins = (
        _SingleTaskMargins() if cells.count() <= _CELLS_PER_TASK else _LookupMargins()
    )
    cells = stage(_with_available_tokens(cells, targets, margins)).rows
    total, available = (
        value or 0.0 for value in cells.agg(F.sum("tokens"), F.sum("room")).first()
    )

    shortfall = max(1 - available / (budget * total), 0.0) if total else 0.0
    if shortfall > tolerance:
        _warn(f"The wanted values lack {shortfall:.1%} of the budget")
    eligible = _with_token_goals(
        cells.filter("room > 0"), len(targets), min(budget * total, available)
    )
    raked = _rake(eligible, list(targets), margins, tolerance, max_sweeps)
    excluded = cells.filter("room = 0").selectExpr("cell", "tokens", "0D", "0D")
    return raked.union(excluded).withColumn(
        "target_error", greatest("target_error", lit(shortfall))
    )


class _SingleTaskMargins:
    """Computes marginal totals with single-partition window functions, for small cell tables."""

    def add_sum(
        self, cells: DataFrame, column: str, amount_sql: str, name: str
    ) -> DataFrame:
        """Add the sum of `amount_sql` per value of `column` as `name`."""
        total_sql = f"sum({amount_sql}) OVER (PARTITION BY cell.`{column}`) AS {name}"
        return cells.coalesce(1).selectExpr("*", total_sql)

    def add_scale(self, cells: DataFrame, column: str, surplus_sql: str) -> DataFrame:
        """Add the weight `scale` that leaves exactly `surplus_sql` tokens unsampled per value."""
        value = f"cell.`{column}`"
        candidates = cells.coalesce(1).selectExpr(
            "*", _required_scale_sql(value, surplus_sql, "tokens * weight", "weight")
        )
        return candidates.selectExpr(
            "* EXCEPT (need)", f"max(need) OVER (PARTITION BY {value}) scale"
        )


class _LookupMargins:
    """Computes marginal totals by aggregation and lookup, for cell tables of any size or skew."""

    def add_sum(
        self, cells: DataFrame, column: str, amount_sql: str, name: str
    ) -> DataFrame:
        """Add the sum of `amount_sql` per value of `column` as `name`."""
        cells = stage(cells.withColumn("value", col("cell")[column])).rows
        sums = cells.groupBy("value").agg(expr(f"sum({amount_sql}) AS {name}"))
        return attach(cells, build_keyed_table(sums, "value")).drop("value")

    def add_scale(self, cells: DataFrame, column: str, surplus_sql: str) -> DataFrame:
        """Add the weight `scale` per value, approximated by bucketing cells into narrow bands.

        One band ends at weight 1, so raking converges to the same result as without bucketing.
        """
        cells = stage(cells.withColumn("value", col("cell")[column])).rows
        band = floor(log2("weight") * _BANDS_PER_DOUBLING).alias("band")
        bands = cells.groupBy("value", expr(f"{surplus_sql} AS spare"), band).agg(
            expr("sum(tokens * weight) AS weighted"), expr("sum(tokens) AS tokens")
        )
        candidates = bands.selectExpr(
            "value", _required_scale_sql("value", "spare", "weighted", "band")
        )
        scales = candidates.groupBy("value").agg(F.max("need").alias("scale"))
        return attach(cells, build_keyed_table(scales, "value")).drop("value")


_Margins = _SingleTaskMargins | _LookupMargins


def _required_scale_sql(
    value: str, surplus_sql: str, weighted_sql: str, order: str
) -> str:
    """Build SQL for the scale required if all higher-weight cells are sampled in full.

    The correct scale is the maximum of these candidates, because the number of tokens sampled at
    any scale is the minimum over all such cutoffs.
    """
    window = f"OVER (PARTITION BY {value} ORDER BY {order} ROWS UNBOUNDED PRECEDING)"
    return f"try_divide(sum(tokens) {window} - ({surplus_sql}), sum({weighted_sql}) {window}) AS need"


def _with_available_tokens(
    cells: DataFrame, targets: Mapping[str, Target], margins: _Margins
) -> DataFrame:
    """Add target weights and counts of available tokens, meaning those no target excludes.

    `room` is the cell's available tokens. For target i, `wish_i` is the weight of the cell's value
    and `supply_i` is that value's total available tokens.
    """
    is_eligible = lit(True)
    for i, (column, target) in enumerate(targets.items()):
        cells = margins.add_sum(cells, column, "tokens", "own")
        cells = cells.withColumn(
            f"wish_{i}", _target_weight(target, col("cell")[column])
        ).drop("own")
        is_eligible &= col(f"wish_{i}") > 0
    cells = cells.withColumn("room", when(is_eligible, col("tokens")).otherwise(0.0))
    for i, column in enumerate(targets):
        cells = margins.add_sum(cells, column, "room", f"supply_{i}")
    return cells


def _target_weight(target: Target, value: Column) -> Column:
    if isinstance(target, Tempered):
        return F.pow("own", target.exponent)
    if min(target.values(), default=0) < 0:
        raise ValueError("Target weights can't be negative")
    weights = {
        name: float(weight) for name, weight in target.items() if name is not None
    }
    weight_map = map_from_arrays(lit(list(weights)), lit(list(weights.values())))
    weight = (
        coalesce(try_element_at(weight_map, value), lit(0.0)) if weights else lit(0.0)
    )
    return when(value.isNull(), float(target.get(None, 0))).otherwise(weight)


def _with_token_goals(cells: DataFrame, n_targets: int, n_tokens: float) -> DataFrame:
    """Add per-value token goals that sum to `n_tokens`, allocated by water-filling.

    Each goal is the value's weight times a common level, capped at its available tokens. The level
    rises until no more values saturate. Each iteration saturates at least one, so this terminates.
    """
    weights = [col(f"wish_{i}") for i in range(n_targets)]
    capacities = [col(f"supply_{i}") for i in range(n_targets)]
    levels, saturated_tokens = [0.0] * n_targets, None
    while True:
        terms = []
        for level, weight, capacity in zip(levels, weights, capacities):
            is_saturated = level * weight >= capacity
            terms += [
                when(is_saturated, col("room")),
                when(~is_saturated, weight * col("room") / capacity),
            ]
        totals = [value or 0.0 for value in cells.agg(*map(F.sum, terms)).first()]
        if saturated_tokens is not None and all(
            map(math.isclose, saturated_tokens, totals[::2])
        ):
            break
        saturated_tokens = totals[::2]
        for i, unsaturated_weight in enumerate(totals[1::2]):
            if unsaturated_weight:
                levels[i] = max(
                    levels[i], (n_tokens - saturated_tokens[i]) / unsaturated_weight
                )
    goals = [least(levels[i] * weights[i], capacities[i]) for i in range(n_targets)]
    goal_cols = (goal.alias(f"goal_{i}") for i, goal in enumerate(goals))
    return cells.select("cell", "tokens", *capacities, *goal_cols)


def _rake(
    cells: DataFrame,
    columns: list[str],
    margins: _Margins,
    tolerance: float,
    max_sweeps: int,
) -> DataFrame:
    spark = cells.sparkSession
    cells = cells.withColumn("weight", lit(1.0))
    state_cols = cells.columns
    error = math.inf
    is_infeasible = False
    # Every sweep uses the same short query plan, so Spark compiles the generated code only once.
    for _ in range(max_sweeps):
        checkpoint_path = new_scratch_path(spark, "cells")
        with scratch_scope(spark):
            cells = write_step(
                _sweep(cells.select(*state_cols), columns, margins), checkpoint_path
            )
        max_error, proven_infeasible = cells.agg(
            F.max("target_error"), _is_infeasible(len(columns))
        ).first()
        prev_error = error
        error = max_error or 0.0
        is_infeasible = is_infeasible or proven_infeasible
        if (
            error <= tolerance
            or is_infeasible
            and error > _IMPROVEMENT_THRESHOLD * prev_error
        ):
            break
    if error > tolerance:
        reason = (
            "contradict each other"
            if is_infeasible
            else f"need over {max_sweeps} sweeps"
        )
        _warn(f"The targets {reason}; a goal is missed by {error:.2%}")
    return cells.selectExpr(
        "cell", "tokens", f"{_PROBABILITY} AS probability", "target_error"
    )


def _sweep(cells: DataFrame, columns: list[str], margins: _Margins) -> DataFrame:
    """Scale weights to each target in turn, adding its log scale (`drift_i`) and `target_error`."""
    for i, column in enumerate(columns):
        cells = margins.add_scale(cells, column, f"supply_{i} - goal_{i}").selectExpr(
            "* EXCEPT (weight, scale)",
            "weight * scale AS weight",
            f"ln(scale) AS drift_{i}",
        )
    cells = cells.withColumn("target_error", lit(0.0))
    for i, column in enumerate(columns):
        cells = margins.add_sum(
            cells, column, f"tokens * {_PROBABILITY}", "drawn"
        ).selectExpr(
            "* EXCEPT (drawn, target_error)",
            f"greatest(target_error, abs(drawn / goal_{i} - 1)) AS target_error",
        )
    return cells


def _is_infeasible(n_targets: int) -> Column:
    """Build an aggregate that checks whether the `drift_i` columns prove the goals infeasible.

    Treat each value's drift as a dual variable (a per-token price). If the priced goals exceed the
    total over all positively priced cells, no sample can meet them (Farkas' lemma). When goals
    conflict, the weights keep diverging in exactly such a direction.
    """
    goal_value_sql = " + ".join(
        f"drift_{i} * goal_{i} / supply_{i}" for i in range(n_targets)
    )
    price_sql = " + ".join(f"drift_{i}" for i in range(n_targets))
    return expr(
        f"sum(tokens * ({goal_value_sql} - greatest({price_sql}, 0))) > 1e-12 * sum(tokens)"
    )


def _warn(message: str) -> None:
    warnings.warn(message, UnmetTargets, stacklevel=3)
