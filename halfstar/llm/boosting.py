"""Gradient-boosted trees for binary classification, trained and applied with DataFrame operations.

Each tree level takes one aggregation that sums gradients by node, feature and bin. Only these
histograms are collected to the driver, and the config bounds their size. A fitted model is a SQL
expression.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, percentile_approx

from halfstar.functions.wide import double
from halfstar.llm.staging import stage


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters.

    `penalty` is the L2 regularisation on leaf values, and `min_gain` is the loss reduction that a
    split must exceed.
    """

    n_trees: int = 10
    depth: int = 4
    n_bins: int = 32
    learning_rate: float = 0.5
    penalty: float = 1.0
    min_gain: float = 0.5


class _Split(NamedTuple):
    gain: float
    feature: str
    edge: float
    left_value: float
    right_value: float


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted model whose SQL `terms` sum to the log odds: an intercept, then one per tree."""

    terms: tuple[str, ...]

    def probability(self) -> Column:
        """Return the predicted probability of the positive class."""
        return expr(f"1 / (1 + exp(-({' + '.join(self.terms)})))")


def fit_trees(
    df: DataFrame,
    features: Sequence[str],
    label_col: str,
    config: BoostingConfig = BoostingConfig(),
) -> BoostedTrees:
    """Fit trees that minimise the logistic loss on the boolean column `label_col`.

    `features` must be numeric and non-null. Training stops early when no split exceeds `min_gain`.
    With empty input, the model predicts a probability of 0.5.
    """
    binned = stage(_bin_features(df, features, label_col, config.n_bins))
    n_true, n_rows = (
        n or 0 for n in binned.rows.agg(F.sum("_n_true"), F.sum("_n_rows")).first()
    )
    model = BoostedTrees((double(math.log((n_true + 1) / (n_rows - n_true + 1))),))
    for _ in range(config.n_trees):
        gradients = binned.rows.withColumn("_p", model.probability()).selectExpr(
            *features,
            "_n_rows * _p - _n_true AS _gradient",
            "_n_rows * _p * (1 - _p) AS _curvature",
        )
        if not (splits := _grow_tree(gradients, features, config)):
            break
        model = BoostedTrees((*model.terms, _tree_sql(splits, _leaf_values(splits))))
    binned.discard()
    return model


def _bin_features(
    df: DataFrame, features: Sequence[str], label_col: str, n_bins: int
) -> DataFrame:
    """Round features up to quantile bin edges, then count rows and positives per combination."""
    probabilities = [(i + 1) / n_bins for i in range(n_bins)]
    quantiles = df.agg(
        *(percentile_approx(name, probabilities) for name in features)
    ).first()
    binned_cols = []
    for name, edges in zip(features, quantiles):
        cases = (
            f"WHEN {name} <= {e} THEN {e}"
            for e in map(double, sorted(set(edges or [0])))
        )
        binned_cols.append(
            expr(f"CASE {' '.join(cases)} ELSE double('inf') END").alias(name)
        )
    return df.groupBy(*binned_cols).agg(
        count_if(label_col).alias("_n_true"), expr("count(1) _n_rows")
    )


def _grow_tree(
    gradients: DataFrame, features: Sequence[str], config: BoostingConfig
) -> dict[int, _Split]:
    """Grow a tree and return its splits by node id. The root is 1; n has children 2n and 2n + 1."""
    splits: dict[int, _Split] = {}
    open_nodes = [1]
    for _ in range(config.depth):
        node_sql = _tree_sql(
            splits, defaultdict(lambda: "NULL", {n: str(n) for n in open_nodes})
        )
        histogram_df = (
            gradients.selectExpr(f"{node_sql} AS _node", "*")
            .filter("_node IS NOT NULL")
            .selectExpr(
                "*", f"posexplode(array({', '.join(features)})) AS (_feature, _edge)"
            )
            .groupBy("_node", "_feature", "_edge")
            .sum("_gradient", "_curvature")
        )
        histograms = defaultdict(list)
        for node_id, feature, *bin_stats in sorted(histogram_df.coalesce(1).collect()):
            histograms[node_id, features[feature]].append(bin_stats)
        best_splits: dict[int, _Split] = {}
        for (node_id, feature), histogram in histograms.items():
            for split in _candidate_splits(feature, histogram, config):
                if split.gain > (
                    best_splits[node_id].gain
                    if node_id in best_splits
                    else config.min_gain
                ):
                    best_splits[node_id] = split
        if not best_splits:
            break
        splits |= best_splits
        open_nodes = [2 * node_id + side for node_id in best_splits for side in (0, 1)]
    return splits


def _candidate_splits(
    feature: str, histogram: list, config: BoostingConfig
) -> list[_Split]:
    """Return a split after each bin except the last. Each bin is (edge, gradient, hessian)."""
    gradient, hessian = (sum(bin_stats[i] for bin_stats in histogram) for i in (1, 2))
    parent_score = gradient**2 / (hessian + config.penalty)
    splits, left_gradient, left_hessian = [], 0.0, 0.0
    for edge, bin_gradient, bin_hessian in histogram[:-1]:
        left_gradient += bin_gradient
        left_hessian += bin_hessian
        right_gradient = gradient - left_gradient
        left_step = left_gradient / (left_hessian + config.penalty)
        right_step = right_gradient / (hessian - left_hessian + config.penalty)
        # Round so that floating-point summation order never breaks ties between splits.
        gain = round(
            (left_step * left_gradient + right_step * right_gradient - parent_score)
            / 2,
            6,
        )
        rate = config.learning_rate
        splits.append(
            _Split(gain, feature, edge, -rate * left_step, -rate * right_step)
        )
    return splits


def _leaf_values(splits: dict[int, _Split]) -> dict[int, str]:
    return {
        2 * node_id + side: double(round(value, 9))
        for node_id, split in splits.items()
        for side, value in enumerate((split.left_value, split.right_value))
    }


def _tree_sql(
    splits: dict[int, _Split], leaves: dict[int, str], node_id: int = 1
) -> str:
    if node_id not in splits:
        return leaves[node_id]
    left, right = (_tree_sql(splits, leaves, 2 * node_id + side) for side in (0, 1))
    return f"if({splits[node_id].feature} <= {double(splits[node_id].edge)}, {left}, {right})"
