"""K-core filtering: the largest set of ratings in which every user and movie has a minimum degree.

Users and movies below the minimum are pruned iteratively, as each removal can push others below it.
A cascade of removals would take one iteration per step, so pairs between *at-risk* users and
movies, whose degree is near the minimum, are also sent to size-bounded tasks that run the cascades
to completion locally. Anything pruned locally would also be pruned globally, so the result is exact
regardless of how the pairs are partitioned.
"""

import math
import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, greatest

from halfstar.concurrency import run_concurrently
from halfstar.operators.lookup import KeyedTable, attach, build_keyed_table
from halfstar.sources import files
from halfstar.sources.scratch import new_scratch_path

# Pickle by value so executors can run these helpers without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIRS_PER_TASK = 2_000_000
_AT_RISK_THRESHOLD = 64
_PAIR_KEYS = ["user_id", "item_id"]


def dense_core(
    ratings: DataFrame,
    min_items: int = 20,
    min_users: int = 20,
    task_pairs: int = PAIRS_PER_TASK,
) -> DataFrame:
    """Filter to users with at least `min_items` movies and movies with at least `min_users` users.

    Both counts cover distinct pairs within the core, and are added as `n_user_items` and
    `n_item_users`. Duplicate ratings are kept. The result may be empty.
    """
    spark = ratings.sparkSession
    pairs = ratings.select(*_PAIR_KEYS).distinct()
    last_checkpoint = None
    while True:
        pairs.write.parquet(path := new_scratch_path(spark, "core"))
        if last_checkpoint is not None:
            files.remove(spark, last_checkpoint)
        pairs = spark.read.schema(pairs.schema).parquet(path)
        last_checkpoint = path
        slack_tables, n_below_min, n_at_risk_pairs = zip(
            *run_concurrently(
                spark,
                partial(_compute_degrees, pairs, "user_id", min_items),
                partial(_compute_degrees, pairs, "item_id", min_users),
            )
        )
        if not any(n_below_min):
            break
        pairs = _peel(
            attach(pairs, *slack_tables),
            math.ceil(min(n_at_risk_pairs) / task_pairs) or 1,
        )
    files.remove(spark, last_checkpoint)
    core_ratings = attach(ratings, *slack_tables).dropna(
        subset=["user_id_spare", "item_id_spare"]
    )
    return core_ratings.selectExpr(
        *ratings.columns,
        f"user_id_spare + {min_items} AS n_user_items",
        f"item_id_spare + {min_users} AS n_item_users",
    )


def _compute_degrees(
    pairs: DataFrame, key: str, least: int
) -> tuple[KeyedTable, int, int]:
    """Compute each key's slack: its degree minus the minimum degree `least`.

    Return the slack table, the number of keys below the minimum and the pair count of at-risk keys.
    """
    slack_column = f"{key}_spare"
    slack_table = build_keyed_table(
        pairs.groupBy(key).agg((count("*") - least).alias(slack_column)), key
    )
    at_risk_pairs_sql = f"coalesce(sum({slack_column} + {least}) FILTER (WHERE {slack_column} < {_AT_RISK_THRESHOLD}), 0)"
    return (
        slack_table,
        *slack_table.frame.selectExpr(
            f"count_if({slack_column} < 0)", at_risk_pairs_sql
        ).first(),
    )


def _peel(counted: DataFrame, n_tasks: int) -> DataFrame:
    is_at_risk = greatest("user_id_spare", "item_id_spare") < _AT_RISK_THRESHOLD
    retained = counted.filter(~is_at_risk).filter(
        "least(user_id_spare, item_id_spare) >= 0"
    )
    retained = retained.select(*_PAIR_KEYS)
    at_risk = counted.filter(is_at_risk)
    return retained.union(
        at_risk.repartition(n_tasks, "user_id").mapInArrow(
            _prune_partition, retained.schema
        )
    )


def _prune_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Prune a partition's low-degree nodes until convergence and yield the remaining pairs."""
    if not (batches := list(batches)):
        return
    pairs = pa.concat_batches(batches)
    user_idx, item_idx = (
        np.unique(pairs[key].to_numpy(), return_inverse=True)[1] for key in _PAIR_KEYS
    )
    endpoints = np.stack([user_idx, item_idx + len(pairs)])
    slack = np.zeros(2 * len(pairs), np.int64)
    slack[endpoints] = [pairs[f"{key}_spare"].to_numpy() for key in _PAIR_KEYS]
    edges_by_node = np.argsort(endpoints.ravel()) % max(len(pairs), 1)
    degree = np.bincount(endpoints.ravel(), minlength=len(slack))
    end_offsets = np.cumsum(degree)

    is_edge_active = np.ones(len(pairs), bool)
    is_node_pruned = slack < 0
    frontier = np.flatnonzero(is_node_pruned)
    while len(frontier):
        n = degree[frontier]
        incident_edges = np.unique(
            edges_by_node[
                np.repeat(end_offsets[frontier] - np.cumsum(n), n) + np.arange(n.sum())
            ]
        )
        affected_nodes = endpoints[
            :, incident_edges[is_edge_active[incident_edges]]
        ].ravel()
        is_edge_active[incident_edges] = False
        np.subtract.at(slack, affected_nodes, 1)
        frontier = np.unique(
            affected_nodes[
                (slack[affected_nodes] < 0) & ~is_node_pruned[affected_nodes]
            ]
        )
        is_node_pruned[frontier] = True
    yield pairs.select(_PAIR_KEYS).filter(is_edge_active)
