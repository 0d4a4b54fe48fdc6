"""Connected components of a graph stored as an edge list."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from halfstar.llm.staging import Staged, stage

# Approximate number of edges contracted per task.
TASK_EDGES = 1 << 20


def connected_components(
    edges: DataFrame, edges_per_task: int = TASK_EDGES
) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest id in its connected component.

    `edges` is a materialized table with two id columns. Each task first contracts a bounded
    partition of the edges into stars. With multiple partitions, the large-star and small-star
    steps of Kiveris et al. (2014) then alternate until every component is a single star, which
    takes few iterations even for long chains. No step collects a node's adjacency list.
    """
    n_tasks = math.ceil(edges.count() / edges_per_task) or 1
    partitioned = edges.toDF("a", "b").repartition(n_tasks)
    stars = partitioned.mapInArrow(_contract, partitioned.schema)
    if n_tasks == 1:
        return stage(stars.toDF("node", "root")).rows
    graph = _stage_edges(stars)
    while not _is_star_forest(graph.rows):
        graph = _small_star(_large_star(graph))
    return graph.rows


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield an edge from each node to the smallest node reachable within the partition."""
    if not (batches := list(batches)):
        return
    nodes, endpoints = np.unique(
        np.stack(pa.concat_batches(batches).columns), return_inverse=True
    )
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    yield pa.record_batch({"a": nodes, "b": nodes[root]}).filter(nodes != nodes[root])


def _stage_edges(pairs: DataFrame) -> Staged:
    """Stage deduplicated edges, directed from the larger id (`node`) to the smaller (`root`)."""
    directed = pairs.filter("a <> b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    return stage(directed.distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, is_larger)"
    )
    nodes = endpoints.groupBy("node").agg(
        expr("any(is_larger) AND count(1) > 1 AS is_loose")
    )
    return nodes.filter("is_loose").count() == 0


def _large_star(graph: Staged) -> Staged:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _smallest_neighbours(graph)
    joined = graph.rows.join(
        min_neighbours.rows.withColumnRenamed("node", "root"), "root", "left"
    )
    pairs = joined.selectExpr("node AS a", "coalesce(smallest, root) AS b")
    return _stage_next_graph(pairs, graph, min_neighbours)


def _small_star(graph: Staged) -> Staged:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = _smallest_neighbours(graph)
    joined = graph.rows.join(min_neighbours.rows, "node")
    pairs = joined.selectExpr("if(root = smallest, node, root) AS a", "smallest AS b")
    return _stage_next_graph(pairs, graph, min_neighbours)


def _smallest_neighbours(graph: Staged) -> Staged:
    return stage(graph.rows.groupBy("node").agg(F.min("root").alias("smallest")))


def _stage_next_graph(pairs: DataFrame, *intermediates: Staged) -> Staged:
    graph = _stage_edges(pairs)
    for staged in intermediates:
        staged.discard()
    return graph
