"""Set similarity join over shingle sets, computed in tiles of bounded size.

Two similar sets must share one of their first few shingles (prefix filtering), so each prefix
shingle defines a *cell*: the candidate sets with that shingle in their prefix. Shingles with the
same minimum node id share a cell, so a set is replicated to a few cells rather than one per
shingle. Large cells are hash-partitioned into parts, and each pair of parts forms a tile. A tile
is joined using a prefix tree and emits rows per set, never per pair.

Counting links requires every tile. Connected components need far fewer and are still exact: each
part is first joined with itself and a few hubs from its cell, and then only sets still in different
components are compared. The cost of a near-duplicate cluster is therefore linear in its size.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    size,
    when,
)

from halfstar.concurrency import shuffle_partitions
from halfstar.llm.batches import run_offsets, run_ids
from halfstar.llm.components import connected_components
from halfstar.llm.prefix_tree import RankedSets, similar_sets
from halfstar.llm.staging import Staged, stage
from halfstar.operators.ranking import top_k_per_group

# Approximate number of shingles in each of a tile's two parts, including a fixed overhead per set.
TILE_SHINGLES = 1 << 18
_SHINGLES_PER_SET = 256

_SETS_PER_FIRST_PART = 64
_HUBS = 4
_MIXED = -1
_TILE = ("cell", "low", "high")


def count_links(sets: DataFrame, threshold: Fraction, tile_shingles: int) -> DataFrame:
    """Return each linked `node` with its `n_links` per copy and its `root` (null for root nodes).

    `sets` must have `node`, `copies`, `n_shingles`, `shared` (the sorted shingles that also occur
    in other sets) and `n_leading` (the length of the `shared` prefix a similar set must overlap).
    """
    members = _cell_members(sets)
    sizes = stage(
        members.rows.groupBy("cell").agg(_n_parts(tile_shingles).alias("n_parts"))
    ).rows
    assigned = members.rows.join(sizes, "cell").selectExpr(
        "*", "node AS root", "pmod(xxhash64(node), n_parts) AS part"
    )
    links = _join_tiles(
        assigned, expr("sequence(0, n_parts - 1)"), sets, threshold, True
    ).rows
    members.discard()
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    return link_counts.join(
        connected_components(links.select("node", "root")), "node", "left"
    )


def find_components(
    sets: DataFrame, threshold: Fraction, tile_shingles: int
) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node id in its connected component.

    `sets` has the same schema as in `count_links`.
    """
    members = _cell_members(sets)
    n_parts = greatest(_n_parts(tile_shingles), ceil(count("*") / _SETS_PER_FIRST_PART))
    sizes = members.rows.groupBy("cell").agg(n_parts.alias("n_parts"))
    large_cells = stage(sizes.filter("n_parts > 1")).rows
    edges = _join_with_hubs(members.rows, large_cells, sets, threshold)
    roots = connected_components(edges.select("node", "root"))
    if not large_cells.isEmpty():
        with_roots = members.rows.join(large_cells, "cell", "left_semi").join(
            roots, "node", "left"
        )
        with_roots = stage(with_roots.withColumn("root", coalesce("root", "node")))
        edges = _join_across_components(with_roots.rows, sets, threshold, tile_shingles)
        with_roots.discard()
        if not edges.isEmpty():
            roots = connected_components(roots.union(edges.select("node", "root")))
    members.discard()
    return roots


def _cell_members(sets: DataFrame) -> Staged:
    """Return (`cell`, `node`) rows with the set's `weight` and prefix shingles in that cell.

    The prefix shingles are collected in the `opening` column.
    """
    prefixes = sets.selectExpr(
        "node",
        f"n_shingles + {_SHINGLES_PER_SET} AS weight",
        "n_leading / n_shingles AS leeway",
        "explode(slice(shared, 1, n_leading)) AS shingle",
    )
    by_shingle = prefixes.groupBy("shingle").agg(
        expr("min(node) cell"), expr("count(1) n")
    )
    cells = stage(by_shingle.filter("n > 1").drop("n"))
    members = stage(
        prefixes.join(cells.rows, "shingle")
        .groupBy("cell", "node", "weight", "leeway")
        .agg(collect_list("shingle").alias("opening"))
    )
    cells.discard()
    return members


def _n_parts(part_size: Column | int) -> Column:
    return least(ceil(F.sum("weight") / part_size), count("*"))


def _join_with_hubs(
    members: DataFrame, large: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find edges within each part, replicating a cell's hubs (most typical sets) to every part."""
    order = [size("opening").desc(), desc("leeway"), "node"]
    hubs = top_k_per_group(members.join(large, "cell"), "cell", order, _HUBS).drop(
        "place"
    )
    part_sql = "pmod(xxhash64(node), coalesce(n_parts, 1))"
    replicas = hubs.selectExpr("*", "explode(sequence(0, n_parts - 1)) AS part")
    hashed = members.join(large, "cell", "left").selectExpr("*", f"{part_sql} AS part")
    assigned = hashed.union(replicas.filter(f"part <> {part_sql}")).withColumn(
        "root", col("node")
    )
    return _join_tiles(assigned, array("part"), sets, threshold, False).rows


def _join_across_components(
    members: DataFrame, sets: DataFrame, threshold: Fraction, tile_shingles: int
) -> DataFrame:
    """Find edges between different components within each cell.

    Each large component forms its own *side*, whose parts need not be joined with each other. The
    small components share one side, whose parts must be. A side's part size is limited by the
    total size of the sets it is joined with, and by the tile size.
    """
    side = when(F.sum("weight") > tile_shingles / 4, col("root")).otherwise(_MIXED)
    agg_exprs = (
        side.alias("side"),
        F.sum("weight").alias("total"),
        count("*").alias("n"),
    )
    components = stage(members.groupBy("cell", "root").agg(*agg_exprs)).rows
    window = Window.partitionBy("cell")
    join_size = F.sum("total").over(window) - expr(
        f"IF(side = {_MIXED} AND n_roots > 1, 0, total)"
    )
    part_size = least(greatest("met", lit(tile_shingles / 16)), lit(tile_shingles))
    sides = stage(
        components.groupBy("cell", "side")
        .agg(
            F.sum("total").alias("total"),
            F.sum("n").alias("n"),
            count("*").alias("n_roots"),
        )
        .withColumn("met", join_size)
        .filter("met > 0")
        .withColumn("n_own", least(ceil(col("total") / part_size), "n"))
        .withColumn("first", F.sum("n_own").over(window.orderBy("side")) - col("n_own"))
        .select(
            "cell",
            "side",
            "first",
            "n_own",
            F.sum("n_own").over(window).alias("n_parts"),
        )
    ).rows
    plans = stage(
        components.select("cell", "root", "side").join(sides, ["cell", "side"])
    ).rows
    assigned = members.join(plans, ["cell", "root"])
    assigned = assigned.withColumn("part", expr("first + pmod(xxhash64(node), n_own)"))
    n_skipped = f"IF(side = {_MIXED}, 0, n_own)"
    other_parts = (
        f"transform(sequence({n_skipped}, n_parts - 1), i -> (first + i) % n_parts)"
    )
    return _join_tiles(assigned, expr(other_parts), sets, threshold, False).rows


def _join_tiles(
    members: DataFrame,
    other_parts: Column,
    sets: DataFrame,
    threshold: Fraction,
    is_counting: bool,
) -> Staged:
    """Join each member's `part` with every part in the `other_parts` array.

    A few rows can fan out into many and be costly to process, so the partition count is fixed both
    before and after the explode.
    """
    n_partitions = shuffle_partitions(sets.sparkSession)
    contents = sets.select("node", "n_shingles", "copies", "shared")
    # Force a sort-merge join: near duplicates compress so well that Spark would underestimate the
    # size of their sets and broadcast them.
    tiled = (
        members.repartition(n_partitions, "node")
        .join(contents.repartition(n_partitions, "node").hint("merge"), "node")
        .select("*", explode(other_parts).alias("other"))
        .selectExpr("*", "least(part, other) AS low", "greatest(part, other) AS high")
        .select(*_TILE, "part", "root", "opening", *contents.columns)
    )
    return stage(
        tiled.repartition(n_partitions, *_TILE)
        .groupBy(*_TILE)
        .applyInArrow(
            lambda tile: _join_tile(tile, threshold, is_counting),
            "node bigint, root bigint, n_links bigint",
        )
    )


def _join_tile(tile: pa.Table, threshold: Fraction, is_counting: bool) -> pa.Table:
    """Build a prefix tree on the tile's `high` part and probe it with the `low` part.

    The two parts may be the same. Returns edges from each set's old root to its new root. A pair is
    counted exactly once, in the cell of its first common shingle. Unless `is_counting` is set,
    pairs that already share a root are skipped.
    """
    (tile,) = tile.sort_by("part").combine_chunks().to_batches()
    old_roots, part, copies = (
        tile[name].to_numpy() for name in ("root", "part", "copies")
    )
    indexed, probes = (
        np.flatnonzero(part == tile[side][0].as_py()) for side in ("high", "low")
    )
    roots = old_roots.copy()
    n_links = np.zeros(len(tile), np.int64)
    if len(indexed) and len(probes):
        sets, shingles = _rank_shingles(tile)
        in_cell = np.isin(shingles, tile["opening"].flatten().to_numpy())
        known_roots = None if is_counting else roots
        for probe, matches in similar_sets(
            sets, indexed, probes, threshold, in_cell, known_roots
        ):
            n_links[probe] += copies[matches].sum()
            n_links[matches] += copies[probe]
            if (roots[matches] != roots[probe]).any():
                roots_to_merge = np.append(roots[matches], roots[probe])
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table({"node": old_roots, "root": roots, "n_links": n_links}).filter(
        n_links > 0
    )


def _rank_shingles(tile: pa.RecordBatch) -> tuple[RankedSets, np.ndarray]:
    """Return the tile's sets, restricted to shingles in two or more of them, and those shingles."""
    shingles, shingle_idx, counts = np.unique(
        tile["shared"].flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    keep_mask = is_shared[shingle_idx]
    set_idx = run_ids(tile["shared"].value_lengths().to_numpy())
    sets = RankedSets(
        ranks=run_offsets(is_shared)[shingle_idx[keep_mask]],
        lengths=np.bincount(set_idx[keep_mask], minlength=len(tile)),
        sizes=tile["n_shingles"].to_numpy(),
        n_ranks=int(is_shared.sum()),
    )
    return sets, shingles[is_shared]
