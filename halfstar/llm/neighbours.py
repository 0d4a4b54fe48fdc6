"""Euclidean nearest-neighbour search over an inverted file (IVF) index of one-bit codes.

Each vector is assigned to the cell of its nearest centroid and quantized relative to that centroid.
A search makes three passes over the index, regardless of the number of queries:

1. Search one block of each query's own cell. The k-th distance found bounds the later passes.
2. Probe the cells that could contain a vector within that bound, scanning only their codes.
3. Fetch the candidates that the error bounds could not prune and rerank them by exact distance.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    monotonically_increasing_id,
    size,
    xxhash64,
)

from halfstar.llm.batches import (
    from_binary,
    run_positions,
    to_binary,
    to_lists,
    with_columns,
)
from halfstar.llm.cells import (
    IS_FINITE,
    BlockLayout,
    IndexSizing,
    as_matrix,
    cell_statistics,
    fit_centres,
    iter_chunks,
    nearest_centre,
    squared_distances,
)
from halfstar.llm.one_bit_codes import Quantizer
from halfstar.llm.staging import schema_with, stage, write_step
from halfstar.operators.ranking import top_k_per_group
from halfstar.sources.scratch import new_scratch_path, scratch_scope

# Target recall for tuning `reach`: the fraction of sample neighbours that lie in probed cells.
_REACH_QUANTILE = 0.99
_TRIAL_QUERIES, _TRIAL_NEIGHBOURS = 256, 10
_MIN_REACH = 0.1
_ROUNDING_TOLERANCE = 1e-6
_CODES = ("vec_id", "number", "cell", "vector_hash", "code", "radius", "alignment")
_FOUND = "ids array<bigint>, scores array<double>"


class _VectorSpace(NamedTuple):
    """The cells for vectors of one dimension, with cell ids starting at `first_cell`."""

    first_cell: int
    centres: np.ndarray
    reach: float


@dataclass(frozen=True)
class _CellLayout:
    """Vector spaces keyed by dimension. Each task derives the rotations from the seed."""

    spaces: dict[int, _VectorSpace]
    min_bits: int
    seed: int
    _quantizers: dict[int, Quantizer] = field(default_factory=dict)

    def quantizer(self, dim: int, cell: int | np.ndarray) -> Quantizer:
        """Return a quantizer centred on one cell's centroid, or on one centroid per vector."""
        if dim not in self._quantizers:
            self._quantizers[dim] = Quantizer.around(
                np.zeros(dim), self.min_bits, self.seed
            )
        first_cell, centroids, _ = self.spaces[dim]
        return replace(self._quantizers[dim], centre=centroids[cell - first_cell])


@dataclass(frozen=True)
class CodeIndex:
    """An IVF index of quantized vectors.

    `rows` holds each vector with its cell and code; `radii` holds each cell's min and max radius.
    """

    rows: DataFrame
    partition: Broadcast
    layout: BlockLayout
    radii: np.ndarray


def build_code_index(
    vectors: DataFrame,
    min_bits: int = 256,
    seed: int = 0,
    sizing: IndexSizing = IndexSizing(),
) -> CodeIndex:
    """Index every `embedding` in `vectors`. The sample from `sizing` is used only for training.

    A row is dropped if its `vec_id` is null, or its vector is null, empty or all zeros, or contains
    a null or non-finite value. Vectors of different dimensions are not comparable, so each
    dimension is indexed and searched separately. Rows are deduplicated. Other columns are ignored.
    Empty input produces an index that returns no results.
    """
    valid = stage(_filter_valid_vectors(vectors))
    counts = dict(valid.rows.groupBy(size("embedding")).count().collect())
    sample = sizing.sample(valid.rows, sum(counts.values()), max(counts, default=0))
    spaces, n_cells = {}, 0
    for dim, n_rows in sorted(counts.items()):
        dim_sample = sample.filter(sample.value_lengths().to_numpy() == dim)
        dim_sample = as_matrix(dim_sample).reshape(len(dim_sample), dim)
        centroids = fit_centres(dim_sample, sizing.n_cells(n_rows), seed)
        spaces[dim] = _VectorSpace(
            n_cells, centroids, _fit_reach(dim_sample, centroids, seed)
        )
        n_cells += len(centroids)
    partition = vectors.sparkSession.sparkContext.broadcast(
        _CellLayout(spaces, min_bits, seed)
    )

    schema = schema_with(
        valid.rows, "cell int, code binary, radius double, alignment double"
    )
    encoded = valid.rows.mapInArrow(partial(_encode, partition), schema)
    key_cols = {
        "number": monotonically_increasing_id(),
        "vector_hash": xxhash64("embedding"),
    }
    rows = stage(encoded.withColumns(key_cols)).rows
    valid.discard()
    statistics = cell_statistics(
        rows, col("cell"), n_cells, F.min("radius"), F.max("radius")
    )
    return CodeIndex(rows, partition, sizing.blocks(*statistics[:2]), statistics[2:])


def nearest_neighbours(
    index: CodeIndex,
    queries: DataFrame,
    k: int = 10,
    standard_errors: float = 2.5,
    exact: bool = False,
) -> DataFrame:
    """Find each query's `k` nearest neighbours in `index`, excluding rows with the query's id.

    Returns `query_id`, a 1-based `rank`, `vec_id` and the exact distance as `score`. Ties are
    broken by ascending id. A vector is pruned if its estimated distance exceeds the query's
    distance bound by more than `standard_errors` standard errors. A cell is skipped if the distance
    to its boundary exceeds a fraction of that bound. This fraction, `reach`, is tuned for 99%
    recall on the index's training sample. With `exact`, only provably distant vectors are pruned.

    Queries are validated like indexed rows, and invalid ones return no rows. A valid query returns
    `k` rows, or all rows of its dimension if there are fewer. Queries with the same id are merged
    into one result list.
    """
    spark = queries.sparkSession
    layout = index.layout
    partition = index.partition
    search = partial(_BlockSearch, partition, k, None if exact else standard_errors)
    block_col = layout.one_block(col("cell"), F.hash("vec_id", "vector_hash"))
    indexed = index.rows.select("*", block_col)
    output_path = new_scratch_path(spark, "neighbours")
    with scratch_scope(spark):
        valid = _filter_valid_vectors(queries)
        assigned = valid.mapInArrow(
            partial(_with_cells, partition), schema_with(valid, "cell int")
        )
        probes = assigned.select(
            "*", layout.one_block(col("cell"), F.hash("vec_id"))
        ).drop("cell")
        schema = schema_with(probes, f"limit double, {_FOUND}")
        initial = stage(
            layout.visit(indexed, probes, lambda rows: search(rows).at_home, schema)
        ).rows

        probes = initial.drop("ids", "scores").withColumnRenamed("block", "home")
        route = partial(_route_queries, partition, index.radii, exact)
        probes = probes.mapInArrow(route, schema_with(probes, "cells array<int>"))
        probes = probes.select(
            "vec_id", "embedding", "limit", "home", explode("cells").alias("cell")
        )
        probes = probes.select("*", layout.every_block(col("cell"))).filter(
            "block <> home"
        )
        probes, codes = probes.drop("home", "cell"), indexed.select("block", *_CODES)
        schema = schema_with(probes, "chosen array<bigint>")
        candidates = stage(
            layout.visit(codes, probes, lambda rows: search(rows).scan, schema)
        ).rows

        row_ids = candidates.select(explode("chosen").alias("number")).distinct()
        vectors = indexed.select("block", "number", "vec_id", "embedding").join(
            row_ids, "number", "semi"
        )
        schema = f"vec_id bigint, {_FOUND}"
        reranked = layout.visit(
            vectors, candidates, lambda rows: search(rows).measure, schema
        )
        neighbours = reranked.union(initial.select(*reranked.columns)).selectExpr(
            "vec_id AS query_id", "inline(arrays_zip(ids, scores)) AS (vec_id, score)"
        )
        ranked = top_k_per_group(neighbours, "query_id", ["score", "vec_id"], k, "rank")
        return write_step(
            ranked.select("query_id", "rank", "vec_id", "score"), output_path
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(col("vec_id").cast("bigint"), "embedding")
    return df.filter(
        f"vec_id IS NOT NULL AND {IS_FINITE} AND exists(embedding, x -> x <> 0)"
    ).distinct()


def _fit_reach(sample: np.ndarray, centroids: np.ndarray, seed: int) -> float:
    """Estimate an upper quantile of the ratio of cell boundary distance to neighbour distance."""
    if len(centroids) == 1:
        return 1.0
    queries = np.random.default_rng(seed).permutation(sample)[:_TRIAL_QUERIES]
    cells = nearest_centre(sample, centroids)
    ratios = [0.0]
    for sq_dists, boundary_dists in zip(
        squared_distances(queries, sample), _boundary_distances(queries, centroids)
    ):
        nearest = np.argsort(sq_dists)[1 : _TRIAL_NEIGHBOURS + 1]
        nearest = nearest[sq_dists[nearest] > 0]
        ratios.extend(boundary_dists[cells[nearest]] / np.sqrt(sq_dists[nearest]))
    return float(np.clip(np.quantile(ratios, _REACH_QUANTILE), _MIN_REACH, 1))


def _boundary_distances(queries: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return a lower bound on the distance from each query to each cell's boundary.

    The boundary is the hyperplane halfway between that cell's centroid and the query's own.
    """
    sq_dists = squared_distances(queries, centroids)
    slack = _rounding_error_bound(queries, centroids)
    centroid_dists = np.sqrt(
        squared_distances(centroids[sq_dists.argmin(axis=1)], centroids)
    )
    return (sq_dists - sq_dists.min(axis=1, keepdims=True) - slack**2) / (
        2 * (centroid_dists + slack)
    )


def _rounding_error_bound(queries: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return an upper bound on the rounding error of distances computed from norms."""
    return _ROUNDING_TOLERANCE * np.add.outer(
        *(np.linalg.norm(matrix, axis=1) for matrix in (queries, centroids))
    )


def _group_by_dimension(
    partition: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, _VectorSpace]]:
    """Split batches by dimension into (rows, vectors, space), skipping unindexed dimensions."""
    for batch in iter_chunks(batches):
        dims = batch["embedding"].value_lengths().to_numpy()
        for dim in partition.value.spaces.keys() & set(dims.tolist()):
            rows = batch.filter(dims == dim)
            yield rows, as_matrix(rows["embedding"]), partition.value.spaces[dim]


def _with_cells(partition: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator:
    for rows, vectors, space in _group_by_dimension(partition, batches):
        cell = space.first_cell + nearest_centre(vectors, space.centres)
        yield with_columns(rows, cell=cell.astype(np.int32))


def _encode(
    partition: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in _with_cells(partition, batches):
        vectors = as_matrix(rows["embedding"])
        quantizer = partition.value.quantizer(vectors.shape[1], rows["cell"].to_numpy())
        codes, radius, alignment = quantizer.encode(vectors)
        code = to_binary(codes.ravel(), np.full(len(rows), codes.shape[1]))
        yield with_columns(rows, code=code, radius=radius, alignment=alignment)


def _route_queries(
    partition: Broadcast,
    radii: np.ndarray,
    exact: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add the `cells` to probe for each query, pruned by radius range and boundary distance."""
    for rows, queries, (first_cell, centroids, reach) in _group_by_dimension(
        partition, batches
    ):
        bound = rows["limit"].to_numpy()[:, None]
        min_radius, max_radius = radii[:, first_cell : first_cell + len(centroids)]
        dists = np.sqrt(squared_distances(queries, centroids))
        probe_mask = (
            np.maximum(dists - max_radius, min_radius - dists)
            - _rounding_error_bound(queries, centroids)
            <= bound
        )
        probe_mask &= _boundary_distances(queries, centroids) <= bound * (
            1 if exact else reach
        )
        cells = (first_cell + probe_mask.nonzero()[1]).astype(np.int32)
        yield with_columns(rows, cells=to_lists(cells, probe_mask.sum(axis=1)))


class _BlockSearch:
    """Searches one index block. Code-based pruning is disabled if `standard_errors` is None."""

    def __init__(
        self,
        partition: Broadcast,
        k: int,
        standard_errors: float | None,
        rows: pa.RecordBatch,
    ):
        self.partition = partition
        self.k = k
        self.standard_errors = standard_errors
        self.rows = rows.sort_by("number")
        self.ids, self.numbers = (
            self.rows[name].to_numpy() for name in ("vec_id", "number")
        )

    def at_home(self, probes: pa.RecordBatch) -> pa.RecordBatch:
        """Return each query's top k in this block and the resulting distance bound, `limit`."""
        results = []
        for query_id, query in zip(
            probes["vec_id"].to_numpy(), as_matrix(probes["embedding"])
        ):
            results.append(
                self._nearest(
                    query, self._with_a_chance(query_id, query, np.inf), np.inf
                )
            )
        bounds = [
            scores[-1] if len(scores) == self.k else np.inf for _, scores in results
        ]
        query_batch = probes.select(["vec_id", "embedding", "block"])
        return with_columns(query_batch, limit=np.array(bounds), **_as_lists(results))

    def scan(self, probes: pa.RecordBatch) -> pa.RecordBatch:
        """Scan the codes and add candidate row ids as `chosen`, dropping queries with none."""
        ids = probes["vec_id"].to_numpy()
        bounds = probes["limit"].to_numpy()
        candidates = list(
            map(self._with_a_chance, ids, as_matrix(probes["embedding"]), bounds)
        )
        lengths = np.array(list(map(len, candidates)))
        query_batch = probes.select(["vec_id", "embedding", "limit", "block"])
        row_ids = to_lists(self.numbers[np.concatenate(candidates)], lengths)
        return with_columns(query_batch, chosen=row_ids).filter(lengths > 0)

    def measure(self, probes: pa.RecordBatch) -> pa.RecordBatch:
        """Rerank the `chosen` candidates by exact distance and return each query's id and top k."""
        candidates = (
            np.searchsorted(self.numbers, row.values.to_numpy())
            for row in probes["chosen"]
        )
        queries = as_matrix(probes["embedding"])
        bounds = probes["limit"].to_numpy()
        results = list(map(self._nearest, queries, candidates, bounds))
        return with_columns(probes.select(["vec_id"]), **_as_lists(results))

    @cached_property
    def _vectors(self) -> np.ndarray:
        return as_matrix(self.rows["embedding"])

    @cached_property
    def _contenders(self) -> tuple[np.ndarray, ...]:
        """Eligible row indices with their codes, radii and alignments.

        Among duplicate vectors, only the k + 1 lowest ids are kept, as no others can be returned.
        """
        hashes = self.rows["vector_hash"].to_numpy()
        duplicate_rank = run_positions(np.unique(hashes, return_counts=True)[1])
        rows = np.lexsort((self.ids, hashes))[duplicate_rank <= self.k]
        codes = from_binary(self.rows["code"], np.uint64)[0].reshape(len(hashes), -1)
        corrections = (
            self.rows[name].to_numpy()[rows] for name in ("radius", "alignment")
        )
        return rows, np.asfortranarray(codes[rows]), *corrections

    def _with_a_chance(
        self, query_id: int, query: np.ndarray, bound: float
    ) -> np.ndarray:
        """Return the indices of candidate rows that could be within `bound` and in the top k."""
        if not len(self.ids):
            return np.zeros(0, np.intp)
        rows, *encoded = self._contenders
        not_self = self.ids[rows] != query_id
        if self.standard_errors is None:
            return rows[not_self]
        quantizer = self.partition.value.quantizer(
            len(query), self.rows["cell"][0].as_py()
        )
        estimate, error = (
            values[not_self] for values in quantizer.estimate(query, *encoded)
        )
        margin = self.standard_errors * error
        cutoff = bound**2
        if len(estimate) > self.k:
            cutoff = min(
                cutoff, np.partition(estimate + margin, self.k - 1)[self.k - 1]
            )
        return rows[not_self][
            estimate - margin <= cutoff + _ROUNDING_TOLERANCE * abs(cutoff)
        ]

    def _nearest(
        self, query: np.ndarray, rows: np.ndarray, bound: float
    ) -> tuple[np.ndarray, ...]:
        distances = np.sqrt(np.square(self._vectors[rows] - query).sum(axis=1))
        top_k = np.lexsort((self.ids[rows], distances))[: self.k]
        top_k = top_k[distances[top_k] <= bound]
        return self.ids[rows[top_k]], distances[top_k]


def _as_lists(results: list[tuple[np.ndarray, np.ndarray]]) -> dict[str, pa.Array]:
    ids, scores = zip(*results)
    lengths = np.array(list(map(len, ids)))
    return {
        "ids": to_lists(np.concatenate(ids), lengths),
        "scores": to_lists(np.concatenate(scores), lengths),
    }
