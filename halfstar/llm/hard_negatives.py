"""Hard negative mining: find rows with a different label that score almost as high as a positive.

Each row is indexed with its norm and its angles to the nearest few reference directions. These
bound its score against any anchor, and only rows whose bounds overlap the target score window are
scored. The result is exact. The index is scanned twice, regardless of the number of anchors: by
label for positives, and by nearest direction for negatives, where the same bounds prune the cells
an anchor is routed to. Duplicates that could never win a tie are excluded from the index, so a
large duplicate group costs no more to search than a small one.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from halfstar.llm.angles import (
    angle_bounds,
    fit_references,
    inner_products,
    measure,
    quantise,
    score_bounds,
)
from halfstar.llm.batches import to_lists, with_columns
from halfstar.llm.cells import (
    IS_FINITE,
    IndexSizing,
    as_matrix,
    cell_statistics,
    iter_chunks,
)
from halfstar.llm.staging import schema_with, stage, write_step
from halfstar.operators.ranking import top_k_per_group
from halfstar.sources.scratch import new_scratch_path, scratch_scope

_ANGLES_PER_ROW = 4
_MIN_REFERENCES = 16
_POSITIVES = ("anchor_id", "positive_id", "positive_score")
_TRIPLETS = (*_POSITIVES, "negative_id", "negative_score")


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings. Negatives score `lowest` to `highest` times their positive, inclusive.

    A score is the inner product of two vectors whose components are scaled by `scale` and floored.
    """

    n_positives: int = 5
    n_negatives: int = 5
    lowest: Fraction = Fraction(4, 5)
    highest: Fraction = Fraction(1)
    scale: float = 256

    def window(self, positive_score: int) -> tuple[int, int]:
        """Return the minimum and maximum score allowed for a negative."""
        return math.ceil(self.lowest * positive_score), math.floor(
            self.highest * positive_score
        )


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    mining: MiningConfig = MiningConfig(),
    sizing: IndexSizing = IndexSizing(),
) -> DataFrame:
    """Mine triplets for contrastive training from rows of `vec_id`, `embedding` and `label`.

    An anchor's positives are the top-scoring other rows with its label. For each, the negatives are
    the top-scoring rows with other labels within the score window. Ties go to the smaller id.
    Returns `anchor_id`, `positive_id`, a one-based `rank`, `negative_id`, `positive_score` and
    `negative_score`.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Short or
    empty vectors are zero-padded. Duplicate ids are reduced to the minimum row by label and vector,
    which is an anchor if any of the duplicates is. A score that overflows 64 bits raises an error.
    Other columns are ignored. Empty input produces an empty result.
    """
    if min(mining.n_positives, mining.n_negatives) < 1:
        raise ValueError("Ask for at least one positive and one negative")
    spark = vectors.sparkSession
    output_path = new_scratch_path(spark, "triplets")
    with scratch_scope(spark):
        valid_vectors = stage(_filter_valid_vectors(vectors, is_anchor))
        n_rows, max_dim = valid_vectors.rows.agg(
            count("*"), F.max(size("embedding"))
        ).first()
        sample = quantise(
            sizing.sample(valid_vectors.rows, n_rows, max_dim or 0), mining.scale
        )
        n_references = max(sizing.n_cells(n_rows), _MIN_REFERENCES)
        references = spark.sparkContext.broadcast(fit_references(sample, n_references))
        schema = schema_with(
            valid_vectors.rows, "norm double, near array<int>, angles array<double>"
        )
        candidates = _contenders(valid_vectors.rows, mining)
        index = stage(
            candidates.mapInArrow(partial(_index_vectors, mining, references), schema)
        ).rows

        anchors = valid_vectors.rows.filter("is_anchor").select(
            "vec_id", "label", "embedding"
        )
        anchors = stage(
            _with_positives(index, anchors, references, mining, sizing)
        ).rows
        valid_vectors.discard()
        negatives = _find_negatives(index, anchors, references, mining, sizing)
        paired = negatives.withColumn("pair", struct("anchor_id", "positive_id"))
        order = [desc("negative_score"), "negative_id"]
        ranked = top_k_per_group(paired, "pair", order, mining.n_negatives, "rank")
        triplets = ranked.select(
            "anchor_id",
            "positive_id",
            "rank",
            "negative_id",
            "positive_score",
            "negative_score",
        )
        result = write_step(triplets, output_path)
    references.destroy()
    return result


def _filter_valid_vectors(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    ids = col("vec_id").cast("bigint")
    return (
        vectors.select(ids, "label", "embedding", is_anchor.alias("is_anchor"))
        .filter(f"vec_id IS NOT NULL AND label IS NOT NULL AND {IS_FINITE}")
        .groupBy("vec_id")
        .agg(
            expr("min(struct(label, embedding)) AS row"),
            expr("any(is_anchor) AS is_anchor"),
        )
        .select("vec_id", "row.*", "is_anchor")
    )


def _contenders(rows: DataFrame, mining: MiningConfig) -> DataFrame:
    """Keep the smallest ids per label and vector; duplicates tie, so the rest can't be returned.

    The limit allows for one extra positive, since the anchor itself may be among the duplicates.
    """
    max_duplicates = max(mining.n_positives + 1, mining.n_negatives)
    keyed = rows.withColumn("copy", struct("label", "embedding")).drop(
        "label", "embedding"
    )
    candidates = top_k_per_group(keyed, "copy", ["vec_id"], max_duplicates)
    return candidates.select("vec_id", "copy.*", "is_anchor")


def _with_positives(
    index: DataFrame,
    anchors: DataFrame,
    references: Broadcast,
    mining: MiningConfig,
    sizing: IndexSizing,
) -> DataFrame:
    """Add `positives`, dropping anchors with none. Each searches only the blocks with its label."""
    cell = pmod(F.hash("label"), lit(len(references.value)))
    layout = sizing.blocks(*cell_statistics(index, cell, len(references.value)))
    candidates = layout.visit(
        index.select("*", layout.one_block(cell, xxhash64("vec_id"))),
        anchors.select("*", layout.every_block(cell)),
        lambda rows: _Block(rows, mining, references.value).positives,
        _as_schema(_POSITIVES),
    )
    order = [desc("positive_score"), "positive_id"]
    top_positives = top_k_per_group(candidates, "anchor_id", order, mining.n_positives)
    positives_agg = collect_list(array("positive_id", "positive_score")).alias(
        "positives"
    )
    return anchors.join(
        top_positives.groupBy(col("anchor_id").alias("vec_id")).agg(positives_agg),
        "vec_id",
    )


def _find_negatives(
    index: DataFrame,
    anchors: DataFrame,
    references: Broadcast,
    mining: MiningConfig,
    sizing: IndexSizing,
) -> DataFrame:
    """Return each block's top negatives for every anchor-positive pair."""
    cell, angle = col("near")[0], col("angles")[0]
    limits = F.min(angle), F.max(angle), F.min("norm"), F.max("norm")
    statistics = cell_statistics(index, cell, len(references.value), *limits)
    layout = sizing.blocks(*statistics[:2])
    route = partial(_route_anchors, mining, references, statistics[2:])
    routed = anchors.mapInArrow(route, schema_with(anchors, "cells array<int>"))
    by_cell = routed.select(*anchors.columns, explode("cells").alias("cell"))
    return layout.visit(
        index.select("*", layout.one_block(cell, xxhash64("vec_id"))),
        by_cell.select(*anchors.columns, layout.every_block(col("cell"))),
        lambda rows: _Block(rows, mining, references.value).negatives,
        _as_schema(_TRIPLETS),
    )


def _index_vectors(
    mining: MiningConfig, references: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add each row's `norm`, its nearest references (`near`), and its `angles` to them."""
    for batch in iter_chunks(batches):
        angles, norms = measure(
            quantise(batch["embedding"], mining.scale), references.value
        )
        nearest = angles.argsort(axis=1)[:, :_ANGLES_PER_ROW]
        lengths = np.full(len(batch), nearest.shape[1])
        yield with_columns(
            batch,
            norm=norms,
            near=to_lists(nearest.astype(np.int32).ravel(), lengths),
            angles=to_lists(
                np.take_along_axis(angles, nearest, axis=1).ravel(), lengths
            ),
        )


def _route_anchors(
    mining: MiningConfig,
    references: Broadcast,
    limits: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add the `cells` whose angle and norm bounds allow a score within an anchor's windows."""
    for batch in iter_chunks(batches):
        angles, norms = measure(
            quantise(batch["embedding"], mining.scale), references.value
        )
        norm_products = (norms[:, None] * limit for limit in limits[2:])
        lower, upper = score_bounds(*angle_bounds(angles, *limits[:2]), *norm_products)
        is_candidate = np.zeros(lower.shape, bool)
        for i, positives in enumerate(batch["positives"].to_pylist()):
            is_candidate[i] = _overlaps(
                lower[i], upper[i], [mining.window(p[1]) for p in positives]
            )
        cells = to_lists(
            is_candidate.nonzero()[1].astype(np.int32), is_candidate.sum(axis=1)
        )
        yield with_columns(batch, cells=cells)


class _Block:
    """A block of indexed rows, sorted by id so that a stable sort by score breaks ties by id."""

    def __init__(
        self, rows: pa.RecordBatch, mining: MiningConfig, references: np.ndarray
    ):
        rows = rows.sort_by("vec_id")
        self.mining, self.references = mining, references
        self.ids = rows["vec_id"].to_numpy()
        self.norms = rows["norm"].to_numpy()
        self.labels = rows["label"].to_numpy(zero_copy_only=False)
        self.vectors = quantise(rows["embedding"], mining.scale)
        self.near = as_matrix(rows["near"]).T.astype(np.intp, order="C")
        self.angles = np.ascontiguousarray(as_matrix(rows["angles"]).T)

    def positives(self, anchors: pa.RecordBatch) -> pa.RecordBatch:
        """Find the top positives, pruning rows that can't beat those with the highest bounds."""
        k, results = self.mining.n_positives, []
        for anchor_id, label, score_fn, lower, upper in self._bound(anchors):
            candidates = np.flatnonzero(
                (self.labels == label) & (self.ids != anchor_id)
            )
            if len(candidates) > k:
                top_by_bounds = candidates[
                    np.argpartition(-(lower + upper)[candidates], k)[:k]
                ]
                candidates = candidates[
                    upper[candidates] >= score_fn(top_by_bounds).min()
                ]
            results.append(
                (anchor_id, *self._best(candidates, score_fn(candidates), k))
            )
        return _as_batch(results, _POSITIVES)

    def negatives(self, anchors: pa.RecordBatch) -> pa.RecordBatch:
        """Find the top negatives, scoring a row once per anchor if its bounds overlap a window."""
        results = []
        for positives, anchor_bounds in zip(
            anchors["positives"].to_pylist(), self._bound(anchors)
        ):
            anchor_id, label, score_fn, lower, upper = anchor_bounds
            windows = [
                self.mining.window(positive_score) for _, positive_score in positives
            ]
            candidates = np.flatnonzero(
                (self.labels != label) & _overlaps(lower, upper, windows)
            )
            scores = score_fn(candidates)
            for positive, (min_score, max_score) in zip(positives, windows):
                in_window = (min_score <= scores) & (scores <= max_score)
                top_negatives = self._best(
                    candidates[in_window], scores[in_window], self.mining.n_negatives
                )
                results.append((anchor_id, *positive, *top_negatives))
        return _as_batch(results, _TRIPLETS)

    def _bound(self, anchors: pa.RecordBatch) -> Iterator[tuple]:
        """Yield each anchor's id, label, scoring function, and score bounds for all rows."""
        vectors = quantise(anchors["embedding"], self.mining.scale)
        ids_and_labels = (anchors[name].to_pylist() for name in ("vec_id", "label"))
        angles_and_norms = measure(vectors, self.references)
        for anchor_id, label, vector, angles, norm in zip(
            *ids_and_labels, vectors, *angles_and_norms
        ):
            min_angles, max_angles = angle_bounds(
                angles[self.near], self.angles, self.angles
            )
            norm_products = norm * self.norms
            bounds = score_bounds(
                min_angles.max(axis=0),
                max_angles.min(axis=0),
                norm_products,
                norm_products,
            )
            yield anchor_id, label, partial(
                self._score, vector, norm_products.max(initial=0)
            ), *bounds

    def _score(
        self, anchor: np.ndarray, max_abs_score: float, candidates: np.ndarray
    ) -> np.ndarray:
        return inner_products(
            self.vectors.take(candidates, axis=0), anchor, max_abs_score
        )

    def _best(
        self, candidates: np.ndarray, scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        order = np.argsort(-scores, kind="stable")[:k]
        return self.ids[candidates[order]], scores[order]


def _overlaps(
    lower: np.ndarray, upper: np.ndarray, windows: list[tuple[int, int]]
) -> np.ndarray:
    overlaps = np.zeros(len(lower), bool)
    for min_score, max_score in windows:
        if min_score <= max_score:
            overlaps |= (lower <= max_score) & (min_score <= upper)
    return overlaps


def _as_schema(names: tuple[str, ...]) -> str:
    return ", ".join(f"{name} bigint" for name in names)


def _as_batch(results: list[tuple], names: tuple[str, ...]) -> pa.RecordBatch:
    """Explode `(*scalars, ids, scores)` tuples into a record batch with one row per id."""
    *scalars, ids, scores = zip(*results)
    repeated = [np.repeat(values, list(map(len, ids))) for values in scalars]
    return pa.record_batch(
        [*repeated, np.concatenate(ids), np.concatenate(scores)], list(names)
    )
