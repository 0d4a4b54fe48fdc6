"""Test that hard negative mining matches brute-force scoring while pruning most candidates."""

import math
from fractions import Fraction
from operator import mul
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from halfstar.llm import angles, hard_negatives
from halfstar.llm.cells import IndexSizing
from halfstar.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tests.llm import corpora
from tests.support import assert_same_rows

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def expected_triplets(
    rows: list[tuple], anchor_stride: int = 100, config: MiningConfig = MiningConfig()
):
    valid_vectors = {
        vec_id: (label, [math.floor(256 * x) for x in vector])
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    for anchor in (vec_id for vec_id in valid_vectors if vec_id % anchor_stride == 0):
        anchor_label, anchor_vector = valid_vectors[anchor]
        scored = [
            (i, label, sum(map(mul, anchor_vector, candidate)))
            for i, (label, candidate) in valid_vectors.items()
        ]
        scored.sort(key=lambda row: (-row[2], row[0]))
        positives = [
            row for row in scored if row[1] == anchor_label and row[0] != anchor
        ]
        for positive, _, positive_score in positives[: config.n_positives]:
            min_score, max_score = (
                config.lowest * positive_score,
                config.highest * positive_score,
            )
            negatives = [
                row
                for row in scored
                if row[1] != anchor_label and min_score <= row[2] <= max_score
            ]
            for rank, (negative, _, score) in enumerate(
                negatives[: config.n_negatives], 1
            ):
                yield anchor, positive, rank, negative, positive_score, score


def mine_triplets(spark, rows, anchor_stride, *options):
    vectors = corpora.with_conflicting_columns(
        corpora.frame(spark, rows, SCHEMA)
    ).selectExpr("*", "1 AS norm")
    return mine_hard_negatives(vectors, col("vec_id") % anchor_stride == 0, *options)


def make_clustered_vectors(n_rows: int) -> list[tuple]:
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(12, 24))
    vectors = (
        centroids[rng.integers(12, size=n_rows)] + rng.normal(size=(n_rows, 24)) / 8
    )
    vectors *= rng.uniform(0.7, 1.3, (n_rows, 1))
    return list(
        zip(range(n_rows), vectors.tolist(), rng.integers(5, size=n_rows).tolist())
    )


def test_triplets_match_brute_force_on_skewed_vectors(shuffling_spark):
    rows = make_clustered_vectors(1200)
    rows = [(i, vector if i % 3 else rows[0][1], label) for i, vector, label in rows]
    actual = mine_triplets(
        shuffling_spark,
        rows,
        50,
        MiningConfig(),
        IndexSizing(sample_rows=300, block_rows=64),
    )
    expected = list(expected_triplets(rows, 50))
    assert len(expected) > 500
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "mining", [MiningConfig(), MiningConfig(2, 3, Fraction(-1), Fraction(3, 2))]
)
def test_handles_edge_case_rows_ties_and_score_boundaries(spark, mining):
    invalid_vectors = [None, [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]]
    rows = [(100 + i, vector, 0) for i, vector in enumerate(invalid_vectors)]
    rows += [
        (None, [1.0], 0),
        (110, [1.0], None),
        (0, [1.0], 0),
        (0, [1.0], 0),
        (1, [5.0], 0),
    ]
    boundary_values = [5 + 1 / 256, 5.0, 5.0, 4.0, 4 - 1 / 256, 0.0, -0.001, -1.0, 1e6]
    rows += [(10 + i, [x, 0.0], 1) for i, x in enumerate(boundary_values)]
    rows += [
        (30, [], 0),
        (31, [0.0, 0.0], 2),
        (32, [-2.0, 3.0, 1.0], 0),
        (-4, [4.5] * 900, 2),
    ]
    assert_same_rows(
        mine_triplets(spark, rows, 2, mining), expected_triplets(rows, 2, mining)
    )


def test_prunes_duplicate_vectors_that_cannot_reach_top_k(spark):
    rows = [(i, [1.0, 0.5], i % 2) for i in range(600)] + [(600, [1.0, 0.25], 1)]
    valid_vectors = corpora.frame(spark, rows, SCHEMA).withColumn(
        "is_anchor", lit(True)
    )
    candidates = hard_negatives._contenders(valid_vectors, MiningConfig()).select(
        "vec_id"
    )
    assert_same_rows(candidates, [(i,) for i in (*range(12), 600)])
    assert_same_rows(mine_triplets(spark, rows, 25), expected_triplets(rows, 25))


@pytest.mark.parametrize("rows", [[], [(0, [], 1)]], ids=["empty", "lonely"])
def test_empty_or_single_row_input_yields_no_triplets(spark, rows):
    assert mine_triplets(spark, rows, 1).collect() == []


VECTORS = st.lists(
    st.integers(-(2**28), 2**28) | st.integers(-2, 2), min_size=3, max_size=3
)


@settings(deadline=None, max_examples=500)
@given(
    anchor=VECTORS, row=VECTORS, other=VECTORS, factor=st.sampled_from([None, 1, -1, 3])
)
def test_bounds_contain_exact_score(anchor, row, other, factor):
    pair = np.array([anchor, row if factor is None else np.multiply(anchor, factor)])
    score = math.sumprod(*pair.tolist())
    for direction in (*pair, np.array(other)):
        (anchor_angles, row_angles), norms = angles.measure(
            pair, angles.fit_references(direction[None], 1)
        )
        angle_bounds = angles.angle_bounds(anchor_angles, row_angles, row_angles)
        (lower,), (upper,) = angles.score_bounds(
            *angle_bounds, norms.prod(), norms.prod()
        )
        assert int(lower) <= score <= int(upper)


def test_bounds_prune_most_clustered_vectors(monkeypatch):
    ids, vectors, labels = map(list, zip(*make_clustered_vectors(3000)))
    batch = pa.record_batch({"vec_id": ids, "label": labels, "embedding": vectors})
    references = angles.fit_references(angles.quantise(batch["embedding"], 256), 32)
    index = hard_negatives._index_vectors(
        MiningConfig(), SimpleNamespace(value=references), [batch]
    )
    block = hard_negatives._Block(
        pa.concat_batches(list(index)), MiningConfig(), references
    )
    positives = np.stack(block.positives(batch[:30]).columns[1:], axis=1).reshape(
        30, 5, 2
    )

    scored_rows, original_score = [], block._score
    monkeypatch.setattr(
        block,
        "_score",
        lambda *args: scored_rows.extend(args[-1]) or original_score(*args),
    )
    assert len(
        block.negatives(
            batch[:30].append_column("positives", pa.array(positives.tolist()))
        )
    )
    assert len(scored_rows) < 0.15 * 30 * 3000


def test_inner_products_raise_on_int64_overflow():
    vectors = np.array([[2**40, 1]])
    assert angles.inner_products(vectors, np.array([1, 2**40]), 2.0**80) == [2**41]
    with pytest.raises(OverflowError):
        angles.inner_products(vectors, vectors[0], 2.0**80)
