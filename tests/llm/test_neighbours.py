"""Tests that nearest-neighbour search matches brute force while computing few exact distances."""

import math

import numpy as np
import pytest

from halfstar.llm.cells import BlockLayout, IndexSizing
from halfstar.llm.neighbours import build_code_index, nearest_neighbours
from halfstar.llm.one_bit_codes import Quantizer
from tests.llm import corpora
from tests.support import assert_same_rows

SCHEMA = "vec_id bigint, embedding array<float>"
SMALL_SIZING = IndexSizing(cell_rows=150, sample_rows=1000, block_rows=200)


def search(spark, rows, sizing=IndexSizing(), **options):
    vectors = corpora.with_conflicting_columns(corpora.frame(spark, rows, SCHEMA))
    queries = vectors.filter("vec_id % 100 = 0")
    index = build_code_index(vectors, sizing=sizing)
    return nearest_neighbours(index, queries, **options).collect()


@pytest.fixture
def visits(monkeypatch) -> list[list]:
    """Record the requests passed to each `BlockLayout.visit` call."""
    original_visit, calls = BlockLayout.visit, []

    def recording_visit(layout, rows, requests, *args):
        calls.append(requests.drop("embedding").collect())
        return original_visit(layout, rows, requests, *args)

    monkeypatch.setattr(BlockLayout, "visit", recording_visit)
    return calls


def test_recall_against_brute_force(shuffling_spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 48)) * rng.uniform(0.5, 2, (3000, 1)) + 3
    vectors[::3] = vectors[0] + rng.normal(size=(1000, 48)) / 100
    vectors = vectors.astype(np.float32).astype(float)
    results = search(shuffling_spark, list(enumerate(vectors.tolist())), SMALL_SIZING)

    hits = 0
    for query in range(0, 3000, 100):
        distances = np.linalg.norm(vectors - vectors[query], axis=1)
        top_k = sorted(
            (row.rank, row.vec_id, row.score)
            for row in results
            if row.query_id == query
        )
        ranks, ids, scores = map(list, zip(*top_k))
        assert ranks == list(range(1, 11)) and scores == sorted(scores)
        assert scores == pytest.approx(distances[ids], rel=1e-12)
        hits += len(set(ids) & set(np.argsort(distances)[1:11]))
    assert hits >= 0.98 * 300


def test_distance_estimates_are_unbiased_with_valid_selective_bounds():
    vectors = np.random.default_rng(1).normal(size=(5001, 64))
    quantizer = Quantizer.around(np.zeros(64), 256, seed=0)
    estimate, error = quantizer.estimate(vectors[0], *quantizer.encode(vectors[1:]))
    exact = np.square(vectors[1:] - vectors[0]).sum(axis=1)
    assert abs(np.mean((estimate - exact) / error)) < 0.1
    assert np.mean(estimate - 2.5 * error > exact) < 0.01
    assert np.mean(estimate - 2.5 * error <= np.sort(exact)[9]) < 0.05


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [np.nan, 1.0],
        [-np.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [(100 * (i + 1), vector) for i, vector in enumerate(invalid)]
    rows += [(None, [1.0, 1.0]), (0, [1.0, 1.0]), (0, [1.0, 1.0]), (7, [1.0, 1.0])]
    rows += [(5, [1.0, 3.0]), (3, [3.0, 1.0]), (3, [3.0, 1.0]), (1, [4.0, 5.0])]
    expected = [(0, 1, 7, 0.0), (0, 2, 3, 2.0), (0, 3, 5, 2.0), (0, 4, 1, 5.0)]
    assert_same_rows(search(spark, rows), expected)


def test_returns_smallest_ids_among_identical_vectors(spark):
    results = search(spark, [(i, [1.0, 2.0]) for i in range(99)], k=3)
    assert_same_rows(results, [(0, i, i, 0.0) for i in (1, 2, 3)])


def test_queries_only_match_vectors_of_same_dimension(spark):
    rows = [(i, [float(i + 1)] * (8 if i < 250 else 4)) for i in range(450)]
    expected = [
        (q, 1, abs(q - 1), math.sqrt(8 if q < 250 else 4)) for q in range(0, 450, 100)
    ]
    assert_same_rows(search(spark, rows, k=1), expected)


def test_prunes_most_cells_and_vectors_despite_outlier(spark, visits):
    rng = np.random.default_rng(3)
    vectors = 3 * rng.normal(size=(10, 32))[np.arange(3000) % 7] + rng.normal(
        size=(3000, 32)
    )
    vectors[1] = 1000
    vectors_df = corpora.frame(spark, list(enumerate(vectors.tolist())), SCHEMA)
    index = build_code_index(vectors_df, sizing=IndexSizing(cell_rows=150))
    assert nearest_neighbours(index, index.rows).count() == 30_000

    _, scan_requests, rerank_requests = visits
    assert len(scan_requests) < 0.25 * 3000 * index.layout.starts[-1]
    assert sum(len(request.chosen) for request in rerank_requests) < 0.02 * 3000 * 3000


def test_exact_search_matches_brute_force_regardless_of_index_sizing(spark):
    vectors = np.random.default_rng(2).integers(1, 9, (200, 4)).astype(float)
    vectors_df = corpora.frame(spark, list(enumerate(vectors.tolist())), SCHEMA)
    # Queries with the same id share a single top-k list.
    queries = [(100 + i % 2, (vectors[i] + 0.5).tolist()) for i in range(12)]
    expected = []
    for query_id in (100, 101):
        query_vectors = [vector for vec_id, vector in queries if vec_id == query_id]
        scored = sorted(
            (math.dist(a, b), i) for a in query_vectors for i, b in enumerate(vectors)
        )
        expected += [
            (query_id, rank, i, score) for rank, (score, i) in enumerate(scored[:3], 1)
        ]
    queries_df = corpora.frame(spark, queries, SCHEMA)
    for sizing in (IndexSizing(), IndexSizing(cell_rows=10, block_rows=3)):
        index = build_code_index(vectors_df, sizing=sizing)
        assert_same_rows(nearest_neighbours(index, queries_df, 3, exact=True), expected)


def test_empty_table(spark):
    assert search(spark, []) == []
