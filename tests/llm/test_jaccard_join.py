"""Tests that the Jaccard similarity join matches a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from functools import partial
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import link_search
from halfstar.llm.components import connected_components
from halfstar.llm.jaccard_join import drop_near_duplicates, similarity_groups
from halfstar.llm.prefix_tree import RankedSets, similar_sets
from tests.llm import corpora
from tests.support import assert_same_rows


def find_components(n_nodes, edges):
    components = [{node} for node in range(n_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return components


def expected_groups(rows, width, percent):
    shingles = []
    for _, text, *_ in rows:
        words = corpora.words(text)
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles.append({tuple(words[i : i + width]) for i in starts})
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= percent * len(shingles[a] | shingles[b])
    ]
    degree = np.bincount(np.array(edges, int).ravel(), minlength=len(rows))
    for i, component in enumerate(find_components(len(rows), edges)):
        ids = [rows[member][0] for member in component if rows[member][0] is not None]
        yield rows[i][0], len(shingles[i]), min(ids, default=None), degree[i]


def make_near_duplicates():
    """Build rows with a near-duplicate cluster and chain, exact duplicates and a shared passage."""
    rng = random.Random(2)
    original = corpora.generate_text(rng, 120)
    passage = corpora.generate_text(rng, 100)
    texts = [
        corpora.apply_random_edits(rng, original, rng.randint(0, 4)) for _ in range(150)
    ]
    texts += [
        f"{passage} {corpora.generate_text(rng, rng.randint(1, 30))}" for _ in range(50)
    ]
    texts.append(corpora.generate_text(rng, 200))
    for _ in range(40):
        texts.append(corpora.apply_random_edits(rng, texts[-1], 2))
    texts += [
        corpora.generate_text(rng, rng.randint(1, 8), vocabulary=3) for _ in range(60)
    ]
    rng.shuffle(texts)
    return [(100 + i, text, "en", "s0") for i, text in enumerate(texts)]


@pytest.mark.parametrize(
    ("width", "percent", "tile"), [(3, 90, 8000), (5, 80, 1 << 18)]
)
def test_groups_match_brute_force(shuffling_spark, width, percent, tile):
    rows = corpora.edge_case_rows() + make_near_duplicates()
    documents = corpora.with_conflicting_columns(corpora.frame(shuffling_spark, rows))
    expected = list(expected_groups(rows, width, percent))
    find_groups = partial(similarity_groups, documents, width, percent / 100, tile)
    assert_same_rows(find_groups(with_links=True), expected)
    assert_same_rows(find_groups(), [row[:3] for row in expected])


def test_finds_links_missed_by_hubs_without_merging_below_threshold(spark, monkeypatch):
    monkeypatch.setattr(link_search, "_SETS_PER_FIRST_PART", 8)
    rng = random.Random(4)
    common = [f"common{i}" for i in range(60)]
    # Chains in which each text is similar only to its neighbours, plus two dense clusters.
    chains = [[f"{c}{i + j}" for j in range(8)] for c in "ab" for i in range(0, 120, 3)]
    clusters = [
        [f"{c}{j}" for j in rng.sample(range(9), 6)] for c in "xy" for _ in range(60)
    ]
    texts = [" ".join(common + suffix) for suffix in chains + clusters]
    rng.shuffle(texts)
    expected = [row[:3] for row in expected_groups(list(enumerate(texts)), 1, 85)]
    assert 3 <= len({row[2] for row in expected}) <= 4
    assert_same_rows(
        similarity_groups(corpora.from_texts(spark, texts), 1, 0.85, 4000), expected
    )


def test_tile_rows_scale_linearly_with_cluster_size(spark, monkeypatch):
    rng = random.Random(5)
    join_tile = link_search._join_tile
    original = corpora.generate_text(rng, 400)
    n_rows = spark.sparkContext.accumulator(0)

    def counting_join_tile(tile, *args):
        n_rows.add(len(tile))
        return join_tile(tile, *args)

    monkeypatch.setattr(link_search, "_join_tile", counting_join_tile)
    for size in (1500, 3000):
        n_rows.value = 0
        cluster = corpora.from_texts(
            spark, [corpora.apply_random_edits(rng, original, 3) for _ in range(size)]
        )
        groups = similarity_groups(cluster, 3, 0.9, tile_shingles=1 << 15)
        assert groups.select("component_id").distinct().collect() == [(0,)]
        assert size < n_rows.value < 7 * size


def test_prefix_tree_skips_subtrees_already_connected_to_probe():
    ranks = np.concatenate([[*range(20), 20 + i] for i in range(100)])
    sets = RankedSets(ranks, np.full(100, 21), np.full(100, 21), 120)
    set_ids = np.arange(100)
    roots = np.where(set_ids == 40, 40, 0)
    results = similar_sets(
        sets, set_ids, set_ids, Fraction(4, 5), np.ones(120, bool), roots
    )
    pairs = sorted((a, b) for b, matches in results for a in matches)
    assert pairs == [pair for pair in combinations(set_ids, 2) if 40 in pair]


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        "a b c d e f g h i j",
        "a b c d e f g h i",
        "k l m n o p q r s",
        "k l m n o p q r",
    ]
    groups = similarity_groups(
        corpora.from_texts(spark, texts), 1, 0.9, with_links=True
    )
    assert_same_rows(groups, [(0, 10, 0, 1), (1, 9, 0, 1), (2, 9, 2, 0), (3, 8, 3, 0)])


def test_single_word_variants_link_directly_or_transitively(spark):
    def make_template(prefix, n_words):
        return " ".join(f"{prefix}{i}" for i in range(n_words))

    templates = [
        make_template("long", 18),
        make_template("short", 9),
        make_template("lonely", 9),
    ]
    texts = [f"{templates[i % 3]} stamp{i}" for i in range(30)] + [templates[1]]
    documents = corpora.from_texts(spark, texts)
    groups = similarity_groups(documents, 1, 0.9, with_links=True)
    assert_same_rows(groups, expected_groups(list(enumerate(texts)), 1, 90))
    assert_same_rows(similarity_groups(documents, 1, 0.9), groups.drop("n_links"))
    one_per_template = groups.filter("doc_id IN (3, 4, 5)")
    assert_same_rows(one_per_template, [(3, 19, 0, 9), (4, 10, 1, 1), (5, 10, 5, 0)])


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    rows = corpora.edge_case_rows()
    deduplicated = drop_near_duplicates(
        corpora.with_conflicting_columns(corpora.frame(spark, rows))
    )
    expected = {row for row in rows if row[0] != 4 and row[1] != "same  ID\n"}
    assert deduplicated.columns[4:] == corpora.CONFLICTING_COLUMNS
    assert_same_rows(
        deduplicated, [(*row, *corpora.CONFLICTING_COLUMNS) for row in expected]
    )


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_empty_table_and_blank_texts(spark, texts):
    groups = similarity_groups(corpora.from_texts(spark, texts))
    assert_same_rows(groups, [(i, 0, i) for i in range(len(texts))])


@settings(deadline=None, max_examples=300)
@given(
    sets=st.lists(
        st.frozensets(st.sampled_from(range(0, 200, 21))), min_size=1, max_size=12
    ),
    threshold=st.sampled_from([Fraction(1, 3), Fraction(4, 5), Fraction(1)]),
    barred=st.frozensets(st.sampled_from(range(0, 200, 21)), max_size=2),
)
def test_prefix_tree_never_prunes_similar_pairs(sets, threshold, barred):
    lengths = np.array(list(map(len, sets)))
    set_ids = np.arange(len(sets))
    sizes = np.maximum(lengths + set_ids % 2, 1)
    ranks = np.array([rank for rank_set in sets for rank in sorted(rank_set)], np.int64)
    leading_rank_mask = ~np.isin(np.arange(200), list(barred))
    ranked_sets = RankedSets(ranks, lengths, sizes, 200)
    results = similar_sets(ranked_sets, set_ids, set_ids, threshold, leading_rank_mask)
    assert sorted((a, b) for b, matches in results for a in matches) == [
        (a, b)
        for a, b in combinations(set_ids, 2)
        if len(common := sets[a] & sets[b])
        >= threshold * int(sizes[a] + sizes[b] - len(common))
        and min(common) not in barred
    ]


@pytest.mark.parametrize("task_edges", [10, 1000])
def test_connected_components_of_path_and_star_graphs(spark, task_edges):
    nodes = random.Random(3).sample(range(90), 90)
    edges = [
        *zip(nodes[:40], nodes[1:41]),
        *((nodes[50], other) for other in nodes[50:80]),
    ]
    roots = connected_components(
        corpora.frame(spark, edges, "a bigint, b bigint"), task_edges
    )
    groups = find_components(90, edges)
    assert_same_rows(
        roots, [(n, min(group)) for n, group in enumerate(groups) if n != min(group)]
    )
