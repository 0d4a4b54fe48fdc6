"""Tests that calibrated probabilities meet all marginal targets and that sampling follows them."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from halfstar.llm import raking
from halfstar.llm.mixing import draw, keyword_topic, plan_mixture, sample_mixture
from halfstar.llm.raking import Tempered, UnmetTargets, calibrate
from tests.llm import corpora
from tests.support import assert_same_rows, get_physical_plan

TEMPERED = {"topic": Tempered(1), "lang": Tempered(0.9), "source": Tempered(0.9)}


def test_meets_three_marginal_targets_simultaneously(spark):
    rng, rows = random.Random(7), []
    for doc_id in range(6000):
        source = rng.choices(["web", "books", None], [6, 3, 1])[0]
        lang = rng.choices(["en", "de"], [4, 1] if source == "web" else [1, 1])[0]
        rows.append((doc_id, "word " * rng.randint(0, 40), lang, source))
    source_weights = {"web": 4, "books": 4, None: 2}
    targets = {"source": source_weights, "lang": Tempered(0), "topic": {0: 1, 1: 3}}
    plan = plan_mixture(
        corpora.frame(spark, rows), targets, 0.25, expr("int(doc_id % 2)")
    )
    assert "Python" not in get_physical_plan(plan) and "Arrow" not in get_physical_plan(
        plan
    )

    plan_pdf = plan.fillna("none").toPandas()
    shares = {"source": [0.4, 0.2, 0.4], "lang": [0.5, 0.5], "topic": [0.25, 0.75]}
    for column, share in shares.items():
        target_tokens = 0.25 * plan_pdf.n_tokens.sum() * np.array(share)
        for weight, tolerance in (
            (plan_pdf.probability, 1e-4),
            (plan_pdf.selected, 0.15),
        ):
            sampled_tokens = (
                (plan_pdf.n_tokens * weight).groupby(plan_pdf[column]).sum()
            )
            assert sampled_tokens.tolist() == pytest.approx(
                target_tokens, rel=tolerance
            )


@pytest.mark.parametrize("cells_per_task", [0, 100])
def test_raking_preserves_odds_ratio(shuffling_spark, monkeypatch, cells_per_task):
    monkeypatch.setattr(raking, "_CELLS_PER_TASK", cells_per_task)
    rows = [
        ("a", "x", 400),
        ("a", "y", 100),
        ("b", "x", 100),
        ("b", "y", 100),
        ("c", "x", 300),
    ]
    df = corpora.frame(shuffling_spark, rows, "source string, lang string, size int")
    cells = calibrate(
        df, "size", {"source": {"a": 1, "b": 1}, "lang": Tempered(0)}, 0.12
    )
    allocation = cells.selectExpr("cell.*", "tokens * probability")
    expected = [
        (*row[:2], tokens) for row, tokens in zip(rows, [40.0, 20.0, 20.0, 40.0, 0.0])
    ]
    assert_same_rows(allocation, expected, tolerance=1e-5)


def find_scale_factor(target: float, amounts: np.ndarray, caps: np.ndarray) -> float:
    """Bisect for the smallest factor at which the scaled, capped amounts sum to the target."""
    low, high = 0.0, (caps / amounts).max()
    for _ in range(60):
        mid = (low + high) / 2
        meets_target = np.minimum(mid * amounts, caps).sum() >= target
        low, high = (low, mid) if meets_target else (mid, high)
    return high


def compute_raking_weights(
    tokens: np.ndarray, exponents: list[float], budget: float
) -> np.ndarray:
    weights = np.ones(tokens.shape)
    for axis, exponent in 50 * list(enumerate(exponents)):
        token_slices, weight_slices = np.moveaxis(tokens, axis, 0), np.moveaxis(
            weights, axis, 0
        )
        marginals = np.array([token_slice.sum() for token_slice in token_slices])
        scale = find_scale_factor(budget * tokens.sum(), marginals**exponent, marginals)
        for token_slice, weight_slice, target_weight in zip(
            token_slices, weight_slices, marginals**exponent
        ):
            weight_slice *= find_scale_factor(
                scale * target_weight, token_slice * weight_slice, token_slice
            )
    return np.minimum(weights, 1)


@pytest.mark.filterwarnings("error::halfstar.llm.raking.UnmetTargets")
@pytest.mark.parametrize("cells_per_task", [0, 100])
def test_dominant_source_covers_shortfall_of_smaller_sources(
    spark, monkeypatch, cells_per_task
):
    monkeypatch.setattr(raking, "_CELLS_PER_TASK", cells_per_task)
    tokens = np.random.default_rng(1).integers(50, 150, (3, 5)) * np.array(
        [900, 80, 15, 4, 1]
    )
    rows = [(*cell, int(tokens[cell])) for cell in product(range(3), range(5))]
    df = corpora.frame(spark, rows, "lang int, source int, size int")
    targets = {"lang": Tempered(0.7), "source": Tempered(0.5)}
    cells = calibrate(df, "size", targets).orderBy("cell").toPandas()

    assert np.average(cells.probability, weights=cells.tokens) == pytest.approx(0.5)
    assert cells.target_error.max() <= 1e-6
    assert cells.probability.tolist() == pytest.approx(
        compute_raking_weights(tokens, [0.7, 0.5], 0.5).ravel(), 1e-4
    )


def test_source_below_target_is_fully_sampled(spark):
    df = corpora.frame(
        spark, [("a", 990), ("b", 10), ("b", None)], "source string, size int"
    )
    cells = calibrate(df, "size", {"source": Tempered(0)}, 0.2)
    allocation = cells.selectExpr("cell.source", "tokens * probability")
    assert_same_rows(allocation, [("a", 190.0), ("b", 10.0)])

    sampled = draw(
        corpora.with_conflicting_columns(df.where("size = 10")), cells, col("size")
    )
    assert_same_rows(
        sampled.select("cell", "probability", "selected"), [("cell", 1.0, True)]
    )


def test_contradictory_targets_warn_but_meet_budget(spark):
    rows = [("a", "x", 900), ("b", "y", 100)]
    df = corpora.frame(spark, rows, "source string, lang string, size int")
    with pytest.warns(
        UnmetTargets, match="contradict each other; a goal is missed by 50.00%"
    ):
        cells = calibrate(
            df, "size", {"lang": Tempered(0), "source": {"a": 3, "b": 1}}, 0.1
        )
    allocation = cells.selectExpr("cell.source", "tokens * probability", "target_error")
    assert_same_rows(allocation, [("a", 75.0, 0.5), ("b", 25.0, 0.5)])


def test_slow_convergence_is_not_reported_as_contradictory_targets(spark):
    rows = [("a", "x", 1000), ("a", "y", 12), ("b", "y", 1000)]
    df = corpora.frame(spark, rows, "source string, lang string, size int")
    targets = {"lang": {"x": 9, "y": 11}, "source": Tempered(0)}
    with pytest.warns(UnmetTargets, match="need over 10 sweeps"):
        calibrate(df, "size", targets, 0.1, max_sweeps=10)


def test_warns_when_budget_exceeds_tokens_in_target_sources(spark):
    df = corpora.frame(spark, [("a", 800), ("b", 200)], "source string, size int")
    with pytest.warns(UnmetTargets, match="lack 60.0% of the budget"):
        cells = calibrate(df, "size", {"source": {"b": 1}})
    actual = cells.select("cell.source", "probability", "target_error")
    assert_same_rows(actual, [("a", 0.0, 0.6), ("b", 1.0, 0.6)])


def test_edge_case_rows_are_sampled_as_planned_and_unchanged(shuffling_spark):
    rows = corpora.edge_case_rows()
    documents = corpora.with_conflicting_columns(corpora.frame(shuffling_spark, rows))
    plan = plan_mixture(documents, TEMPERED).collect()
    token_counts = [(row[0], len(corpora.words(row[1])) + 1) for row in rows]
    assert_same_rows([(row.doc_id, row.n_tokens) for row in plan], token_counts)
    assert all(0 < row.probability <= 1 for row in plan)

    sample = sample_mixture(documents.repartition(5), TEMPERED)
    assert sample.columns == documents.columns
    assert {tuple(row) for row in sample.collect()} < {
        (*row, *corpora.CONFLICTING_COLUMNS) for row in rows
    }
    assert_same_rows(
        sample.select("doc_id"), [(row.doc_id,) for row in plan if row.selected]
    )


def test_most_frequent_stem_determines_topic(spark):
    texts = [
        "gardening",
        "astronomy zookeeper gardeners, gardening! zeppelins",
        "zookeeper gardening",
        "astronomy",
        "astronomer astronomy gardening gardeners astronaut",
        "all too short",
        None,
    ]
    topics = (
        corpora.from_texts(spark, texts).orderBy("doc_id").select(keyword_topic(1000))
    )
    gardening, *_, astronomy, _, _, _ = actual = [row[0] for row in topics.collect()]
    assert (
        actual == [gardening] * 3 + [astronomy] * 2 + [None] * 2
        and gardening != astronomy
    )


def test_empty_table(spark):
    assert sample_mixture(corpora.frame(spark, []), TEMPERED).collect() == []
