"""Tests that the sharded automaton's scores match a reference Kneser-Ney model."""

import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from halfstar.llm.automaton import ROOT, BackoffAutomaton
from halfstar.llm.exchange import FAN_OUT, plan_splits
from halfstar.llm.lm_scoring import score_documents
from tests.llm import corpora
from tests.support import assert_same_rows


def extract_ngrams(text, order):
    padded = ["<s>"] * (order - 1) + corpora.words(text) + ["</s>"]
    return [tuple(padded[i : i + order]) for i in range(len(padded) - order + 1)]


def expected_scores(rows, is_held_out, order):
    training = [
        g
        for row in rows
        if not is_held_out(row[0])
        for g in extract_ngrams(row[1], order)
    ]
    unigrams = Counter(ngram[-1] for ngram in training)
    levels = [Counter(training)]
    while len(levels) < order:
        levels.insert(0, Counter(ngram[1:] for ngram in levels[0]))
    context_totals = Counter()
    n_successors = Counter()
    discounts = []
    for level in levels:
        count_freq = Counter(level.values())
        discounts.append(
            count_freq[1] / (count_freq[1] + 2 * count_freq[2])
            if count_freq[1] and count_freq[2]
            else 0.75
        )
        for ngram, count in level.items():
            context_totals[ngram[:-1]] += count
            n_successors[ngram[:-1]] += 1

    def probability(ngram):
        if not ngram:
            return 1 / (len(unigrams) + 1)
        backoff_prob = probability(ngram[1:])
        context = ngram[:-1]
        discount = discounts[len(ngram) - 1]
        discounted = max(levels[len(ngram) - 1][ngram] - discount, 0)
        if not context_totals[context]:
            return backoff_prob
        return (
            discounted + discount * n_successors[context] * backoff_prob
        ) / context_totals[context]

    for doc_id, text, *_ in rows:
        ngrams = extract_ngrams(text, order)
        counts = [unigrams[ngram[-1]] for ngram in ngrams]
        base_score = sum(
            math.log10((c + 1) / (len(training) + len(unigrams) + 1)) for c in counts
        )
        score = sum(math.log10(probability(ngram)) for ngram in ngrams)
        n_in_vocab = sum(c > 0 for c in counts)
        yield doc_id, is_held_out(doc_id), len(ngrams), n_in_vocab, len(
            training
        ), base_score, score


@pytest.mark.parametrize(("order", "fan_out"), [(2, 2), (3, 3), (4, FAN_OUT)])
def test_scores_match_reference_model_at_each_exchange_depth(
    shuffling_spark, order, fan_out
):
    rows = corpora.edge_case_rows()
    documents = corpora.with_conflicting_columns(corpora.frame(shuffling_spark, rows))
    scores = score_documents(documents, col("doc_id") % 4 == 0, order, 2000, fan_out)
    expected = expected_scores(rows, lambda i: i is not None and i % 4 == 0, order)
    assert_same_rows(scores, expected)


@pytest.mark.parametrize(
    ("n_shards", "n_levels"), [(1, 1), (512, 1), (513, 2), (11_000_000, 3)]
)
def test_fan_out_per_shard_is_bounded(n_shards, n_levels):
    splits = plan_splits(n_shards)
    assert len(splits) == n_levels and max(splits) <= FAN_OUT
    assert n_shards <= math.prod(splits) <= 1.1 * n_shards


def test_held_out_text_scores_higher_than_shuffled_copy(spark):
    rng = random.Random(1)
    phrases = [corpora.generate_text(rng, 4) for _ in range(30)]
    texts = [" ".join(rng.choices(phrases, k=20)) for _ in range(41)]
    texts.append(" ".join(rng.sample(texts[-1].split(), 80)))
    scores = score_documents(corpora.from_texts(spark, texts), col("doc_id") >= 40)
    ordered, shuffled = scores.where("held_out").orderBy("doc_id").collect()
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert ordered.score > ordered.base_score > shuffled.score


def test_all_tokens_are_out_of_vocabulary_without_training_data(spark):
    scores = score_documents(corpora.from_texts(spark, ["a b", None]), lit(True))
    assert_same_rows(
        scores, [(0, True, 3, 0, 0, 0.0, 0.0), (1, True, 1, 0, 0, 0.0, 0.0)]
    )


def test_empty_table(spark):
    assert score_documents(corpora.frame(spark, [])).collect() == []


def test_follows_failure_arcs_until_an_arc_matches():
    # Word 0 leads to state 1, whose only outgoing arc is for word 1. Word 2 has no arcs at all.
    automaton = BackoffAutomaton(
        n_words=3,
        memory=1,
        start=ROOT,
        arcs=pd.Index([0, 1, 4]),
        arc_target=np.array([1, ROOT, ROOT]),
        arc_weight=np.array([-1.0, -2.0, -0.25]),
        failure_target=np.array([ROOT, ROOT]),
        failure_weight=np.array([-8.0, -0.5]),
    )
    texts = [[0, 1], [0, 0], [0, 2, 1], [1] + [0, 1] * 500]
    weights = automaton.read(np.concatenate(texts), np.array(list(map(len, texts))))
    assert weights.tolist() == [-1.25, -2.5, -11.5, -2 - 500 * 1.25]
