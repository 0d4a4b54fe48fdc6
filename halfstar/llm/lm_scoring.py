"""Score a corpus with an n-gram language model trained on the corpus itself.

The model is interpolated Kneser-Ney over every n-gram in the training texts, without pruning, so
it is never held on a single machine. Each block of documents fetches the counts of its own n-grams,
highest order first, because lower orders use continuation counts (the number of distinct n-grams
that extend them). The block then builds its part of the backoff automaton and scores its texts.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from halfstar.llm.automaton import ROOT, BackoffAutomaton
from halfstar.llm.batches import run_offsets, run_ids, with_columns
from halfstar.llm.blocks import BLOCK_BYTES, Block, Blocks
from halfstar.llm.exchange import FAN_OUT, CountStats
from halfstar.llm.words import START, Words, extend

_SCORES = "n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
_USUAL_DISCOUNT = 0.75


class _NGrams(NamedTuple):
    """A block's distinct n-grams of one order. Index 0 is the n-gram of only start markers.

    `history` and `suffix` index the (n-1)-grams that omit the last and first word, respectively.
    """

    hashes: np.ndarray
    history: np.ndarray
    word: np.ndarray
    suffix: np.ndarray


def score_documents(
    documents: DataFrame,
    held_out: Column | None = None,
    order: int = 3,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Train on the documents that are not `held_out`, then score all documents.

    A text's tokens are its lowercased words followed by one end marker. For each row, returns
    `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens` (corpus
    total) and two log10 probabilities of the whole text: `score` under the model, and `base_score`
    under a unigram model with add-one smoothing. N-grams are compared by 64-bit hash.

    A null text is treated as empty and has one token. A null `held_out` is treated as false. Ids
    are only passed through, so they may be null; duplicate rows are each counted and returned.
    Other columns are ignored. With no training text, every token maps to the single unknown word
    and both scores are 0. Each text is loaded whole and must fit in a worker's memory. Empty input
    gives an empty result.
    """
    if order < 2:
        raise ValueError("The order must be at least 2")
    is_held_out = lit(False) if held_out is None else held_out.eqNullSafe(True)
    texts = documents.select("doc_id", is_held_out.alias("held_out"), "text")

    blocks = Blocks.of(texts, block_bytes, fan_out)
    blocks = blocks.with_totals(_name(order), partial(_count_highest_order, order))
    count_stats = [blocks.census()]
    for n in range(order - 1, 0, -1):
        # Only the unigram requests are small enough to share disk space with a join.
        blocks = blocks.settled() if n > 1 else blocks
        blocks = blocks.with_totals(
            _name(n), partial(_count_lower_order, n), needs=(_name(n + 1),)
        )
        count_stats.insert(0, blocks.census())
    return blocks.finish(
        partial(_score, count_stats, blocks.census(count=3)), _SCORES
    ).rows


def _name(n: int) -> str:
    return f"grams_{n}"


def _extract_ngrams(words: Words, order: int) -> tuple[list[_NGrams], np.ndarray]:
    """Return the n-grams of each order up to `order`, and the longest one's id at each position."""
    n_words = len(words.hashes)
    root = np.zeros(n_words, np.int32)
    levels = [_NGrams(words.hashes, root, np.arange(n_words, dtype=np.int32), root)]
    ngram_ids = words.numbers
    for _ in range(1, order):
        previous_ids = np.where(
            words.numbers == START, 0, np.roll(ngram_ids, 1)
        ).astype(np.int64)
        extended_ids, pairs = pd.factorize(previous_ids * n_words + words.numbers)
        history, word = (part.astype(np.int32) for part in np.divmod(pairs, n_words))
        suffix = np.empty(len(pairs), np.int32)
        suffix[extended_ids] = ngram_ids
        hashes = extend(levels[-1].hashes[history], words.hashes[word])
        levels.append(_NGrams(hashes, history, word, suffix))
        ngram_ids = extended_ids
    return levels, ngram_ids


def _training_token_mask(block: Block, words: Words) -> np.ndarray:
    held_out = block.documents()["held_out"].to_numpy(zero_copy_only=False)
    return np.repeat(~held_out, words.lengths) & (words.numbers != START)


def _count_highest_order(
    order: int, block: Block
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Count the occurrences of each highest-order n-gram in the training texts."""
    words = block.words().with_markers()
    levels, ngram_ids = _extract_ngrams(words, order)
    keys = levels[-1].hashes
    return keys, [
        np.bincount(ngram_ids[_training_token_mask(block, words)], minlength=len(keys))
    ]


def _count_lower_order(n: int, block: Block) -> tuple[np.ndarray, list[np.ndarray]]:
    """Compute each n-gram's continuation count and its total and distinct successor counts.

    For unigrams, the raw count is included as well.
    """
    words = block.words().with_markers()
    *_, ngrams, higher_order = _extract_ngrams(words, n + 1)[0]
    (count, *_), is_owned = block.totals(_name(n + 1), higher_order.hashes)
    mask = is_owned & (count > 0)
    bincount = partial(np.bincount, minlength=len(ngrams.hashes))
    counts = [
        bincount(higher_order.suffix[mask]),
        bincount(higher_order.history[mask], count[mask]).astype(np.int64),
        bincount(higher_order.history[mask]),
    ]
    if n == 1:
        counts.append(bincount(words.numbers[_training_token_mask(block, words)]))
    return ngrams.hashes, counts


def _estimate_discount(stats: CountStats) -> float:
    """Return Ney's discount estimate, or the default if there is too little data."""
    if stats.n_once and stats.n_twice:
        return stats.n_once / (stats.n_once + 2 * stats.n_twice)
    return _USUAL_DISCOUNT


def _build_automaton(
    block: Block, words: Words, censuses: list[CountStats]
) -> BackoffAutomaton:
    """Build the states and arcs reachable by the block's texts, numbering states level by level."""
    order, n_words = len(censuses), len(words.hashes)
    levels = _extract_ngrams(words, order)[0]
    state_offsets = run_offsets(
        [1, *(len(ngrams.hashes) for ngrams in levels[:-1])]
    ).tolist()
    uniform = 1 / (censuses[0].n_keys + 1)

    arcs = []
    targets = []
    arc_weights = []
    failure_weights = []
    failure_targets = [np.array([ROOT], np.int32)]
    total = np.array([censuses[0].total])
    n_distinct = np.array([censuses[0].n_keys])
    probability = np.array([uniform])
    for n, (ngrams, stats) in enumerate(zip(levels, censuses), start=1):
        (count, *history_counts), _ = block.totals(_name(n), ngrams.hashes)
        discount = _estimate_discount(stats)
        divisor = np.maximum(total, 1)
        backoff_weight = np.where(total > 0, discount * n_distinct / divisor, 1.0)
        probability = backoff_weight[ngrams.history] * probability[ngrams.suffix]
        probability += np.maximum(count - discount, 0) / divisor[ngrams.history]

        seen = np.flatnonzero(count).astype(np.int32)
        source = state_offsets[n - 1] + ngrams.history[seen].astype(np.int64)
        arcs.append(source * n_words + ngrams.word[seen])
        arc_weights.append(np.log10(probability[seen]))
        failure_weights.append(np.log10(backoff_weight))
        if n < order:
            targets.append(state_offsets[n] + seen)
            failure_targets.append(state_offsets[n - 1] + ngrams.suffix)
            total, n_distinct = history_counts[:2]
        else:
            targets.append(state_offsets[n - 1] + ngrams.suffix[seen])
    failure_weights[ROOT] += np.log10(uniform)

    return BackoffAutomaton(
        n_words=n_words,
        memory=order - 1,
        start=state_offsets[order - 1],
        arcs=pd.Index(np.concatenate(arcs)),
        arc_target=np.concatenate(targets),
        arc_weight=np.concatenate(arc_weights),
        failure_target=np.concatenate(failure_targets),
        failure_weight=np.concatenate(failure_weights),
    )


def _score(
    censuses: list[CountStats], training: CountStats, block: Block
) -> pa.RecordBatch:
    words = block.words().with_markers()
    tokens = words.numbers[words.numbers != START]
    n_tokens = words.lengths - 1
    score = _build_automaton(block, words, censuses).read(tokens, n_tokens)

    (*_, count), _ = block.totals(_name(1), words.hashes)
    unigram_log_probs = np.log10((count + 1) / (training.total + training.n_keys + 1))
    doc_idx = run_ids(n_tokens)
    return with_columns(
        block.documents(),
        n_tokens=n_tokens,
        n_known=np.bincount(doc_idx, count[tokens] > 0).astype(np.int64),
        train_tokens=np.full(len(n_tokens), training.total),
        base_score=np.bincount(doc_idx, unigram_log_probs[tokens]),
        score=score,
    )
