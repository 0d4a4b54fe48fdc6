"""A weighted automaton with failure arcs for scoring text with a backoff n-gram model."""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from halfstar.llm.batches import run_offsets, run_ids, run_positions

ROOT = 0

_LANE_WORDS = 128


@dataclass(frozen=True)
class BackoffAutomaton:
    """An automaton whose states are contexts of up to `memory` words; `ROOT` is the empty context.

    Arcs are keyed by `state * n_words + word` in `arcs`. If no arc matches, the failure arc backs
    off to the context without its oldest word. The root's failure arc is a self-loop that consumes
    the word as unknown. Weights are log probabilities.
    """

    n_words: int
    memory: int
    start: int
    arcs: pd.Index
    arc_target: np.ndarray
    arc_weight: np.ndarray
    failure_target: np.ndarray
    failure_weight: np.ndarray

    def step(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one word and return the next states and accumulated weights."""
        states, weights = states.astype(np.int64), np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arc_ids = self.arcs.get_indexer(
                states[pending] * self.n_words + words[pending]
            )
            matched = pending[arc_ids >= 0]
            unmatched = pending[arc_ids < 0]
            arc_ids = arc_ids[arc_ids >= 0]
            weights[matched] += self.arc_weight[arc_ids]
            states[matched] = self.arc_target[arc_ids]
            source_states = states[unmatched]
            weights[unmatched] += self.failure_weight[source_states]
            states[unmatched] = self.failure_target[source_states]
            pending = unmatched[source_states != ROOT]
        return states, weights

    def read(self, words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each text's path weight from the start state; `words` is the concatenated texts.

        Scoring runs left to right, vectorised across texts. Long texts are split into lanes that
        are scored in parallel to avoid stragglers. Each lane first replays the preceding `memory`
        words without scoring them, so it starts in exactly the previous lane's final state.
        """
        lane_counts = -(-lengths // _LANE_WORDS)
        text_ids = run_ids(lane_counts)
        text_starts = run_offsets(lengths)[text_ids]
        text_ends = run_offsets(lengths)[text_ids + 1]
        lane_starts = text_starts + run_positions(lane_counts) * _LANE_WORDS
        states = np.full(len(text_ids), self.start)
        totals = np.zeros(len(text_ids))
        for offset in range(-self.memory, min(_LANE_WORDS, lengths.max(initial=0))):
            positions = lane_starts + offset
            active_lanes = np.flatnonzero(
                (text_starts <= positions) & (positions < text_ends)
            )
            states[active_lanes], weights = self.step(
                states[active_lanes], words[positions[active_lanes]]
            )
            if offset >= 0:
                totals[active_lanes] += weights
        return np.bincount(text_ids, totals, len(lengths))
