"""Set similarity join over a bounded number of sets, using a prefix tree.

Each set is a sorted array of element ranks under a global ordering. Sets with a common prefix share
a path in the tree, so a probe's overlap with that prefix is computed once for all of them.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from halfstar.llm.batches import run_offsets, run_ids


class _Branch(NamedTuple):
    """The range [`low`, `high`) of lexicographically sorted sets sharing a `depth`-long prefix."""

    low: int
    high: int
    depth: int


class _Node(NamedTuple):
    """A prefix segment (`ranks`) shared by all sets in a branch, with subtree pruning bounds."""

    ranks: np.ndarray
    ending_here: np.ndarray
    longest_rest: int
    smallest_size: int
    children: list[_Branch]


class RankedSets:
    """Sets of ranks indexed by id. `sizes` may include elements omitted as unique to one set."""

    def __init__(
        self, ranks: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, n_ranks: int
    ):
        self.lengths, self.sizes = lengths, sizes
        self._ranks = ranks
        self._n_ranks = n_ranks
        self._offsets = run_offsets(lengths)
        set_ids = run_ids(lengths)
        self._positions = set_ids * n_ranks + ranks
        self._bits = np.zeros((n_ranks // 64 + 1, len(lengths)), np.uint64)
        np.bitwise_or.at(self._bits, (ranks // 64, set_ids), _bit_mask(ranks))

    def __getitem__(self, number: int) -> np.ndarray:
        return self._ranks[self._offsets[number] : self._offsets[number + 1]]

    def overlap(self, set_ids: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return the size of each given set's intersection with `ranks`."""
        return np.bitwise_count(self._common(set_ids, ranks)[1]).sum(
            axis=0, dtype=np.int64
        )

    def first_common(self, set_ids: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return the lowest rank each given set shares with `ranks`. Each must have one."""
        words, intersection = self._common(set_ids, ranks)
        first_nonzero = (intersection != 0).argmax(axis=0)
        bits = intersection[first_nonzero, np.arange(len(set_ids))]
        return words[first_nonzero] * 64 + np.bitwise_count(
            ~bits & (bits - np.uint64(1))
        )

    def count_after(self, set_ids: np.ndarray, rank: int) -> np.ndarray:
        """Count the ranks greater than `rank` in each given set."""
        suffix_start = np.searchsorted(
            self._positions, set_ids * self._n_ranks + rank, side="right"
        )
        return self._offsets[set_ids + 1] - suffix_start

    def _common(
        self, set_ids: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = np.flatnonzero(np.diff(ranks // 64, prepend=-1))
        words = ranks[starts] // 64
        masks = np.bitwise_or.reduceat(_bit_mask(ranks), starts)
        return words, self._bits[words[:, None], set_ids] & masks[:, None]


def similar_sets(
    sets: RankedSets,
    indexed_ids: Sequence[int],
    probes: np.ndarray,
    threshold: Fraction,
    is_owned_rank: np.ndarray,
    roots: np.ndarray | None = None,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each indexed set's id with the lower-id `probes` that meet the Jaccard `threshold`.

    A pair is emitted only if `is_owned_rank` is true for its lowest common rank, so callers that
    see the same pair can avoid emitting duplicates. All probes traverse the tree together. A probe
    is pruned once its suffix, or the longest suffix in the subtree, is too short to reach the
    required overlap.

    `roots` maps each set to its connected component, and the caller may merge components between
    yields. If it is given, a probe skips any subtree whose sets are all already in its component.
    """
    size_coef = threshold.numerator
    overlap_coef = threshold.numerator + threshold.denominator
    tree = _PrefixTree(sets, indexed_ids)
    stack = [(_Branch(0, len(indexed_ids), 0), probes, np.zeros(len(probes), np.int64))]
    while stack:
        branch, probes, overlap = stack.pop()
        members = tree.ordered[branch.low : branch.high]
        active = probes < members.max()
        if roots is not None and (roots[members] == roots[members[0]]).all():
            active &= roots[probes] != roots[members[0]]
        if not active.any():
            continue
        node, probes, overlap = tree.open(branch), probes[active], overlap[active]
        if len(node.ranks):
            node_overlap = sets.overlap(probes, node.ranks)
            overlap = overlap + node_overlap
            max_remaining = np.minimum(
                sets.count_after(probes, node.ranks[-1]), node.longest_rest
            )
            active = (overlap + max_remaining) * overlap_coef >= (
                sets.sizes[probes] + node.smallest_size
            ) * size_coef
            is_first_match = active & (node_overlap > 0) & (node_overlap == overlap)
            if is_first_match.any():
                active[is_first_match] = is_owned_rank[
                    sets.first_common(probes[is_first_match], node.ranks)
                ]
            probes, overlap = probes[active], overlap[active]
        if not len(probes):
            continue
        for set_id in node.ending_here:
            is_similar = (
                overlap * overlap_coef
                >= (sets.sizes[probes] + sets.sizes[set_id]) * size_coef
            )
            if len(matches := probes[is_similar & (probes < set_id)]):
                yield set_id, matches
        stack += [(child, probes, overlap) for child in node.children]


class _PrefixTree:
    """An implicit trie over lexicographically sorted sets. Each subtree is a contiguous range."""

    def __init__(self, sets: RankedSets, indexed_ids: Sequence[int]):
        sorted_ids = sorted(
            indexed_ids, key=lambda number: sets[number].astype(">u4").tobytes()
        )
        self.sets = sets
        self.ordered = np.array(sorted_ids)
        self._alike = np.int64(
            [_common_prefix_length(sets[a], sets[b]) for a, b in pairwise(sorted_ids)]
        )

    def open(self, branch: _Branch) -> _Node:
        """Build the root node of `branch`. Nodes are built lazily, when a probe reaches them."""
        low, high, parent_depth = branch
        members = self.ordered[low:high]
        lengths = self.sets.lengths[members]
        depth = self._alike[low : high - 1].min(initial=lengths[0])
        terminal_ids = members[lengths == depth]
        low += len(terminal_ids)
        splits = [
            low,
            *(low + 1 + np.flatnonzero(self._alike[low : high - 1] == depth)),
            high,
        ]
        return _Node(
            ranks=self.sets[members[0]][parent_depth:depth],
            ending_here=terminal_ids,
            longest_rest=lengths.max() - depth,
            smallest_size=self.sets.sizes[members].min(),
            children=[_Branch(a, b, depth) for a, b in pairwise(splits) if a < b],
        )


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    min_length = min(len(a), len(b))
    mismatches = np.flatnonzero(a[:min_length] != b[:min_length])
    return mismatches[0] if len(mismatches) else min_length


def _bit_mask(ranks: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (ranks % 64).astype(np.uint64)
