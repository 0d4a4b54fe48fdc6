"""Shortest paths through a sequence of steps, using Knuth's lightest-derivation algorithm (1977).

The hypergraph has two kinds of item. An edge of step i from state p to q is an axiom. A prefix item
(i, p) means that p is reachable after the first i steps. One inference rule combines the two:

    prefix(i, p)   edge(i, p, q)
    ----------------------------   costs are summed, audit strings are concatenated
          prefix(i + 1, q)

Weights are ordered by cost, then audit string. Extending a prefix never lowers its weight, and
preserves the order between prefixes provided that an item's equal-cost audit strings are
prefix-free. The first derivation of an item popped from the priority queue is therefore optimal,
and the search can stop as soon as the goal is popped.
"""

import heapq
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple


class Edge(NamedTuple):
    """A state transition in a step. The `audit` strings from each `source` must be prefix-free."""

    source: int
    target: int
    cost: int
    audit: str


Step = Sequence[Edge]


def shortest_path(
    steps: Sequence[Step], entry_state: int, goal_state: int
) -> list[Edge]:
    """Return the minimum-weight path from `entry_state` to `goal_state`, one edge per step."""
    return next(
        path
        for path in _shortest_paths_by_state(steps, entry_state)
        if path[-1].target == goal_state
    )


def merge_steps(steps: Sequence[Step], entry_states: Iterable[int]) -> list[Edge]:
    """Merge `steps` into one equivalent step, with an edge for each shortest path through them.

    Each path's audit string is replaced by a single character with the same sort order. This bounds
    the step's size, and a search over merged steps breaks ties exactly as one over the originals.
    """
    paths = [
        path
        for entry_state in entry_states
        for path in _shortest_paths_by_state(steps, entry_state)
    ]
    paths.sort(key=lambda path: "".join(edge.audit for edge in path))
    return [
        Edge(
            path[0].source, path[-1].target, sum(edge.cost for edge in path), chr(rank)
        )
        for rank, path in enumerate(paths, ord("A"))
    ]


def _shortest_paths_by_state(
    steps: Sequence[Step], entry_state: int
) -> Iterator[list[Edge]]:
    """Yield the shortest path to each reachable final state, in order of increasing weight."""
    heap: list[tuple[int, str, int, int, Edge | None]] = [(0, "", 0, entry_state, None)]
    backpointers: dict[tuple[int, int], Edge | None] = {}
    while heap:
        cost, audit, n_steps, state, last_edge = heapq.heappop(heap)
        if (n_steps, state) in backpointers:
            continue
        backpointers[n_steps, state] = last_edge
        if n_steps == len(steps):
            yield _backtrack(backpointers, n_steps, state)
            continue
        for edge in steps[n_steps]:
            if edge.source == state and (n_steps + 1, edge.target) not in backpointers:
                weight = cost + edge.cost, audit + edge.audit
                heapq.heappush(heap, (*weight, n_steps + 1, edge.target, edge))


def _backtrack(
    backpointers: dict[tuple[int, int], Edge], n_steps: int, state: int
) -> list[Edge]:
    path = []
    for step in range(n_steps, 0, -1):
        path.append(backpointers[step, state])
        state = path[-1].source
    return path[::-1]
