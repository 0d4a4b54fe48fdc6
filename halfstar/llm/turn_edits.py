"""Validation checks and repair edits for conversation turns.

A well-formed conversation is either empty or has an optional system turn followed by one or more
user/assistant pairs. Roles are identified by their first letter.
"""

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from typing import NamedTuple

from halfstar.llm.derivation import Edge

# The repair state machine tracks the last role emitted.
START, SYSTEM, USER, ASSISTANT, DONE = range(5)
OPEN_STATES = (START, SYSTEM, USER, ASSISTANT)
FAULTS = ("blank", "duplicate", "truncated")

_TRANSITIONS = {(START, "s"): SYSTEM, (USER, "a"): ASSISTANT}
_TRANSITIONS |= {(state, "u"): USER for state in (START, SYSTEM, ASSISTANT)}
_LEGAL_PAIRS = ("su", "ua", "au")
_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = ".!?"


@dataclass(frozen=True)
class EditCosts:
    """Cost per edit. Keeping a turn is free, but each retained truncated turn adds `truncated`."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError(
                "No cost can be negative, and an insertion must cost something"
            )


class Turn(NamedTuple):
    """A conversation turn. `seen` is true if an earlier chunk contains the same role and text."""

    turn: int | None
    role: str
    text: str
    seen: bool = False


def find_faults(turns: Sequence[Turn]) -> Iterator[str | None]:
    """Yield the first applicable entry of `FAULTS` for each turn, or None if it is valid."""
    seen_keys = set()
    for _, role, text, seen in turns:
        if not (stripped := text.rstrip(_WHITE_SPACE)):
            yield "blank"
        elif seen or (role, text) in seen_keys:
            yield "duplicate"
        else:
            seen_keys.add((role, text))
            yield None if stripped[-1] in _SENTENCE_ENDS else "truncated"


def check_turn_boundary(prev_turn: Turn, next_turn: Turn) -> dict[str, int]:
    """Count missing turn numbers between adjacent turns and flag an invalid role transition."""
    are_numbered = prev_turn.turn is not None and next_turn.turn is not None
    return {
        "gaps": max(next_turn.turn - prev_turn.turn - 1, 0) if are_numbered else 0,
        "illegal": int(prev_turn.role[:1] + next_turn.role[:1] not in _LEGAL_PAIRS),
    }


def turn_step(costs: EditCosts, initial: str, fault: str | None) -> list[Edge]:
    """Return a turn's edges: optional inserts (I), then delete (D), keep (K) or change role (R)."""
    edges = []
    penalty = costs.truncated * (fault == "truncated")
    for source, state, cost, edits in _insertions(costs):
        edges.append(Edge(source, state, cost + costs.delete, edits + "D"))
        if fault not in ("blank", "duplicate"):
            edges.append(
                Edge(
                    source,
                    _next_role_and_state(state)[1],
                    cost + penalty + costs.rerole,
                    edits + "R",
                )
            )
            if (state, initial) in _TRANSITIONS:
                edges.append(
                    Edge(
                        source,
                        _TRANSITIONS[state, initial],
                        cost + penalty,
                        edits + "K",
                    )
                )
    return list({edge[:2]: edge for edge in sorted(edges, reverse=True)}.values())


def closing_step(costs: EditCosts) -> list[Edge]:
    """Return the edges that lead to `DONE` after a conversation's last turn."""
    final_edges = (
        edge for edge in _insertions(costs) if edge.target in (START, ASSISTANT)
    )
    return [edge._replace(target=DONE) for edge in final_edges]


def apply_edits(turns: Sequence[Turn], edits: str, state: int) -> Iterator[tuple]:
    """Apply `edits` from `state`, yielding (role, text, original number, edit) per output turn."""
    turn_iter = iter(turns)
    for edit in edits:
        turn = Turn(None, "", "") if edit == "I" else next(turn_iter)
        if edit != "D":
            role = turn.role if edit == "K" else _next_role_and_state(state)[0]
            state = _TRANSITIONS[state, role[0]]
            yield role, turn.text, turn.turn, edit


def _next_role_and_state(state: int) -> tuple[str, int]:
    """Return the role an edit would assign next, and the resulting state."""
    return ("assistant", ASSISTANT) if state == USER else ("user", USER)


def _insertions(costs: EditCosts) -> Iterator[Edge]:
    """Yield edges for zero to two insertions; a third would reach the same state as the first."""
    for source in OPEN_STATES:
        state = source
        for n in range(3):
            yield Edge(source, state, n * costs.insert, n * "I")
            state = _next_role_and_state(state)[1]
