"""Test conversation repair against an exhaustive edit script search. All turns are synthetic."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm.conversations import repair_conversations
from halfstar.llm.derivation import shortest_path, merge_steps
from halfstar.llm.turn_edits import (
    DONE,
    OPEN_STATES,
    START,
    EditCosts,
    closing_step,
    turn_step,
)
from tests.llm import corpora
from tests.support import assert_same_rows

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CHEAP_INSERTS = EditCosts(rerole=2, delete=3, insert=1, truncated=1)
WELL_FORMED = "(s?(ua)+)?"


def choices(role: str, text: str, fault: str | None, costs: EditCosts) -> list[tuple]:
    """Return the candidate edits for one turn as (cost, audit, resulting turns) tuples."""
    penalty = costs.truncated * (fault == "truncated")
    options = [
        (costs.rerole + penalty, "R", [(new_role, text)])
        for new_role in ("user", "assistant")
    ]
    options += [(penalty, "K", [(role, text)])] if role else []
    return [
        (costs.delete, "D", []),
        *([] if fault in ("blank", "duplicate") else options),
    ]


def insertion_candidates(costs: EditCosts) -> list[tuple]:
    sequences = [
        roles for n in range(3) for roles in product(["user", "assistant"], repeat=n)
    ]
    return [
        (costs.insert * len(seq), "I" * len(seq), [(r, "") for r in seq])
        for seq in sequences
    ]


def find_min_cost_repair(
    turns: list[tuple], costs: EditCosts, try_all: bool = False
) -> tuple:
    """Find the minimum-cost edit script by extending candidate scripts turn by turn.

    Unless `try_all` is set, each step keeps only the best script for each final role.
    """
    scripts = [(0, "", [])]
    for turn_edits in [*(choices(*turn, costs) for turn in turns), [(0, "", [])]]:
        best = {}
        for segments in product(scripts, insertion_candidates(costs), turn_edits):
            script = tuple(a + b + c for a, b, c in zip(*segments))
            initials = "".join(role[0] for role, _ in script[2])
            if re.fullmatch("s?(ua)*u?", initials):
                key = script[1] if try_all else initials[-1:]
                best[key] = min(best.get(key, script), script)
        scripts = list(best.values())
    return min(
        s for s in scripts if re.fullmatch(WELL_FORMED, "".join(r[0] for r, _ in s[2]))
    )


def expected_repairs(rows: list[tuple], costs: EditCosts = EditCosts()) -> dict:
    """Return the expected report row and repaired turns for each conversation."""
    turns_by_id, expected = defaultdict(list), {}
    for conv_id, turn, role, text in rows:
        turns_by_id[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, turns in turns_by_id.items():
        messages, faults = [row[2:] for row in sorted(turns)], []
        for i, (role, text) in enumerate(messages):
            non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
            checks = {
                "blank": not non_whitespace,
                "duplicate": (role, text) in messages[:i],
            }
            checks["truncated"] = non_whitespace and non_whitespace[-1] not in ".!?"
            faults.append(
                next((name for name, failed in checks.items() if failed), None)
            )
        turn_numbers = {turn for is_numbered, turn, *_ in turns if is_numbered}
        cost, audit, repaired = find_min_cost_repair(
            [(*msg, fault) for msg, fault in zip(messages, faults)], costs
        )
        report = (
            conv_id,
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(
                a[0][:1] + b[0][:1] not in ("su", "ua", "au")
                for a, b in pairwise(messages)
            ),
            cost,
            audit,
            hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
        )
        expected[conv_id] = report, repaired
    return expected


def edge_case_turns() -> list[tuple]:
    """Return short conversations, a hot key (a third of rows), many duplicates and a long text."""
    rng = random.Random(3)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "admin", "", None]

    def generate_turn(conv_id, cardinality):
        text = rng.choice(
            ["", " \x0b", None, " ", *[f"é{rng.randrange(cardinality)}"] * 9]
        )
        text = text and text + rng.choice([".", "?\n", "!", ".", ""])
        return (
            conv_id,
            rng.choice([None, *rng.choices(range(cardinality), k=9)]),
            rng.choice(roles),
            text,
        )

    rows = [
        generate_turn(i, 9)
        for i in [None, *range(60)]
        for _ in range(rng.randint(1, 8))
    ]
    rows += [generate_turn(-1, 200) for _ in range(150)] + [
        generate_turn(None, 30) for _ in range(20)
    ]
    rows += [(70, 1, "user", "Again.")] * 40 + [
        (70, 2, "assistant", "word " * 30_000 + ".")
    ]
    return rows


def assert_repaired(spark, rows, costs, **repair_options):
    turns = corpora.with_conflicting_columns(
        corpora.frame(spark, rows, SCHEMA)
    ).selectExpr("*", "1 AS part")
    repairs = repair_conversations(turns, costs, **repair_options)
    expected = expected_repairs(rows, costs)
    assert_same_rows(repairs.report(), [report for report, _ in expected.values()])
    actual = defaultdict(list)
    for row in repairs.turns().orderBy("part", "place").collect():
        actual[row.conv_id].append((row.role, row.text))
    assert actual == {
        conv_id: turns for conv_id, (_, turns) in expected.items() if turns
    }


def test_repairs_edge_case_conversations(spark):
    assert_repaired(spark, edge_case_turns(), EditCosts())


def test_splitting_long_conversations_preserves_results(shuffling_spark):
    assert_repaired(
        shuffling_spark, edge_case_turns(), CHEAP_INSERTS, part_bytes=3000, fan_in=4
    )


@settings(deadline=None, max_examples=150)
@given(
    turns=st.lists(
        st.tuples(
            st.sampled_from("suax"), st.sampled_from([None, None, "blank", "truncated"])
        ),
        min_size=1,
        max_size=3,
    ),
    costs=st.builds(
        EditCosts, *(st.integers(min_cost, 5) for min_cost in (0, 0, 1, 0))
    ),
    cut=st.integers(1, 3),
)
def test_shortest_path_finds_min_cost_edit_script(turns, costs, cut):
    steps = [*(turn_step(costs, *turn) for turn in turns), closing_step(costs)]
    chunks = [chunk for chunk in (steps[:cut], steps[cut:]) if chunk]
    merged_path = shortest_path(
        [merge_steps(chunk, OPEN_STATES) for chunk in chunks], START, DONE
    )
    expanded_path = [
        e
        for chunk, edge in zip(chunks, merged_path)
        for e in shortest_path(chunk, *edge[:2])
    ]
    expected = find_min_cost_repair(
        [(role, "", fault) for role, fault in turns], costs, try_all=True
    )[:2]
    for path in (shortest_path(steps, START, DONE), expanded_path):
        assert (
            sum(edge.cost for edge in path),
            "".join(edge.audit for edge in path),
        ) == expected


def test_repair_matches_worked_example(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi?"),
        ("user", "Hi?"),
        ("user", "Hello!"),
    ]
    rows = [(1, 2 * i, *turn) for i, turn in enumerate([*messages, ("user", "And th")])]
    repairs = repair_conversations(corpora.frame(spark, rows, SCHEMA))
    assert repairs.report().first()[:-1] == (1, 4, 0, 1, 1, 3, 5, "KKDRD")
    assert repairs.turns().orderBy("place").collect()[-1][3:] == (
        "assistant",
        "Hello!",
        6,
        "R",
    )


def test_empty_table(spark):
    repairs = repair_conversations(corpora.frame(spark, [], SCHEMA))
    assert repairs.report().collect() == repairs.turns().collect() == []


def test_rejects_zero_insert_cost():
    with pytest.raises(ValueError):
        EditCosts(insert=0)
