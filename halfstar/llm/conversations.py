"""Repair conversation structure with minimum-cost edits, using a shortest-path search.

Conversations are repaired in *parts* of bounded size, and most fit in a single part. Longer ones
are split by a range sort. Each part computes its cheapest edits between every pair of states, a
tree reduction over the parts resolves the state at each boundary, and the parts are then repaired
independently. The result is identical to a single search over the whole conversation.
"""

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import batched, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.llm.corpus import text_or_empty
from halfstar.llm.derivation import Edge, Step, shortest_path, merge_steps
from halfstar.llm.staging import stage, with_start_offsets, write_step
from halfstar.llm.turn_edits import (
    DONE,
    FAULTS,
    OPEN_STATES,
    START,
    EditCosts,
    Turn,
    apply_edits,
    check_turn_boundary,
    closing_step,
    find_faults,
    turn_step,
)
from halfstar.operators.lookup import (
    KeyedTable,
    attach,
    semi_join,
    build_keyed_table,
    anti_join,
)
from halfstar.sources.scratch import new_scratch_path, scratch_scope

# Target part size in bytes, counting the text plus a fixed overhead per turn.
PART_BYTES = 1 << 19
_BYTES_PER_TURN = 512
# Maximum number of parts, or groups of parts, merged at each node of the tree reduction.
FAN_IN = 1024

_COUNTS = ("gaps", *FAULTS, "illegal", "cost")
_COUNT_COLUMNS = ", ".join(f"{name} bigint" for name in _COUNTS)
_LARGEST_COUNT = 2**63 - 1
_EDGES = "part bigint, edges array<struct<source: int, target: int, cost: bigint, audit: string>>"
_STATES = "states array<struct<part: bigint, entry: int, exit: int>>"
_REPAIRED = (
    f"part bigint, is_whole boolean, {_COUNT_COLUMNS}, audit string, "
    "ends array<struct<turn: bigint, role: string>>, "
    "turns array<struct<role: string, text: string, turn: bigint, edit: string>>"
)
_REPORT = f"{_COUNT_COLUMNS}, audit string, repaired_sha256 string"
_ROWS_PER_BATCH = 128


@dataclass(frozen=True)
class RepairedConversations:
    """Repaired conversations, stored as one row per part."""

    _parts: DataFrame

    def turns(self) -> DataFrame:
        """Return the repaired turns; `part` and `place` give their order within a `conv_id`.

        Each row has `role`, `text`, its original `turn` unless it was inserted, and its `edit`.
        """
        exploded = self._parts.selectExpr(
            "conv_id", "part", "posexplode(turns) AS (place, row)"
        )
        return exploded.select("conv_id", "part", "place", "row.*")

    def report(self) -> DataFrame:
        """Return the fault counts and the repair's `cost` and `audit` for each `conv_id`.

        `gaps` counts missing turn numbers; `blank`, `duplicate` and `truncated` count turns by
        their first fault; `illegal` counts invalid role transitions. `audit` holds the first letter
        of each edit. `repaired_sha256` is the digest of the repaired `role:text` lines. Hashing is
        sequential, so the parts of a long conversation stream through a single task, which buffers
        only their audit strings.
        """
        lines = expr("transform(turns, turn -> turn.role || ':' || turn.text)")
        parts = self._parts.withColumn("turns", array_join(lines, "\n"))
        split_parts = parts.where("NOT is_whole").repartition("conv_id")
        ordered = parts.where("is_whole").union(
            split_parts.sortWithinPartitions("conv_id", "part")
        )
        return stage(_map_rows(ordered, _build_reports, _REPORT)).rows


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    part_bytes: int = PART_BYTES,
    fan_in: int = FAN_IN,
) -> RepairedConversations:
    """Make conversations well formed by keeping, deleting or inserting turns and changing roles.

    `turns` has `conv_id`, `turn`, `role` and `text`. Blank turns and duplicates of an earlier role
    and text are always deleted. Cost ties go to the repair whose audit string sorts first.

    Turns are ordered by number with nulls first, then by role and text. A null role or text is
    treated as empty, and rows with a null id form one conversation. Repeated rows count as
    duplicates. Texts are never split, so each must fit in a worker's memory; a whole conversation
    need not. Other columns are ignored. Empty input produces empty results.
    """
    if fan_in < 2:
        raise ValueError("At least two parts must be merged at a time")
    role = coalesce("role", lit("")).alias("role")
    df = turns.select("conv_id", col("turn").cast("bigint"), role, text_or_empty())
    df = df.withColumn("size", octet_length("text").cast("bigint") + _BYTES_PER_TURN)
    output_path = new_scratch_path(turns.sparkSession, "repairs")
    with scratch_scope(turns.sparkSession):
        sizes = df.groupBy("conv_id").agg(F.sum("size").alias("size"))
        oversized_ids = build_keyed_table(
            sizes.where(col("size") > part_bytes).select("conv_id"), "conv_id"
        )
        single_part_cols = {
            "part": lit(0).cast("bigint"),
            "is_last": lit(True),
            "seen": lit(False),
        }
        parts = _with_boundary_states(
            _group_by_part(anti_join(df, oversized_ids).withColumns(single_part_cols))
        )
        if oversized_ids.n_rows:
            split_parts = stage(
                _group_by_part(_assign_parts(semi_join(df, oversized_ids), part_bytes))
            ).rows
            steps = _map_rows(split_parts, partial(_merge_turns, costs), _EDGES)
            parts = parts.unionByName(
                attach(split_parts, _resolve_part_states(steps, fan_in))
            )
        return RepairedConversations(
            write_step(
                _map_rows(parts, partial(_repair_parts, costs), _REPAIRED), output_path
            )
        )


def _assign_parts(df: DataFrame, part_bytes: int) -> DataFrame:
    """Add a zero-based `part`, `is_last` (final part) and `seen` (occurs in an earlier part)."""
    # A unique id in the sort key lets the range sort split even a large run of identical rows.
    numbered = stage(df.withColumn("number", monotonically_increasing_id())).rows
    assigned = stage(
        with_start_offsets(
            numbered, ["conv_id", "turn", "role", "text", "number"], "size"
        )
        .withColumn("part", expr(f"start div {part_bytes}"))
        .withColumn("digest", expr("unhex(sha2(sha2(role, 256) || text, 256))"))
    ).rows
    first_part = F.min("part").alias("first")
    last_part = F.max("part").alias("last")
    part_ranges = build_keyed_table(
        assigned.groupBy("conv_id").agg(first_part, last_part), "conv_id"
    )
    duplicates = (
        assigned.groupBy("conv_id", "digest")
        .agg(first_part, last_part)
        .where("first < last")
    )
    duplicates = build_keyed_table(
        duplicates.selectExpr("conv_id", "digest", "first AS debut"),
        "conv_id",
        "digest",
    )
    return attach(assigned, part_ranges, duplicates).withColumns(
        {
            "part": expr("part - first"),
            "is_last": expr("part = last"),
            "seen": expr("coalesce(debut < part, false)"),
        }
    )


def _group_by_part(df: DataFrame) -> DataFrame:
    sorted_turns = sort_array(collect_list(struct(*Turn._fields))).alias("rows")
    return (
        df.repartition("conv_id", "part")
        .groupBy("conv_id", "part", "is_last")
        .agg(sorted_turns)
    )


def _with_boundary_states(conversations: DataFrame) -> DataFrame:
    return conversations.withColumns({"entry": lit(START), "exit": lit(DONE)})


def _resolve_part_states(steps: DataFrame, fan_in: int) -> KeyedTable:
    """Return each part's `entry` and `exit` state on its conversation's shortest path."""
    members = sort_array(collect_list(struct("part", "edges"))).alias("members")
    groups = steps.groupBy("conv_id", expr(f"part div {fan_in} AS group")).agg(members)
    groups = stage(groups.withColumnRenamed("group", "part")).rows
    if groups.where("part > 0").isEmpty():
        resolved = _with_boundary_states(groups)
    else:
        resolved = attach(
            groups,
            _resolve_part_states(_map_rows(groups, _merge_parts, _EDGES), fan_in),
        )
    states = _map_rows(resolved, _split_group, _STATES).selectExpr(
        "conv_id", "inline(states)"
    )
    return build_keyed_table(states, "conv_id", "part")


def _map_rows(df: DataFrame, function: Callable, output_ddl: str) -> DataFrame:
    """Map each partition's row dicts to dicts with `conv_id` and the columns in `output_ddl`."""
    schema = StructType([df.schema["conv_id"], *StructType.fromDDL(output_ddl)])
    return df.mapInArrow(
        partial(_map_row_batches, function, to_arrow_schema(schema)), schema
    )


def _map_row_batches(
    function: Callable, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    results = function(row for batch in batches for row in batch.to_pylist())
    for rows in batched(results, _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(rows, schema)


def _read_parts(
    costs: EditCosts, parts: Iterable[dict]
) -> Iterator[tuple[dict, list[Turn], list[str | None], list[Step]]]:
    """Yield each part with its turns, their faults, and one step of candidate edits per turn."""
    get_step = cache(partial(turn_step, costs))
    final_step = closing_step(costs)
    for part in parts:
        turns = [Turn(**row) for row in part.pop("rows")]
        faults = list(find_faults(turns))
        steps = [get_step(turn.role[:1], fault) for turn, fault in zip(turns, faults)]
        yield part, turns, faults, steps + [final_step] * part["is_last"]


def _member_steps(group: dict) -> list[Step]:
    return [[Edge(**edge) for edge in member["edges"]] for member in group["members"]]


def _merge_turns(costs: EditCosts, parts: Iterable[dict]) -> Iterator[dict]:
    for part, _, _, steps in _read_parts(costs, parts):
        yield part | {"edges": merge_steps(steps, OPEN_STATES)}


def _merge_parts(groups: Iterable[dict]) -> Iterator[dict]:
    for group in groups:
        edges = merge_steps(_member_steps(group), OPEN_STATES)
        yield {"conv_id": group["conv_id"], "part": group["part"], "edges": edges}


def _split_group(groups: Iterable[dict]) -> Iterator[dict]:
    for group in groups:
        path = shortest_path(_member_steps(group), group["entry"], group["exit"])
        states = [
            (member["part"], *edge[:2]) for member, edge in zip(group["members"], path)
        ]
        yield {"conv_id": group["conv_id"], "states": states}


def _repair_parts(costs: EditCosts, parts: Iterable[dict]) -> Iterator[dict]:
    for part, turns, faults, steps in _read_parts(costs, parts):
        path = shortest_path(steps, part["entry"], part["exit"])
        audit = "".join(edge.audit for edge in path)
        counts = Counter(faults, cost=sum(edge.cost for edge in path))
        for turn_pair in pairwise(turns):
            counts.update(check_turn_boundary(*turn_pair))
        yield {
            **part,
            **_to_count_columns(counts),
            "is_whole": part["part"] == 0 and part["is_last"],
            "audit": audit,
            "ends": [turns[0][:2], turns[-1][:2]],
            "turns": list(apply_edits(turns, audit, part["entry"])),
        }


def _build_reports(parts: Iterable[dict]) -> Iterator[dict]:
    for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
        counts = Counter()
        audits = []
        digest = hashlib.sha256()
        separator = b""
        prev_turn = None
        for part in conv_parts:
            first_turn, last_turn = (Turn(**end, text="") for end in part["ends"])
            counts.update({name: part[name] for name in _COUNTS})
            counts.update(
                check_turn_boundary(prev_turn, first_turn) if prev_turn else {}
            )
            audits.append(part["audit"])
            prev_turn = last_turn
            if part["turns"]:
                digest.update(separator + part["turns"].encode())
                separator = b"\n"
        summary = {"audit": "".join(audits), "repaired_sha256": digest.hexdigest()}
        yield {"conv_id": conv_id, **_to_count_columns(counts), **summary}


def _to_count_columns(counts: Counter) -> dict[str, int]:
    return {name: min(counts[name], _LARGEST_COUNT) for name in _COUNTS}
