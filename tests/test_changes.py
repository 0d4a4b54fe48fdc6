"""Tests that version diffs match full snapshot comparisons and scan only changed files."""

import random
from collections import Counter

import pytest

from halfstar import cli
from halfstar.operators.changes import (
    sync_aggregates,
    diff_versions,
    get_source_version,
)
from halfstar.operators.lookup import build_keyed_table
from halfstar.operators.merge import replace_rows
from halfstar.plans import warehouse, warehouse_sql
from halfstar.sources.tables import Outputs, Table, VersionedTable
from tests import small_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    files_opened,
    stopping_before_write,
)

SCHEMA = "key bigint, team bigint, value bigint"


@pytest.fixture
def outputs(spark, tmp_path) -> Outputs:
    """Return outputs that use shuffle joins and whose clustered tables start with eight files."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return Outputs(session, str(tmp_path))


def apply_changes(table: VersionedTable, changes: dict) -> None:
    """Upsert rows by key, deleting any key whose value is None."""
    keys = table.spark.createDataFrame(
        [(key,) for key in changes], "key bigint"
    ).coalesce(1)
    rows = [(key, *values) for key, values in changes.items() if values]
    upserts = table.spark.createDataFrame(rows, SCHEMA).coalesce(1).checkpoint()
    replace_rows(table, build_keyed_table(keys, "key"), upserts)


def expected_changes(old: dict, new: dict):
    for key in old.keys() | new.keys():
        before, after = old.get(key), new.get(key)
        if before != after:
            change_type = (
                "updated" if before and after else "inserted" if after else "deleted"
            )
            yield key, before, after, change_type


def expected_sums(snapshot: dict) -> list[tuple]:
    counts, totals = Counter(), Counter()
    for team, value in filter(None, snapshot.values()):
        counts[team] += 1
        totals[team] += value or 0
    return [(team, counts[team], totals[team]) for team in counts]


def sums_by_team(source: VersionedTable, target: Table):
    return sync_aggregates(source, target, ["team"], {"total": "value"})


def test_diffs_and_aggregates_reflect_merges_and_rollback(outputs):
    source = outputs.versioned("source")
    target = outputs.table("sums")
    rng = random.Random(0)
    initial = {
        key: (rng.choice([1, 1, 2, None]), rng.randrange(9)) for key in range(400)
    }
    initial[2] = (99, 5)
    apply_changes(source, initial)
    assert_same_rows(sums_by_team(source, target), expected_sums(initial))

    updates = {None: (3, 1), 0: (None, None), 1: initial[1], 2: None, 3: (2, 70)}
    apply_changes(source, updates)
    with files_opened(source) as scanned_files:
        changes = diff_versions(source, ["key"], since=1)
        assert_same_rows(sums_by_team(source, target), expected_sums(initial | updates))
    assert len(source.data_files()) == 8 and len(scanned_files) == 1

    source.restore(1)
    assert_same_rows(changes, expected_changes(initial, initial | updates))
    assert_same_rows(
        diff_versions(source, ["key"], 0, 1), expected_changes({}, initial)
    )
    assert diff_versions(source, ["key"], since=1).collect() == []
    assert_same_rows(sums_by_team(source, target), expected_sums(initial))
    assert get_source_version(target) == 3


def test_aggregates_are_recomputed_when_source_version_expires(spark, tmp_path):
    source = VersionedTable(spark, str(tmp_path / "source"), keep=1)
    target = Table(spark, str(tmp_path / "sums"))
    for n_rows in (3, 5):
        source.replace(spark.range(n_rows).selectExpr("7L AS team", "id AS value"))
        assert_same_rows(
            sums_by_team(source, target), [(7, n_rows, sum(range(n_rows)))]
        )
    assert source.versions() == [2]


def test_scores_and_revisions_handle_crashes_and_overlapping_feeds(
    spark, odd_dir, tmp_path
):
    tables = small_tables.edge_case_tables()
    outputs = Outputs(spark, str(tmp_path / "out"))
    del tables["rating_feed"][60:]
    warehouse.maintain_movie_scores(
        spark, small_tables.write(tmp_path, **tables), outputs.folder
    )
    with stopping_before_write(outputs.versioned("movie_totals")):
        warehouse.maintain_movie_scores(spark, odd_dir, outputs.folder)

    scores = warehouse.maintain_movie_scores(spark, odd_dir, outputs.folder)
    assert_matches_sql(
        scores, connect_duckdb(odd_dir), warehouse_sql.CURRENT_MOVIE_SCORES
    )
    revisions = warehouse.rating_revisions(spark, odd_dir, outputs.folder)
    assert_matches_sql(
        revisions, connect_duckdb(odd_dir), warehouse_sql.RATING_REVISIONS
    )
    for name in ("published_ratings", "movie_totals"):
        assert outputs.versioned(name).versions() == [1, 2, 3]


def test_cli_lists_and_restores_versions(spark, tmp_path, capsys):
    table = Outputs(spark, str(tmp_path)).versioned("numbers")
    table.replace(spark.range(0, 2, 1, 2), tag="first")
    table.append(spark.range(2, 3, 1, 1))
    cli.main(["versions", str(tmp_path), "numbers", "--restore", "1"])
    assert "first" in capsys.readouterr().out and table.read().count() == 2
    expected = [(1, "first", 2, 2, 0), (2, None, 3, 1, 0), (3, "first", 2, 0, 1)]
    assert_same_rows(table.history().drop("n_bytes"), expected)
    with pytest.raises(FileNotFoundError):
        cli.main(["versions", str(tmp_path), "numbers", "--restore", "0"])
    with pytest.raises(FileNotFoundError):
        cli.main(["versions", str(tmp_path), "missing"])
