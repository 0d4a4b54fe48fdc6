"""Tests for output tables, scratch storage, crash recovery and job idempotency."""

import itertools
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from halfstar.concurrency import run_concurrently
from halfstar.plans import modelling, prediction_sql, streams, warehouse, warehouse_sql
from halfstar.plans.ingestion_sql import ACCEPTED_RATINGS
from halfstar.sources import files, tables
from halfstar.sources.scratch import get_scratch_root, scratch_scope, store
from halfstar.sources.tables import Outputs, Table, VersionedTable
from tests import small_tables
from tests.small_tables import make_event
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    stopping_before_write,
)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "numbers"))


def assert_readable_as_parquet(spark, path: str, expected) -> None:
    assert_same_rows(spark.read.parquet(path), expected)
    assert_same_rows(zip(*pq.read_table(path).to_pydict().values()), expected)


def test_table_directory_contains_last_overwrite_and_later_appends(spark, table):
    table.append(spark.range(100, 101), {"feed": 4})
    table.replace(spark.range(2), tag="whole")
    assert table.last_commit()[:3] == (2, "whole", {"feed": 4})
    table.append(spark.range(5, 6))
    assert_same_rows(table.read(), [(0,), (1,), (5,)])
    assert_readable_as_parquet(spark, table.path, [(0,), (1,), (5,)])


def test_table_can_be_replaced_from_itself(spark, table):
    table.replace(spark.range(3))
    table.replace(table.read().selectExpr("id * 2 AS id"))
    assert_same_rows(table.read(), [(0,), (2,), (4,)])


def test_failed_write_is_not_committed(spark, table):
    table.replace(spark.range(1))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('lost')) AS id")
        )
    assert_readable_as_parquet(spark, table.path, [(0,)])
    table.append(spark.range(1, 2))
    assert_same_rows(table.read(), [(0,), (1,)])


def list_paths_recursively(directory: Path) -> list[Path]:
    return sorted(directory.rglob("*"))


def replace_all(table: Table) -> None:
    table.replace(table.spark.range(1, 4, 1, 2))


def replace_one_file(table: Table) -> None:
    table.rewrite(sorted(table.data_files())[:1], table.spark.range(2, 4, 1, 2))


@pytest.mark.parametrize(
    ("write", "n_moves"),
    [*((replace_all, n) for n in range(3)), *((replace_one_file, n) for n in range(6))],
)
def test_interrupted_write_never_exposes_partial_data(
    spark, table, monkeypatch, write, n_moves
):
    table.replace(spark.range(0, 2, 1, 2))
    old_rows = [(0,), (1,)]
    new_rows = [(1,), (2,), (3,)]
    root_dir = Path(table.path).parent
    move_counter = itertools.count()

    def move_or_crash(move, spark, source, target):
        if str(root_dir) in source and next(move_counter) == n_moves:
            raise SimulatedCrash
        return move(spark, source, target)

    monkeypatch.setattr(files, "claim", partial(move_or_crash, files.claim))
    monkeypatch.setattr(files, "move", partial(move_or_crash, files.move))
    with pytest.raises(SimulatedCrash):
        write(table)

    paths_at_crash = list_paths_recursively(root_dir)
    expected = new_rows if n_moves else old_rows
    if n_moves < 2:
        assert_readable_as_parquet(spark, table.path, old_rows)
    else:
        with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
            spark.read.parquet(table.path)
    assert_same_rows(Table(spark, table.path).read(), expected)
    assert list_paths_recursively(root_dir) == paths_at_crash

    Table(spark, table.path).resume()
    assert_readable_as_parquet(spark, table.path, expected)


@pytest.mark.parametrize("write", [replace_all, replace_one_file])
def test_replaying_completed_file_moves_is_idempotent(spark, table, tmp_path, write):
    table.replace(spark.range(0, 2, 1, 2))
    write(Table(spark, table.path))
    max(tmp_path.rglob("*.shown")).unlink()
    assert_same_rows(table.read(), [(1,), (2,), (3,)])
    table.resume()
    assert_readable_as_parquet(spark, table.path, [(1,), (2,), (3,)])


def test_cleanup_removes_only_files_from_current_run(spark, table, tmp_path):
    Table(spark, table.path).replace(spark.range(1))
    (unmanaged_file := Path(table.path, "_note.txt")).write_text("Not the library's")
    for i in range(1, 6):
        table.replace(spark.range(i, i + 1))
    metadata_dir = tmp_path / "_tables" / "numbers"
    assert_same_rows(spark.read.parquet(f"{metadata_dir}/_superseded/*"), [(0,)])
    assert (
        unmanaged_file.exists() and len(list(metadata_dir.glob("_superseded/*"))) == 1
    )
    assert [int(entry.stem) for entry in sorted(metadata_dir.glob("_log/*.json"))] == [
        1,
        5,
        6,
    ]


def test_replace_rejects_directory_with_unmanaged_files(spark, table):
    spark.range(3).write.parquet(table.path)
    with pytest.raises(FileExistsError):
        table.replace(spark.range(1))
    assert not table.exists() and spark.read.parquet(table.path).count() == 3


def test_versioned_table_gives_readers_snapshot_isolation(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    v1_df = table.replace(spark.range(2), tag="first")
    table.append(spark.range(2, 3), {"feed": 0})
    v2_df = table.read()
    with stopping_before_write(table, step="_publish"):
        table.replace(spark.range(50, 60))
    assert table.versions() == [1, 2]
    table.replace(spark.range(9, 10))

    assert [df.count() for df in (v1_df, v2_df, table.read())] == [2, 3, 1]
    assert_same_rows(table.read(version=2), v2_df)
    table.restore(1)
    assert table.last_commit()[:3] == (4, "first", {"feed": 0})
    assert_same_rows(table.read(), [(0,), (1,)])
    with pytest.raises(FileNotFoundError):
        table.read(version=5)
    with pytest.raises(PySparkException):
        spark.read.parquet(table.path)


def test_retention_expires_only_versions_from_current_run(spark, tmp_path):
    previous_run_df = VersionedTable(spark, str(tmp_path)).replace(
        spark.range(0, 1, 1, 1)
    )
    table = VersionedTable(spark, str(tmp_path), keep=2)
    table.replace(spark.range(10, 12, 1, 2))
    retained_file = max(table.data_files())
    for i in range(20, 25):
        table.rewrite(
            table.data_files().keys() - {retained_file}, spark.range(i, i + 1, 1, 1)
        )

    assert table.versions() == [1, 6, 7] and previous_run_df.count() == 1
    assert_same_rows(table.read(version=6), [(11,), (23,)])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/_data/*"), [(0,), (11,), (23,), (24,)]
    )


def test_session_config_enables_versioning_for_all_tables(spark, tmp_path):
    session = spark.newSession()
    output_dir = str(tmp_path / "out")
    session.conf.set(tables.KEEP_VERSIONS, "10")
    raw_lines = {
        "movie_lines": SINGLE_MOVIE_LINES[:1],
        "rating_lines": [("a.dat", 1, "2::1::3::9")],
    }
    data_dir = small_tables.write(tmp_path, **SINGLE_MOVIE_TABLES, **raw_lines)
    built_df = warehouse.build_fact_table(session, data_dir, output_dir)
    ingested_df = streams.stream_ingest_rating_files(session, data_dir, output_dir)
    # A session without the setting keeps using the existing table's type.
    refreshed_df = warehouse.refresh_fact_table(spark, data_dir, output_dir)
    assert [df.count() for df in (built_df, ingested_df, refreshed_df)] == [1, 2, 4]
    assert Outputs(spark, output_dir).table("facts").versions() == [1, 2, 3]


def test_small_appends_are_compacted(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "MAX_SMALL_WRITES", 3)
    for i in range(8):
        table.append(spark.range(i, i + 1, 1, 1))
        assert len(table.data_files()) <= 3
    assert_readable_as_parquet(spark, table.path, [(i,) for i in range(8)])


def test_missing_table(spark, table):
    assert table.read("id bigint").count() == 0
    with pytest.raises(FileNotFoundError):
        table.read()


def test_csv_round_trip(spark, tmp_path):
    rows = [(' a,"b"\nc ', 0.1 + 0.2, True), ("", None, None), (None, 1e-300, False)]
    df = spark.createDataFrame(rows, "text string, number double, flag boolean")
    assert_same_rows(
        Table(spark, str(tmp_path / "t"), "csv").replace(df), rows, tolerance=0
    )


def test_scratch_scope_removes_only_its_own_directories(spark):
    def create_scratch_dir() -> Path:
        return Path(urlparse(store(spark.range(3)).inputFiles()[0]).path).parent

    existing_dir = create_scratch_dir()
    with scratch_scope(spark), ThreadPoolExecutor(1) as unrelated_pool:
        scoped_dirs = [
            create_scratch_dir(),
            *run_concurrently(spark, create_scratch_dir),
        ]
        unscoped_dir = unrelated_pool.submit(create_scratch_dir).result()
        assert all(directory.exists() for directory in scoped_dirs)
    assert not any(directory.exists() for directory in scoped_dirs)
    assert existing_dir.exists() and unscoped_dir.exists()


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
        context = Mock(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(sparkContext=context, conf=conf)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_session("yarn", {}))
    cluster_session = make_session("yarn", {"spark.checkpoint.dir": "hdfs:///scratch"})
    assert get_scratch_root(cluster_session) == "hdfs:///scratch"
    cluster_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///scratch"
    )
    assert Path(get_scratch_root(make_session("local[2]", {}))).is_dir()


@pytest.mark.parametrize(
    ("job", "name", "expected", "verdict"),
    [
        (
            warehouse.upsert_ratings,
            "latest_ratings",
            warehouse_sql.MERGED_RATINGS,
            "outcome",
        ),
        (warehouse.upsert_catalog, "catalog", warehouse_sql.MERGED_CATALOG, "outcome"),
        (
            warehouse.refresh_fact_table,
            "facts",
            warehouse_sql.REFRESHED_FACT_TABLE,
            "refreshed",
        ),
    ],
    ids=["ratings", "catalog", "facts"],
)
def test_merge_is_idempotent_after_crash(
    spark, odd_dir, tmp_path, job, name, expected, verdict
):
    connection = connect_duckdb(odd_dir)
    with stopping_before_write(
        Outputs(spark, str(tmp_path)).table(name), earlier_writes=1
    ):
        job(spark, odd_dir, str(tmp_path))
    assert_matches_sql(job(spark, odd_dir, str(tmp_path)), connection, expected)
    rerun_df = job(spark, odd_dir, str(tmp_path)).drop(verdict)
    assert_matches_sql(
        rerun_df, connection, f"SELECT * EXCLUDE ({verdict}) FROM ({expected})"
    )


SINGLE_MOVIE_TABLES = {
    "ratings": [(1, 1, 4.0, 9)],
    "movies": [(1, "Tram (1942)", "Noir")],
}
SINGLE_MOVIE_LINES = [
    ("a.dat", 1, "1::Tram (1924)::Drama|Comedy"),
    ("b.dat", 1, "1::Tram (1942)::Noir"),
]


@pytest.mark.parametrize("is_stopped", [False, True])
def test_refresh_applies_correction_that_reverts_previous_one(
    spark, tmp_path, is_stopped
):
    output_dir = str(tmp_path / "out")
    data_dir = small_tables.write(
        tmp_path, **SINGLE_MOVIE_TABLES, movie_lines=SINGLE_MOVIE_LINES[:1]
    )
    warehouse.build_fact_table(spark, data_dir, output_dir)
    if is_stopped:
        with stopping_before_write(
            Outputs(spark, output_dir).table("facts"), step="_show"
        ):
            warehouse.refresh_fact_table(spark, data_dir, output_dir)
    else:
        assert warehouse.refresh_fact_table(spark, data_dir, output_dir).count() == 2

    small_tables.write(tmp_path, **SINGLE_MOVIE_TABLES, movie_lines=SINGLE_MOVIE_LINES)
    for expected_rebuilt in ([(1,)], []):
        facts_df = warehouse.refresh_fact_table(spark, data_dir, output_dir)
        assert_same_rows(facts_df, [(1, 1, 4.0, 9, "Tram (1942)", "Noir", 1942, False)])
        assert_same_rows(
            spark.read.parquet(f"{output_dir}/rebuilt_movies"), expected_rebuilt
        )


def test_refresh_keeps_streamed_ratings_and_replay_adds_no_duplicates(
    spark, odd_dir, tmp_path
):
    outputs = Outputs(spark, str(tmp_path))
    warehouse.refresh_fact_table(spark, odd_dir, outputs.folder)
    with stopping_before_write(outputs.table("rejected_rating_lines")):
        streams.stream_ingest_rating_files(spark, odd_dir, outputs.folder)
    connection = connect_duckdb(odd_dir)
    connection.execute(f"INSERT INTO ratings {ACCEPTED_RATINGS}")

    expected = warehouse_sql.REFRESHED_FACT_TABLE
    refreshed_df = warehouse.refresh_fact_table(spark, odd_dir, outputs.folder)
    assert_matches_sql(refreshed_df, connection, expected)
    replayed_df = streams.stream_ingest_rating_files(spark, odd_dir, outputs.folder)
    assert_matches_sql(
        replayed_df, connection, f"SELECT * EXCLUDE (refreshed) FROM ({expected})"
    )


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (warehouse.upsert_ratings, "latest_ratings"),
        (warehouse.refresh_fact_table, "facts"),
    ],
    ids=["ratings", "facts"],
)
def test_single_key_update_rewrites_only_affected_file(spark, tmp_path, job, name):
    base_tables = {"ratings": [(i, i, 3.0, 1) for i in range(200)]}
    outputs = Outputs(spark, str(tmp_path / "out"))
    table = outputs.table(name)
    job(spark, small_tables.write(tmp_path, **base_tables), outputs.folder)
    table.replace(table.read().repartition(4, "item_id"))
    files_before = table.data_files().keys()

    changes = {
        "rating_feed": [make_event(1, 7, 7, 5.0, 2)],
        "movie_lines": [("a.dat", 1, "7::New::X")],
    }
    for _ in range(2):
        job(
            spark,
            small_tables.write(tmp_path, **base_tables, **changes),
            outputs.folder,
        )
        assert (
            len(files_before) == 4
            and len(files_before & table.data_files().keys()) == 3
        )
        assert table.last_commit().number == 3 and table.read().count() == 200


def test_late_arriving_event_does_not_overwrite_newer_rating(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    for event in [make_event(9, 1, 1, 2.0, 50), make_event(8, 1, 1, 5.0, 50)]:
        data_dir = small_tables.write(tmp_path, rating_feed=[event])
        merged_df = warehouse.upsert_ratings(spark, data_dir, output_dir)
    assert_same_rows(merged_df, [(1, 1, 2.0, 50, "kept")])


def test_published_leaderboard_is_replaced_in_both_formats(
    spark, odd_dir, empty_dir, tmp_path
):
    outputs = Outputs(spark, str(tmp_path))
    modelling.model_leaderboard(spark, empty_dir, outputs.folder)
    leaderboard_df = modelling.model_leaderboard(spark, odd_dir, outputs.folder)

    assert_readable_as_parquet(spark, f"{tmp_path}/leaderboard", leaderboard_df)
    csv_df = spark.read.csv(
        f"{tmp_path}/leaderboard_csv", leaderboard_df.schema, header=True
    )
    assert_same_rows(csv_df, leaderboard_df, tolerance=0)
    (csv_file,) = tmp_path.glob("leaderboard_csv/*.csv")
    assert csv_file.read_text().startswith(
        "step,method,lam,rmse,is_best,meets_target\n1,mean,,"
    )
