"""Rating files are ingested exactly once and each run reads only new data. All data is synthetic."""

import gzip
import os
from pathlib import Path
from unittest.mock import Mock

import pytest

from halfstar import cli
from halfstar.plans import streams, streams_sql
from halfstar.plans.ingestion_sql import REJECTED_RATING_LINES
from halfstar.plans.inputs import Inputs
from halfstar.sources.delimited import read_numbered_lines
from halfstar.sources.tables import Outputs
from halfstar.streaming.rating_files import RatingLoader
from tests import small_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    settings,
    stopping_before_write,
)

LINES = [line for line in small_tables.EDGE_CASE_RATING_LINES if line.isprintable()]
FILES = {"a.dat": LINES[::2], "b [2]+%.dat": LINES[1::2], "c.dat": LINES}


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "rating_files").mkdir()
    return tmp_path / "rating_files"


def write_inbox_files(inbox: Path, files: dict[str, list[str]]) -> None:
    for name, lines in files.items():
        (inbox / name).write_text("".join(f"{line}\r\n" for line in lines), "utf-8")


def corrupt_file(file: Path) -> None:
    """Overwrite a file with invalid bytes, preserving its size and modification time."""
    original_stat = file.stat()
    file.write_bytes(b"\xff" * original_stat.st_size)
    os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


@pytest.mark.parametrize(
    "stopped", ["pending_lines", "rejected_rating_lines", "loaded_lines"]
)
def test_new_and_appended_files_load_exactly_once_across_restart(
    spark, tmp_path, inbox, stopped
):
    input_lines = [
        (name, i, line) for name in FILES for i, line in enumerate(FILES[name], 1)
    ]
    data_dir = small_tables.write(
        tmp_path, rating_lines=input_lines, movies=small_tables.EDGE_CASE_MOVIES
    )
    outputs = Outputs(spark, str(tmp_path / "out"))
    loader = RatingLoader(outputs, Inputs(spark, data_dir).movies)

    write_inbox_files(
        inbox, {name: lines[:5] for name, lines in FILES.items() if name != "c.dat"}
    )
    assert loader.announce(str(inbox), files_per_batch=1) == 2
    with stopping_before_write(outputs.table(stopped), earlier_writes=1):
        loader.catch_up()
    write_inbox_files(inbox, FILES)
    file_stats = streams.stream_rating_folder(
        spark, str(inbox), data_dir, outputs.folder
    )

    connection = connect_duckdb(data_dir)
    assert_matches_sql(file_stats, connection, streams_sql.DELIVERED_FILES)
    assert_matches_sql(loader.facts(), connection, streams_sql.LOADED_FACTS)
    rejected_df = spark.read.parquet(f"{outputs.folder}/rejected_rating_lines")
    assert_matches_sql(rejected_df, connection, REJECTED_RATING_LINES)


def test_rerun_does_not_reopen_ingested_files(spark, tmp_path, inbox):
    small_tables.write_file(tmp_path / "movies.parquet", "movies", [])
    (lines_dir := tmp_path / "rating_lines.parquet").mkdir()

    def write_and_ingest(file_id: int) -> list[int]:
        rows = [
            ("old.dat", line_no, f"{line_no % 7}::1::4::1")
            for line_no in (-1, 0, 63, 64)
        ]
        rows.append((f"{file_id}.dat", 1, f"{file_id}::1::4::1"))
        small_tables.write_file(lines_dir / f"{file_id}.parquet", "rating_lines", rows)
        (inbox / f"{file_id}.dat.gz").write_bytes(
            gzip.compress(b"%d::1::4::1" % (file_id + 1))
        )
        facts = streams.stream_ingest_rating_files(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return sorted(row.user_id for row in facts.collect())

    assert write_and_ingest(10) == [0, 0, 1, 6, 10, 11]
    for file in (*lines_dir.iterdir(), *inbox.iterdir()):
        corrupt_file(file)
    assert write_and_ingest(20) == [0, 0, 1, 6, 10, 11, 20, 21]


def test_partially_written_line_is_deferred_to_a_later_run(spark, empty_dir, inbox):
    loader = RatingLoader(Outputs(spark), Inputs(spark, empty_dir).movies)
    (inbox / "a.dat").write_text("1::1::4::100\n")
    loader.announce(str(inbox))
    (inbox / "a.dat").write_text("1::1::4::100\n2::1::4::2")
    loader.catch_up()
    (inbox / "a.dat").write_text("1::1::4::100\n2::1::4::200\n")
    loader.announce(str(inbox))
    loader.catch_up()
    assert_same_rows(loader.facts().select("user_id", "ts"), [(1, 100), (2, 200)])


def test_partially_written_files_finish_loading_once_stable(
    spark, empty_dir, tmp_path, inbox
):
    def poll_inbox(settle_seconds: float):
        dirs = str(inbox), empty_dir, str(tmp_path / "out")
        return streams.stream_rating_folder(spark, *dirs, settle_seconds=settle_seconds)

    compressed = gzip.compress(b"5::1::4::500\n")
    (inbox / "cut +%.dat").write_text("1::1::4::100\n2::1::4::2")
    (inbox / "whole.dat").write_text("3::1::4::300\n4::1::4::400")
    (inbox / "packed.dat.gz").write_bytes(compressed[:15])
    assert_same_rows(
        poll_inbox(3600), [("cut +%.dat", 1, 1, 0), ("whole.dat", 1, 1, 0)]
    )

    (inbox / "cut +%.dat").write_text("1::1::4::100\n2::1::4::200")
    (inbox / "packed.dat.gz").write_bytes(compressed)
    poll_inbox(0)
    facts = spark.read.parquet(f"{tmp_path}/out/facts")
    assert_same_rows(facts.select("user_id", "ts"), [(i, 100 * i) for i in range(1, 6)])


def test_lines_are_numbered_across_file_splits(spark, inbox):
    files = {
        "long.dat": [f"line {i}" * (i % 3) for i in range(900)],
        "short.dat": ["", "x"],
    }
    write_inbox_files(inbox, files)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        lines = read_numbered_lines(spark, [str(inbox / name) for name in files])
    assert_same_rows(
        lines, [(name, *pair) for name in files for pair in enumerate(files[name], 1)]
    )


def test_directory_is_polled_until_stop_is_signalled(
    spark, empty_dir, tmp_path, inbox, capsys
):
    def fake_wait(seconds: float) -> bool:
        if (inbox / "a.dat").exists():
            return True
        write_inbox_files(inbox, {"a.dat": ["1::1::4::1", "junk"]})
        return False

    dirs = str(inbox), empty_dir, str(tmp_path / "out")
    file_stats = streams.stream_rating_folder(
        spark, *dirs, seconds=60, stop=Mock(wait=fake_wait)
    )
    assert_same_rows(file_stats, [("a.dat", 2, 1, 1)])

    output_files = sorted((tmp_path / "out").rglob("part-*"))
    cli.main(["follow", *dirs])
    assert "a.dat" in capsys.readouterr().out
    assert sorted((tmp_path / "out").rglob("part-*")) == output_files


def test_ingest_raises_when_data_dir_has_no_rating_files(spark, tmp_path):
    small_tables.write_file(tmp_path / "movies.parquet", "movies", [])
    with pytest.raises(FileNotFoundError, match="rating_files"):
        streams.stream_ingest_rating_files(spark, str(tmp_path))
