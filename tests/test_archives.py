"""Tests for zip extraction, auditing and ingestion against an in-memory reference reader."""

import contextlib
import io
import re
import zipfile
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.plans import analysis, ingestion
from halfstar.plans.ingestion_sql import ACCEPTED_RATINGS, PARSED_MOVIE_LINES
from halfstar.plans.inputs_sql import LEADERBOARD, SPLIT
from halfstar.sources import archives
from halfstar.sources.dataset import read_input
from halfstar.sources.tables import Outputs
from tests import small_tables
from tests.small_tables import LARGEST, SMALLEST, make_zip
from tests.support import assert_matches_sql, assert_same_rows, connect_duckdb

# Synthetic test archives, some deliberately corrupted.
VALID_ZIP = make_zip(
    ("x/ratings.dat", "1::1::4::9\n2::2::3::9\nbad\n"), ("x/movies.dat", "1::Old::A")
)
UNCOMPRESSED_ZIP = make_zip(
    ("ratings.dat", "5::1::1::1"), ("movies.dat", "7::Seven::B"), method=0
)
BAD_NOTES_ZIP = make_zip(
    ("ratings.dat", "6::1::1::1"), ("notes.txt", "Hello"), method=0
)
ARCHIVES = [
    (SMALLEST, "first.zip", make_zip(("movies.dat", "2::Oldest::A"))),
    (-3, "negative.zip", make_zip(("movies.dat", "2::Less Old::A"))),
    (1, "a.zip", VALID_ZIP),
    (2, "a.zip", VALID_ZIP[:-30]),
    (3, "../again.zip", VALID_ZIP),
    (4, "null.zip", None),
    (5, "empty.zip", b""),
    (6, "page.zip", b"<html>not found</html>"),
    (7, "page.zip", b"<html>not found</html>"),
    (8, "checksum.zip", UNCOMPRESSED_ZIP.replace(b"Seven", b"Eight")),
    (9, "notes.zip", BAD_NOTES_ZIP.replace(b"Hello", b"Jello")),
    (
        10,
        "ends.zip",
        make_zip(("ratings.dat", "3::1::2::1\r\n\r3::2::2::1\n\n\x0b\u2028\r")),
    ),
    (
        11,
        "bytes.zip",
        make_zip(("movies.dat", b"\xef\xbb\xbf3::A\n1::Caf\xe9 (1999)::\xf0\x9f")),
    ),
    (
        12,
        "twice.zip",
        make_zip(("ratings.dat", "8::8::1::1"), ("ratings.dat", "9::9::1::1")),
    ),
    (
        13,
        "others.zip",
        make_zip(("old_ratings.dat", "1::1::1::1"), ("ratings.dat/", "")),
    ),
    (14, "nothing.zip", make_zip(("ratings.dat", ""))),
    (
        LARGEST,
        "last.zip",
        make_zip(("b/movies.dat", "9::B::B"), ("a/movies.dat", "\n9::A::A")),
    ),
]


def read_archive_members(content: bytes | None) -> dict[str, list[str]] | None:
    """Return the lines of each data member by path, or None if the archive is corrupt."""
    with contextlib.suppress(zipfile.BadZipFile):
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        return {
            path: [
                line.decode(errors="replace")
                for line in archive.read(path).splitlines()
            ]
            for path in archive.namelist()
            if re.fullmatch(r"(.*/)?(ratings|movies)\.dat", path)
        }
    return None


def stored_archives(data_dir: str) -> list[tuple]:
    rows = pq.read_table(Path(data_dir) / "rating_archives.parquet").to_pylist()
    return sorted(tuple(row.values()) for row in rows)


def all_lines(data_dir: str) -> list[tuple]:
    return sorted(
        (archive_id, member, line_no, line)
        for archive_id, _, content in stored_archives(data_dir)
        for member, lines in (read_archive_members(content) or {}).items()
        for line_no, line in enumerate(lines, 1)
    )


def ingested_database(data_dir: str, staging_dir: Path):
    """Return a DuckDB connection with `ratings` and `movies` parsed from archive lines in SQL."""
    lines = {
        table: [
            ("", i, row[3])
            for i, row in enumerate(all_lines(data_dir))
            if name in row[1]
        ]
        for table, name in [
            ("rating_lines", "ratings.dat"),
            ("movie_lines", "movies.dat"),
        ]
    }
    connection = connect_duckdb(small_tables.write(staging_dir, **lines))
    connection.execute(f"""
        CREATE OR REPLACE TABLE ratings AS {ACCEPTED_RATINGS};
        CREATE OR REPLACE TABLE movies AS
            SELECT item_id, arg_max(title, line_no) AS title, arg_max(genres, line_no) AS genres
            FROM ({PARSED_MOVIE_LINES}) WHERE item_id IS NOT NULL GROUP BY item_id""")
    return connection


@pytest.fixture(scope="module")
def damaged_dir(tmp_path_factory) -> str:
    return small_tables.write(
        tmp_path_factory.mktemp("archives"), rating_archives=ARCHIVES
    )


@pytest.fixture(params=["sample_dir", "damaged_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_member_lines_match_reference(spark, data_dir):
    assert_same_rows(
        ingestion.archive_member_lines(spark, data_dir), all_lines(data_dir)
    )


@pytest.mark.parametrize("block_chars", [1, 11])
def test_lines_do_not_depend_on_block_size(spark, damaged_dir, block_chars):
    archives_df = read_input(spark, damaged_dir, "rating_archives").drop("file_name")
    lines = archives.explode_member_lines(archives.unpack(archives_df, block_chars))
    assert_same_rows(lines, all_lines(damaged_dir))


def test_audit_matches_reference(spark, data_dir):
    all_archives = stored_archives(data_dir)
    valid_archives = [
        row for row in all_archives if read_archive_members(row[2]) is not None
    ]
    expected = []
    for archive_id, name, content in all_archives:
        members = read_archive_members(content)
        if members is None:
            has_no_valid_copy = all(name != row[1] for row in valid_archives)
            expected.append(
                (archive_id, name, True, None, None, None, has_no_valid_copy)
            )
            continue
        counts = [
            sum(len(lines) for path, lines in members.items() if path.endswith(member))
            for member in ("ratings.dat", "movies.dat")
        ]
        duplicate_ids = [
            row[0]
            for row in valid_archives
            if row[2] == content and row[0] < archive_id
        ]
        expected.append(
            (archive_id, name, False, *counts, min(duplicate_ids, default=None), False)
        )
    assert_same_rows(ingestion.archive_audit(spark, data_dir), expected)


def test_ingest_accounts_for_every_line_and_archive(spark, data_dir, tmp_path):
    outputs = Outputs(spark, str(tmp_path / "out"))
    connection = ingested_database(data_dir, tmp_path)
    ingestion.ingest_archives(spark, data_dir, outputs.folder)
    rerun = ingestion.ingest_archives(spark, data_dir, outputs.folder)

    assert_matches_sql(
        rerun, connection, "FROM ratings LEFT JOIN movies USING (item_id)"
    )
    assert_matches_sql(
        spark.read.parquet(f"{outputs.folder}/ratings"), connection, "FROM ratings"
    )
    assert_matches_sql(outputs.table("movies").read(), connection, "FROM movies")
    n_lines = len(connection.sql("FROM rating_lines"))
    assert (
        rerun.count() + outputs.table("rejected_rating_lines").read().count() == n_lines
    )
    corrupt = [
        row[:2]
        for row in stored_archives(data_dir)
        if read_archive_members(row[2]) is None
    ]
    assert_same_rows(outputs.table("damaged_archives").read().drop("problem"), corrupt)


def test_leaderboard_from_archives(spark, data_dir, tmp_path):
    reference_sql = f"""
        WITH {SPLIT}, {LEADERBOARD}
        SELECT step, method, lam, n_train, n_validation, rmse, is_best FROM leaderboard"""
    leaderboard = analysis.archives_to_leaderboard(spark, data_dir)
    assert_matches_sql(
        leaderboard, ingested_database(data_dir, tmp_path), reference_sql
    )


def test_reads_archives_with_special_characters_in_paths(spark, tmp_path):
    archive_dir = tmp_path / "new downloads"
    archive_dir.mkdir()
    contents = {"a b.zip": VALID_ZIP, "a+%20.zip": b"", "readme.txt": b"Not an archive"}
    for name, content in contents.items():
        (archive_dir / name).write_bytes(content)
    actual = archives.read_archives(spark, str(archive_dir))
    assert_same_rows(actual, [("a b.zip", VALID_ZIP), ("a+%20.zip", None)])


def unpack_blocks(content: bytes, max_buffer_bytes: int) -> list[dict]:
    with mock.patch.object(archives, "HELD_BYTES", max_buffer_bytes):
        return list(archives._iter_archive_blocks(content, archives.BLOCK_CHARS))


def test_buffered_archive_is_decompressed_once():
    spy = mock.create_autospec(zipfile.ZipFile.open, side_effect=zipfile.ZipFile.open)
    with mock.patch.object(zipfile.ZipFile, "open", spy):
        unpack_blocks(VALID_ZIP, archives.HELD_BYTES)
    assert [call.args[1] for call in spy.call_args_list] == [
        "x/ratings.dat",
        "x/movies.dat",
    ]


def test_streamed_and_buffered_archives_yield_same_blocks():
    for *_, content in ARCHIVES:
        assert unpack_blocks(content or b"", 0) == unpack_blocks(
            content or b"", archives.HELD_BYTES
        )


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(
    method=st.sampled_from(
        [0, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA]
    ),
    changes=st.lists(
        st.tuples(st.integers(0, 400), st.integers(0, 255)), min_size=1, max_size=4
    ),
)
def test_corrupt_bytes_do_not_raise(method, changes):
    content = bytearray(make_zip(("x/ratings.dat", "1::2::3::4\n" * 9), method=method))
    for position, value in changes:
        content[position % len(content)] = value
    status, *blocks = archives._iter_archive_blocks(
        bytes(content), archives.BLOCK_CHARS
    )
    assert status["problem"] is None or not blocks
    streamed_status, *streamed_blocks = unpack_blocks(bytes(content), 0)
    assert streamed_blocks == blocks and bool(streamed_status["problem"]) == bool(
        status["problem"]
    )
