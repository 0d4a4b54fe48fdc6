"""End-to-end tests for the zip archive analysis pipeline and the CLI."""

import random
from pathlib import Path

import pytest

from halfstar import cli
from halfstar.operators.profile import PROFILE_TABLES
from halfstar.plans.analysis import SPLIT_TABLES, analyse_archive_folder
from halfstar.plans.ingestion import INGESTED_TABLES
from halfstar.sources.archives import fingerprint, list_archives
from halfstar.sources.tables import Outputs
from tests.small_tables import make_zip
from tests.support import assert_same_rows

EARLY_TABLES = (*INGESTED_TABLES, *SPLIT_TABLES, *PROFILE_TABLES)


def add_synthetic_export(directory: Path, volume: int) -> None:
    """Write a synthetic zip export with 100 ratings and two movies."""
    randint = random.Random(volume).randint
    ratings = [
        f"{randint(1, 9)}::{randint(0, 5)}::{randint(1, 10) / 2}::{ts}"
        for ts in range(100)
    ]
    movies = [
        f"{i}::Film {i} (19{i}5)::Drama|Kind {i % 3}"
        for i in (2 * volume, 2 * volume + 1)
    ]
    content = make_zip(
        ("ratings.dat", "\n".join(ratings)), ("movies.dat", "\n".join(movies))
    )
    (directory / f"volume-{volume}.zip").write_bytes(content)


@pytest.fixture
def archive_dir(tmp_path) -> Path:
    directory = tmp_path / "downloads"
    directory.mkdir()
    add_synthetic_export(directory, 0)
    add_synthetic_export(directory, 1)
    return directory


def test_new_archives_trigger_recomputation(spark, archive_dir, tmp_path, capsys):
    outputs = Outputs(spark, str(tmp_path / "out"))
    command = ["analyse", str(archive_dir), outputs.folder, "--whole-genres"]
    cli.main(command)
    add_synthetic_export(archive_dir, 2)
    cli.main(command)

    assert "item_user_genre_year" in capsys.readouterr().out
    row = outputs.table("leaderboard").read().first()
    assert row.n_train + row.n_validation == 300


def test_zero_byte_archive_changes_fingerprint(spark, archive_dir):
    before = fingerprint(list_archives(spark, str(archive_dir)))
    (archive_dir / "volume-2.zip").touch()
    assert fingerprint(list_archives(spark, str(archive_dir))) != before


def test_cli_lists_jobs(capsys):
    cli.main(["list"])
    job_names = [line.split(":")[0] for line in capsys.readouterr().out.splitlines()]
    assert {"model_leaderboard", "stream_daily_rmse"} <= set(job_names)
    assert not {"read_input", "load_stored_archives", "history_model"} & set(job_names)


def test_cli_saves_result_of_job_without_output_tables(spark, odd_dir, tmp_path):
    cli.main(["run", "decade_stats", odd_dir, str(tmp_path)])
    actual = Outputs(spark, str(tmp_path)).table("decade_stats").read()
    assert_same_rows(actual, cli.jobs()["decade_stats"](spark, odd_dir))
