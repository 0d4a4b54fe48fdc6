"""Shared Spark session and test data directory fixtures."""

import os
from pathlib import Path

import pytest

from halfstar.session import build_session
from tests import small_tables


def pytest_collection_modifyitems(items):
    """Run one SQL comparison test first and the rest last.

    The first one starts all the comparisons, so other tests can run while they complete.
    """
    comparison_tests = [item for item in items if "comparisons" in item.fixturenames]
    other_tests = [item for item in items if "comparisons" not in item.fixturenames]
    items[:] = [*comparison_tests[:1], *other_tests, *comparison_tests[1:]]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """A session with automatic broadcast joins disabled and a non-UTC time zone."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return small_tables.write(
        tmp_path_factory.mktemp("odd"), **small_tables.edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return small_tables.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def unanimous_dir(tmp_path_factory) -> str:
    return small_tables.write(
        tmp_path_factory.mktemp("unanimous"), **small_tables.constant_rating_tables()
    )


@pytest.fixture(scope="session")
def rare_genres_dir(tmp_path_factory) -> str:
    return small_tables.write(
        tmp_path_factory.mktemp("rare"), **small_tables.rare_genre_tables()
    )
