"""Test helpers for comparing results, querying inputs with DuckDB and simulating job crashes."""

import io
import itertools
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from halfstar.sources.dataset import SCHEMAS
from halfstar.sources.tables import BaseTable

_DUCKDB_TYPES = {"string": "varchar", "int": "integer"}


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection loaded with the input tables found in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE TABLE {name} AS FROM read_parquet(?)", [str(source)]
            )
    return connection


def assert_same_rows(
    actual: DataFrame | Iterable[tuple],
    expected: DataFrame | Iterable[tuple],
    tolerance=1e-9,
) -> None:
    """Assert that rows match in any order, counting duplicates. Floats match within `tolerance`."""
    left = _sorted_rows(actual)
    right = _sorted_rows(expected)
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"
    for row, other in zip(left, right):
        matches = len(row) == len(other) and all(
            _is_close(a, b, tolerance) for a, b in zip(row, other)
        )
        assert matches, f"{row} != {other}"


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that `df` has the same schema and rows as the DuckDB query result."""
    expected = connection.sql(sql)
    columns = [(name, _DUCKDB_TYPES.get(dtype, dtype)) for name, dtype in df.dtypes]
    assert columns == [
        (name, str(t).lower()) for name, t in zip(expected.columns, expected.types)
    ]
    assert_same_rows(df, expected.fetchall())


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_before_write(
    target: BaseTable, earlier_writes: int = 0, step: str = "_write"
) -> Iterator[None]:
    """Inject and expect a crash at method `step` of `target` after `earlier_writes` calls."""
    original_write = getattr(type(target), step)
    attempts = itertools.count()

    def write_or_crash(table: BaseTable, *args):
        if table.path == target.path and next(attempts) >= earlier_writes:
            raise SimulatedCrash(f"Stopped before writing {table.path}")
        return original_write(table, *args)

    with mock.patch.object(type(target), step, write_or_crash):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="Stopped before writing"
        ):
            yield


@contextmanager
def files_opened(target: BaseTable) -> Iterator[set[str]]:
    """Yield a set that records the names of `target`'s pre-existing files as they are scanned."""
    original_scan = BaseTable._scan
    existing_files = target.data_files().keys()
    scanned_files = set()

    def spy_on_scan(table: BaseTable, commit, files, schema):
        if table.path == target.path:
            scanned_files.update(existing_files & {file.name for file in files})
        return original_scan(table, commit, files, schema)

    with mock.patch.object(BaseTable, "_scan", spy_on_scan):
        yield scanned_files


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by `explain`."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def _sorted_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    local_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(
        map(tuple, local_rows), key=lambda row: [_sort_key(value) for value in row]
    )


def _sort_key(value) -> tuple:
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value + 1.234e-11, 6))
    return (0,) if value is None else (1, value)


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            a != a and b != b
        )
    return a == b
