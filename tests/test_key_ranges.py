"""Merges and feed views prune files by key range and preserve the table's clustering."""

import json
import random
from itertools import pairwise

import pytest
from pyspark.sql.functions import count, spark_partition_id

from halfstar.operators import merge
from halfstar.operators.facts import build_numbered_facts, build_numbered_catalog
from halfstar.operators.lookup import build_keyed_table
from halfstar.sources import key_ranges
from halfstar.sources.dataset import SCHEMAS, stream_input
from halfstar.sources.tables import Outputs, Table
from halfstar.streaming import feed
from tests import small_tables
from tests.support import assert_same_rows, files_opened, get_physical_plan, settings

SCHEMA = "key bigint, value bigint"


@pytest.fixture(scope="module")
def session(spark):
    """Return a session in which a clustered table starts with 32 files."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture
def table(session, tmp_path) -> Table:
    return Table(session, str(tmp_path / "table"))


def replace_keys(table: Table, keys: list, rows: list[tuple]) -> None:
    changed_keys_df = table.spark.createDataFrame(
        [(key,) for key in keys], "key bigint"
    ).coalesce(1)
    updates_df = table.spark.createDataFrame(rows, SCHEMA).coalesce(1).checkpoint()
    merge.replace_rows(table, build_keyed_table(changed_keys_df, "key"), updates_df)


def assert_ranges_do_not_overlap(table: Table) -> None:
    ranges = sorted(
        [json.loads(bound).get("key", -(2**63)) for bound in (file.low, file.high)]
        for file in table.last_commit().ranged_files(["key"])
    )
    assert all(high <= low for (_, high), (low, _) in pairwise(ranges))


def test_batches_of_ten_keys_read_and_rewrite_at_most_ten_of_32_files(
    table, monkeypatch
):
    monkeypatch.setattr(key_ranges, "FILE_ROWS", 100)
    rng, expected = random.Random(1), dict.fromkeys(range(0, 6400, 2), 0)
    df = table.spark.range(0, 6400, 2).selectExpr("id AS key", "0L AS value")
    table.replace(df, cluster_by=["key"])
    assert len(table.data_files()) == 32
    for batch in range(1, 4):
        keys = [None, 6400 + batch, *rng.sample(range(6400), 8)]
        files_before = table.data_files().keys()
        with files_opened(table) as opened:
            replace_keys(table, keys, [(key, batch) for key in keys[:8]])
        expected = {key: value for key, value in expected.items() if key not in keys}
        expected |= dict.fromkeys(keys[:8], batch)
        assert len(opened) <= 10 and files_before - table.data_files().keys() == opened
        assert_ranges_do_not_overlap(table)
    assert_same_rows(table.spark.read.parquet(table.path), expected.items())


def test_oversized_file_is_split_and_hot_key_spans_files(table, monkeypatch):
    monkeypatch.setattr(key_ranges, "FILE_ROWS", 100)
    df = table.spark.range(3000).selectExpr(
        "IF(id % 3 = 0, 1500, id) AS key", "id AS value"
    )
    table.replace(df, cluster_by=["key"])
    new_rows = [(key, -1) for key in range(5000, 6000)] + [
        (1500, -i) for i in range(700)
    ]
    replace_keys(table, sorted({key for key, _ in new_rows}), new_rows)

    assert max(file.n_rows for file in table.data_files().values()) <= 250
    assert_ranges_do_not_overlap(table)
    assert_same_rows(table.read(), [(i, i) for i in range(3000) if i % 3] + new_rows)


def test_appended_files_are_scanned_but_excluded_from_key_ranges(table):
    table.replace(
        table.spark.range(320).selectExpr("id AS key", "0L AS value"),
        cluster_by=["key"],
    )
    table.append(table.spark.createDataFrame([(5, 1), (300, 1)], SCHEMA).coalesce(1))
    table.append(table.spark.createDataFrame([(6, 1), (301, 1)], SCHEMA).coalesce(1))
    files_before = table.data_files().keys()
    replace_keys(table, [5], [(5, 2)])

    assert len(files_before - table.data_files().keys()) == 2
    assert_ranges_do_not_overlap(table)
    expected = [(key, 0) for key in range(320) if key != 5]
    assert_same_rows(table.read(), [*expected, (5, 2), (6, 1), (300, 1), (301, 1)])


def test_refresh_opens_only_files_containing_updated_movies(table):
    spark = table.spark
    ratings = spark.range(3200).selectExpr(
        "id user_id", "id item_id", "3D rating", "id ts"
    )
    empty_catalog = build_numbered_catalog(spark.createDataFrame([], SCHEMAS["movies"]))
    table.replace(build_numbered_facts(ratings, empty_catalog), cluster_by=["item_id"])
    movies = spark.createDataFrame(
        [(7, "A", "X|Y"), (3000, "B", "X")], SCHEMAS["movies"]
    )
    with files_opened(table) as opened:
        merge.refresh_facts(table, movies)
    assert len(opened) == 2 and table.read().count() == 3201


def test_small_feed_batch_skips_most_view_files(spark, tmp_path):
    view = feed.LatestRatings(Outputs(spark, str(tmp_path / "out")))
    data_dir = str(tmp_path)
    (feed_dir := tmp_path / "rating_feed.parquet").mkdir()
    first_batch = [small_tables.make_event(i, i, 1, 3.0, 1) for i in range(3200)]
    small_tables.write_file(feed_dir / "0.parquet", "rating_feed", first_batch)
    view.catch_up(stream_input(spark, data_dir, "rating_feed"))
    for table in (view.table, view.sums):
        partitioned = key_ranges.RangePartitioned(
            table.read().repartitionByRange(32, *merge.PAIR_KEYS), merge.PAIR_KEYS
        )
        table.rewrite(table.data_files(), clustered=partitioned)

    second_batch = [
        small_tables.make_event(4000 + i, 300 * i, 1, 5.0, 2) for i in range(10)
    ]
    small_tables.write_file(feed_dir / "1.parquet", "rating_feed", second_batch)
    with files_opened(view.table) as view_files, files_opened(view.sums) as sums_files:
        view.start(stream_input(spark, data_dir, "rating_feed")).awaitTermination()
    assert len(view_files) == len(sums_files) == 10
    assert_same_rows(
        view.read().groupBy("rating", "n_events").count(), [(3, 1, 3190), (5, 2, 10)]
    )


def test_clustering_spreads_hot_key_with_smallint_tie_breaker(spark):
    df = spark.range(20_000, numPartitions=2).selectExpr("7L AS key", "id AS value")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partitioned_df = key_ranges.partition_by_key_range(df, ["key"]).rows
        sizes = (
            partitioned_df.groupBy(spark_partition_id().alias("file"))
            .agg(count("value"))
            .collect()
        )
    assert len(sizes) == 8 and max(size for _, size in sizes) < 20_000 / 4
    assert "as smallint) AS _tie" in get_physical_plan(partitioned_df)
