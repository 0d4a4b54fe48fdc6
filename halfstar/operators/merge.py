"""Upserts of new ratings and catalogue records into stored tables.

Deduplication uses aggregates rather than windows, so keys with many duplicates are reduced
map-side. All merges are idempotent. Target tables are clustered by key, so a merge reads and
rewrites only the files whose key ranges cover the incoming keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct, when

from halfstar.operators.facts import (
    RATING_COLUMNS,
    build_numbered_facts,
    build_numbered_catalog,
)
from halfstar.operators.lookup import (
    KeyedTable,
    attach_sparse,
    semi_join,
    build_keyed_table,
    anti_join,
)
from halfstar.sources.delimited import parse_movies
from halfstar.sources.key_ranges import partition_by_key_range, find_covering_files
from halfstar.sources.scratch import freeze
from halfstar.sources.tables import BaseTable, Batches, Schema

PAIR_KEYS = ["user_id", "item_id"]
# Deduplication keeps the greatest row per user and movie by these columns; nulls sort lowest.
_PRECEDENCE = ("ts", "event_id", "rating")


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating per user and movie. `event_id` is null if the input lacks it."""
    if "event_id" not in ratings.columns:
        ratings = ratings.withColumn("event_id", lit(None).cast("bigint"))
    latest = ratings.groupBy(*PAIR_KEYS).agg(
        F.max(struct(*_PRECEDENCE)).alias("winner")
    )
    return latest.select(*PAIR_KEYS, "winner.rating", "winner.ts", "winner.event_id")


def upsert_events(table: BaseTable, events: DataFrame) -> DataFrame:
    """Upsert `events` into a `latest_ratings` table and return all rows with their `outcome`."""
    changes = apply_events(table, events)
    return attach_sparse(table.read(), changes.select("outcome")).fillna(
        {"outcome": "kept"}
    )


def apply_events(table: BaseTable, events: DataFrame) -> KeyedTable:
    """Upsert `events` into a `latest_ratings` table and return the changed rows with `outcome`."""
    table.resume()
    new = build_keyed_table(latest_ratings(events), *PAIR_KEYS)
    precedence = struct(*_PRECEDENCE)
    stored = find_rows(table, new)
    old = stored.select(*PAIR_KEYS, precedence.alias("old"))
    upserts = new.frame.join(old, PAIR_KEYS, "left").filter(
        isnull("old") | (precedence > old.old)
    )
    outcome = when(isnull("old"), "inserted").otherwise("updated").alias("outcome")
    changes = build_keyed_table(upserts.select(*stored.columns, outcome), *PAIR_KEYS)
    replace_rows(table, changes, changes.frame.drop("outcome"))
    return changes


def latest_movies(lines: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Parse `lines` and return the latest valid record per movie, by the `order_by` columns."""
    return (
        parse_movies(lines)
        .filter("item_id IS NOT NULL")
        .groupBy("item_id")
        .agg(F.max(struct(*order_by, "title", "genres")).alias("last"))
        .select("item_id", "last.title", "last.genres")
    )


def merge_catalog(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the `stored` movies with `incoming` upserted, each with its `outcome`."""
    old = stored.select("item_id", struct("title", "genres").alias("old"))
    new = incoming.select("item_id", struct("title", "genres").alias("new"))
    outcome = (
        when(col("old").isNull(), "inserted")
        .when(expr("new IS NULL OR new <=> old"), "kept")
        .otherwise("updated")
    )
    return (
        old.join(new, "item_id", "full")
        .select(
            "item_id", coalesce("new", "old").alias("entry"), outcome.alias("outcome")
        )
        .select("item_id", "entry.title", "entry.genres", "outcome")
    )


def refresh_facts(table: BaseTable, movies: DataFrame) -> KeyedTable:
    """Rebuild the rows of a stored fact table that are out of sync with their entry in `movies`.

    Returns the keys of the rebuilt movies. Stale rows are detected in and rebuilt from the table
    itself, so the result doesn't depend on how it was loaded or where a previous job stopped.
    """
    table.resume()
    catalog = build_numbered_catalog(movies)
    facts = _read_candidate_files(table, catalog)
    catalog_cols = catalog.frame.columns
    actual = freeze(
        facts.groupBy(*catalog_cols).count().join(movies, "item_id", "left_semi")
    )
    n_ratings = (
        actual.filter("genre_no = 1")
        .groupBy("item_id")
        .agg(F.sum("count").alias("count"))
    )
    expected = catalog.frame.join(n_ratings, "item_id")
    differences = actual.exceptAll(expected).union(expected.exceptAll(actual))
    stale = build_keyed_table(differences.select("item_id").distinct(), "item_id")
    ratings = find_rows(table, stale).filter("genre_no = 1").select(*RATING_COLUMNS)
    replace_rows(table, stale, build_numbered_facts(ratings, catalog))
    return stale


def find_rows(table: BaseTable, keys: KeyedTable, schema: Schema = None) -> DataFrame:
    """Return the rows of `table` that match `keys`, pruning files by key range."""
    return semi_join(_read_candidate_files(table, keys, schema), keys)


def replace_rows(
    table: BaseTable, keys: KeyedTable, rows: DataFrame, batches: Batches = None
) -> None:
    """Atomically replace all rows matching `keys` with `rows`, which must contain only those keys.

    Only files whose recorded range covers or is nearest to a key are read and rewritten; none are
    if `keys` is empty. Files without a range, such as appended ones, have their key columns
    scanned. Their remaining rows are merged into the clustered files only if all of those are
    being rewritten anyway.
    """
    commit = table.resume()
    if commit.number and not keys.n_rows:
        return
    ranged = {file.name: file for file in commit.ranged_files(keys.keys)}
    touched = find_covering_files(
        list(ranged.values()), keys.select().frame, or_nearest=True
    )
    untouched = [ranged[name] for name in ranged.keys() - touched]
    unranged = _find_files_with_keys(
        table, [f.name for f in commit.files if f.name not in ranged], keys
    )

    def read_unmatched(file_names: list[str]) -> DataFrame | None:
        return (
            anti_join(table.read_files(file_names, rows.schema), keys)
            if file_names
            else None
        )

    to_merge, to_copy = (touched, unranged) if untouched else (touched + unranged, [])
    merged = rows.unionByName(read_unmatched(to_merge)) if to_merge else rows
    table.rewrite(
        touched + unranged,
        read_unmatched(to_copy),
        partition_by_key_range(merged, keys.keys, untouched),
        batches,
    )


def _read_candidate_files(
    table: BaseTable, keys: KeyedTable, schema: Schema = None
) -> DataFrame:
    """Read all rows from the files that may contain any of `keys`."""
    commit = table.last_commit()
    ranged = commit.ranged_files(keys.keys)
    unranged = sorted(
        {file.name for file in commit.files} - {file.name for file in ranged}
    )
    return table.read_files(
        [*find_covering_files(ranged, keys.select().frame), *unranged], schema
    )


def _find_files_with_keys(
    table: BaseTable, file_names: list[str], keys: KeyedTable
) -> list[str]:
    """Return the subset of `file_names` that contain a row matching `keys`."""
    if not file_names:
        return []
    rows = table.read_files(file_names).select(
        *keys.keys, expr("_metadata.file_name AS _file")
    )
    return [
        name for (name,) in semi_join(rows, keys).select("_file").distinct().collect()
    ]
