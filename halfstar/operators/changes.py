"""Change data capture between table versions, and incrementally maintained aggregates.

Files shared by both versions are never read, and rows copied unchanged from an old file to a new
one cancel out, so the cost scales with the size of the change rather than the size of the table.
Every step is an aggregation, so hot keys are reduced map-side.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, struct, when

from halfstar.operators.lookup import build_keyed_table
from halfstar.operators.merge import find_rows, replace_rows
from halfstar.sources.scratch import freeze
from halfstar.sources.tables import BaseTable, VersionedTable

_SOURCE_VERSION = "source_version"


def diff_versions(
    table: VersionedTable, keys: Sequence[str], since: int, until: int | None = None
) -> DataFrame:
    """Return the `keys` whose row changed between versions. `until` defaults to the current one.

    The table must have one row per key, and null is a valid key. `old` and `new` are structs of the
    non-key columns, or null where a version lacks the key; `change` is 'inserted', 'updated' or
    'deleted'. Version 0 is the empty table. Later commits do not invalidate the result.
    """
    removed, added = table.read_difference(since, until)
    values = struct(*added.drop(*keys).columns)
    combined = removed.select(*keys, values.alias("old")).unionByName(
        added.select(*keys, values.alias("new")), allowMissingColumns=True
    )
    paired = combined.groupBy(*keys).agg(
        F.max("old").alias("old"), F.max("new").alias("new")
    )
    change_type = when(isnull("old"), "inserted").when(isnull("new"), "deleted")
    return paired.filter("NOT old <=> new").withColumn(
        "change", change_type.otherwise("updated")
    )


def sync_aggregates(
    source: VersionedTable,
    target: BaseTable,
    keys: Sequence[str],
    measures: Mapping[str, str],
) -> DataFrame:
    """Incrementally update `target` to the current sums of `source` by `keys`, and return it.

    `target` holds the row count `n` and the sum of each SQL expression in `measures`, treating null
    as 0. Measures must sum without rounding error, as integers and half stars do. Rows removed from
    `source`, including by a rollback, are subtracted, and keys with no remaining rows are deleted.

    The sums and their source version are committed atomically, so an interrupted or repeated run
    never double-counts. If that version has expired, the sums are fully recomputed.
    """
    target.resume()
    since = get_source_version(target)
    until = source.last_commit().number
    measures = {"n": "1L", **measures}

    def select_signed_measures(rows: DataFrame, sign: int) -> DataFrame:
        exprs = (
            f"{sign} * coalesce({measure}, 0) AS {name}"
            for name, measure in measures.items()
        )
        return rows.selectExpr(*keys, *exprs)

    def sum_by_key(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in measures))

    if since not in source.versions():
        sums = freeze(sum_by_key(select_signed_measures(source.read(version=until), 1)))
        return target.replace(sums, batches={_SOURCE_VERSION: until}, cluster_by=keys)
    if since != until:
        removed, added = source.read_difference(since, until)
        deltas = sum_by_key(
            select_signed_measures(removed, -1).union(select_signed_measures(added, 1))
        )
        changed = build_keyed_table(
            deltas.filter(" OR ".join(f"{name} != 0" for name in measures)), *keys
        )
        sums = freeze(
            sum_by_key(find_rows(target, changed).unionByName(changed.frame)).filter(
                "n > 0"
            )
        )
        replace_rows(target, changed, sums, {_SOURCE_VERSION: until})
    return target.read()


def get_source_version(target: BaseTable) -> int:
    """Return the source version recorded for `target`'s sums, or 0 if it was never written."""
    return target.last_commit().batches.get(_SOURCE_VERSION, 0)
