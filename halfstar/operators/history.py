"""Point-in-time history features and peak rating counts over sliding windows.

A sliding window count is the difference of two running totals: ratings that have entered the
window and ratings that have expired from it. This avoids a self-join.

History features are added with one shuffle of the ratings per level (user, item and global). Hot
keys are partitioned into time periods, and a small lookup table holds the totals of prior periods.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, lag, lit, nullif, zeroifnull

from halfstar.concurrency import run_concurrently, shuffle_partitions
from halfstar.functions import wide
from halfstar.operators.lookup import KeyedTable, attach, build_keyed_table
from halfstar.operators.running import totals_before
from halfstar.operators.skew import Salts

RECENT_SECONDS = 30 * 86_400

_PERIODS_PER_PARTITION = 4
# Each row's contribution to the running totals. `_leaves` marks an expiry from the recent window.
_TERMS = {
    "_n": "int(NOT _leaves)",
    "_total": "coalesce(rating, 0)",
    "_n_left": "int(_leaves)",
}
_MEAN = "try_divide(_total, _n)"


def with_history(ratings: DataFrame, recent_seconds: int = RECENT_SECONDS) -> DataFrame:
    """Add the count and mean of earlier ratings: globally, per movie and per user.

    Also adds the movie's rating count over the preceding `recent_seconds` (inclusive) and the
    timestamp of the user's previous rating. Only strictly earlier timestamps count. Ratings with a
    null timestamp have no history and are excluded from the history of other ratings.
    """
    bounds, df = _period_boundaries(ratings), ratings.withColumn("_leaves", lit(False))
    expiries = ratings.selectExpr(
        "item_id", f"try_add(ts, {recent_seconds}L) ts", "true _leaves"
    )

    def with_expiries(events: DataFrame) -> DataFrame:
        return events.unionByName(
            expiries.filter("ts IS NOT NULL"), allowMissingColumns=True
        )

    user_totals, item_totals, global_totals = run_concurrently(
        ratings.sparkSession,
        lambda: _prior_period_totals(df, ["user_id"], bounds),
        lambda: _prior_period_totals(with_expiries(df), ["item_id"], bounds),
        lambda: _prior_period_totals(df, [], bounds),
    )
    global_cols = {"n_past": "_n", "past_mean": _MEAN}
    item_cols = {
        "n_item_past": "_n",
        "item_mean": _MEAN,
        "n_item_recent": "_n - _n_left",
    }
    user_cols = {"n_user_past": "_n", "user_mean": _MEAN, "user_last_ts": "_last"}
    df = _with_history_features(df, user_totals, bounds, user_cols)
    df = _with_history_features(
        with_expiries(df), item_totals, bounds, item_cols
    ).filter("NOT _leaves")
    df = _with_history_features(df, global_totals, bounds, global_cols)
    return df.select(*ratings.columns, *global_cols, *item_cols, *user_cols)


def peak_counts(ratings: DataFrame, key: str, seconds: int) -> DataFrame:
    """Return the `peak` rating count per `key` in any window of `seconds`, ignoring null `ts`."""
    counts = _aggregate_by_second(ratings, [key], leave_after=seconds)
    changes = counts.selectExpr(key, "ts", "n - n_left AS change")
    running = totals_before(changes, [key], "ts", {"change": "sum"})
    return running.groupBy(key).agg(expr("max(change_before + change) AS peak"))


def _aggregate_by_second(
    ratings: DataFrame, keys: Sequence[str], leave_after: int
) -> DataFrame:
    """Count new ratings (`n`) and those `leave_after` seconds old (`n_left`) per key and `ts`."""
    stack_sql = (
        f"stack(2, ts, 1L, 0L, try_add(ts, {leave_after}L), 0L, 1L) AS (ts, n, n_left)"
    )
    events = ratings.selectExpr(*keys, stack_sql).filter("ts IS NOT NULL")
    return events.groupBy(*keys, "ts").agg(
        *(F.sum(c).alias(c) for c in ("n", "n_left"))
    )


def _period_boundaries(ratings: DataFrame) -> list[int]:
    """Return approximate `ts` quantiles as period boundaries. They only affect partitioning."""
    n = shuffle_partitions(ratings.sparkSession) * _PERIODS_PER_PARTITION
    quantiles = wide.doubles(i / n for i in range(1, n))
    (bounds,) = ratings.selectExpr(
        f"percentile_approx(ts, {quantiles}, {4 * n})"
    ).first()
    return sorted(set(bounds or [0]))


def _with_period(df: DataFrame, bounds: Sequence[int]) -> DataFrame:
    """Add `_period` by binary search. It is odd if `ts` equals a boundary and -1 if `ts` is null."""
    result = df.selectExpr(
        "*", f"{wide.array(f'{b}L' for b in bounds)} AS _edges", "0 AS _below"
    )
    for power in reversed(range(len(bounds).bit_length())):
        step = f"IF(get(_edges, _below + {2**power - 1}) < ts, _below + {2**power}, _below)"
        result = result.withColumn("_below", expr(step))
    period = "IF(ts IS NULL, -1, 2 * _below + int(get(_edges, _below) <=> ts))"
    return result.withColumn("_period", expr(period)).drop("_edges", "_below")


def _prior_period_totals(
    df: DataFrame, keys: Sequence[str], bounds: Sequence[int]
) -> KeyedTable:
    """Return the totals and latest timestamp of all prior periods, per hot key and period."""
    if keys:
        salts = Salts.sample(df, keys)
        df = df.filter("false") if salts.busy is None else salts.set_apart(df)[0]
    sums = (expr(f"sum({term}) AS {name}") for name, term in _TERMS.items())
    periods = _with_period(df.filter("ts IS NOT NULL"), bounds).groupBy(
        *keys, "_period"
    )
    prior_window = Window.partitionBy(*keys).orderBy("_period")
    prior_window = prior_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_totals = periods.agg(*sums, F.max("ts").alias("_last")).select(
        *keys,
        "_period",
        *(zeroifnull(F.sum(name).over(prior_window)).alias(name) for name in _TERMS),
        F.max("_last").over(prior_window).alias("_last"),
    )
    return build_keyed_table(prior_totals, *keys, "_period")


def _with_history_features(
    df: DataFrame,
    prior_totals: KeyedTable,
    bounds: Sequence[int],
    features: dict[str, str],
) -> DataFrame:
    """Add `features`: SQL expressions over the totals and `_last` time of a key's earlier rows.

    Rows in an odd period share one timestamp and so are independent of each other. They can be
    salted across any number of tasks.
    """
    row_hash = "xxhash64(user_id, item_id, spark_partition_id())"
    salt = f"IF(_period % 2 = 0, 0, pmod({row_hash}, {shuffle_partitions(df.sparkSession)}))"
    salted = (
        attach(_with_period(df, bounds), prior_totals)
        .withColumn("_period", expr("IF(_n IS NULL AND ts IS NOT NULL, 0, _period)"))
        .withColumn("_lane", expr(salt))
    )
    window = Window.partitionBy(*prior_totals.keys, "_lane").orderBy("ts")
    cumulative = window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same_ts = window.rangeBetween(Window.currentRow, Window.currentRow)
    sums = {name: F.sum(expr(term)) for name, term in _TERMS.items()}
    history = {
        n: zeroifnull(n) + s.over(cumulative) - s.over(same_ts) for n, s in sums.items()
    }
    history["_last"] = greatest(
        "_last", F.max(nullif("_previous", "ts")).over(cumulative)
    )
    result = salted.withColumn("_previous", lag("ts").over(window)).withColumns(history)
    return result.select(
        *df.columns, *(expr(sql).alias(name) for name, sql in features.items())
    )
