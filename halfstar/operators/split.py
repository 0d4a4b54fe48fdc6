"""An exact, deterministic holdout split, stratified by rating, with cold-start handling.

Each row gets a pseudo-random number, its draw, from a hash of its content and a seed. The rows
with the smallest draws in each stratum are held out. No sort is needed: histogram passes find the
cutoff that fills each stratum's quota, and applying it is a narrow transformation. The result is
independent of row order and partitioning.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    call_function,
    col,
    collect_list,
    concat_ws,
    conv,
    count,
    every,
    expr,
    greatest,
    least,
    lit,
    map_from_entries,
    md5,
    monotonically_increasing_id,
    percentile,
    struct,
    substring,
    when,
)

from halfstar.concurrency import run_concurrently
from halfstar.functions import wide
from halfstar.operators.lookup import KeyedTable, attach_sparse, build_keyed_table
from halfstar.operators.ranking import number_rows
from halfstar.sources.scratch import store

HOLDOUT_FRACTION = 0.1
QUARTILES = (0.25, 0.5, 0.75)
# A row's flags are packed into a signed 64-bit bitmask, one bit per seed.
MAX_SEEDS = 63

# Number of leading hex digits of the hash used as the draw; the rest only break ties.
_DRAW_DIGITS = 8
# Number of buckets each histogram pass divides a stratum's search range into.
_CELLS = 1 << 16
# The first pass searches this many standard deviations on either side of the expected cutoff.
_INITIAL_SEARCH_MARGIN = 4
# Draws don't compress, so they are stored clamped to this margin around the holdout fraction.
_CUTOFF_MARGIN = 0.01


@dataclass(frozen=True)
class Split:
    """A train/validation split in which validation has no unseen users or movies."""

    rest: DataFrame
    held_out: DataFrame

    @property
    def cold(self) -> DataFrame:
        """Held-out rows whose user (`cold_user`) or movie (`cold_item`) is missing from `rest`."""
        return self.held_out.filter("cold_user OR cold_item")

    @property
    def train(self) -> DataFrame:
        """The rows that were not held out, plus the cold-start rows."""
        return self.rest.unionByName(self.cold.select(*self.rest.columns))

    @property
    def validation(self) -> DataFrame:
        """The held-out rows, excluding cold-start rows."""
        return self.held_out.filter("NOT (cold_user OR cold_item)").select(
            *self.rest.columns
        )


class Strata(NamedTuple):
    """Rating cut points, and the size and holdout quota of each non-empty stratum."""

    cut_points: list[float]
    sizes: dict[int, int]
    quotas: dict[int, int]


class _Cutoff(NamedTuple):
    """A stratum's largest held-out draw. `n_taken` of the `n_tied` boundary rows are held out."""

    draw: int
    n_tied: int
    n_taken: int


def split_rows(
    rows: DataFrame, seed: int = 1, fraction: float = HOLDOUT_FRACTION
) -> Split:
    """Hold out `fraction` of the valid ratings or fact rows and flag cold-start rows."""
    return find_cold_rows(draw_holdout(rows, seed, fraction))


def find_cold_rows(drawn: DataFrame) -> Split:
    """Build a `Split` from the output of `draw_holdout`, flagging cold-start rows."""
    columns = drawn.drop("stratum", "held_out").columns
    cold_start_keys = run_concurrently(
        drawn.sparkSession,
        partial(_holdout_only_keys, drawn, "user_id", "cold_user"),
        partial(_holdout_only_keys, drawn, "item_id", "cold_item"),
    )
    held_out = attach_sparse(drawn.filter("held_out"), *cold_start_keys).selectExpr(
        *columns,
        "cold_user IS NOT NULL AS cold_user",
        "cold_item IS NOT NULL AS cold_item",
    )
    return Split(drawn.filter("NOT held_out").select(*columns), store(held_out))


def mark_splits(
    rows: DataFrame, seeds: Sequence[int], fraction: float = HOLDOUT_FRACTION
) -> DataFrame:
    """Compute the `split_rows` assignment for all `seeds` in shared passes over the data.

    Adds a `validates` bitmask, with bit `i` set if the row is in validation for the `i`th seed.
    """
    if not 0 < len(seeds) <= MAX_SEEDS:
        raise ValueError(
            f"Rows are marked for 1 to {MAX_SEEDS} seeds, not {len(seeds)}"
        )
    bitmask = " + ".join(f"IF(_held_out_{i}, {1 << i}L, 0L)" for i in range(len(seeds)))
    flagged = _assign_holdout_flags(rows, seeds, fraction).selectExpr(
        *rows.columns, f"{bitmask} AS validates"
    )

    def build_cold_start_masks(key: str, mask_col: str) -> KeyedTable:
        masks = flagged.groupBy(key).agg(bit_and("validates").alias(mask_col))
        return build_keyed_table(masks.filter(col(mask_col) != 0), key)

    cold_start_keys = run_concurrently(
        rows.sparkSession,
        partial(build_cold_start_masks, "user_id", "_cold_user"),
        partial(build_cold_start_masks, "item_id", "_cold_item"),
    )
    warm_mask = (
        "validates & ~(coalesce(_cold_user, 0) | coalesce(_cold_item, 0)) AS validates"
    )
    held_out = attach_sparse(flagged.filter("validates != 0"), *cold_start_keys)
    return flagged.filter("validates = 0").unionByName(
        held_out.selectExpr(*rows.columns, warm_mask)
    )


def union_with_subset_label(train: DataFrame, validation: DataFrame) -> DataFrame:
    """Union both sets, with a leading `subset` column identifying each row's source."""
    labelled_train = train.select(lit("train").alias("subset"), "*")
    return labelled_train.unionByName(
        validation.select(lit("validation").alias("subset"), "*")
    )


def draw_holdout(
    rows: DataFrame, seed: int = 1, fraction: float = HOLDOUT_FRACTION
) -> DataFrame:
    """Add `stratum` and flag exactly `fraction` of each stratum, rounded up, as `held_out`."""
    return draw_holdouts(rows, [seed], fraction)[0]


def draw_holdouts(
    rows: DataFrame, seeds: Sequence[int], fraction: float = HOLDOUT_FRACTION
) -> list[DataFrame]:
    """Compute `draw_holdout` for each seed, sharing one stored copy and the histogram passes."""
    flagged = _assign_holdout_flags(rows, seeds, fraction)
    flags = (col(f"_held_out_{i}").alias("held_out") for i in range(len(seeds)))
    return [flagged.select(*rows.columns, "stratum", flag) for flag in flags]


def compute_strata(
    rating_counts: DataFrame, fraction: float = HOLDOUT_FRACTION
) -> Strata:
    """Stratify ratings by quartile, given the row count `n` of each valid `rating`."""
    quartiles, histogram = rating_counts.agg(
        percentile("rating", list(QUARTILES), col("n")),
        map_from_entries(collect_list(struct("rating", "n"))),
    ).first()
    boundaries = cut_points(quartiles, min(histogram)) if histogram else []
    sizes: dict[int, int] = {}
    for rating, n in sorted(histogram.items()):
        stratum = sum(boundary < rating for boundary in boundaries)
        sizes[stratum] = sizes.get(stratum, 0) + n
    # Use exact arithmetic: in floating point, 0.07 * 100 would round up to 8.
    exact_fraction = Fraction(str(fraction))
    return Strata(
        boundaries,
        sizes,
        {stratum: math.ceil(n * exact_fraction) for stratum, n in sizes.items()},
    )


def cut_points(quantiles: Iterable[float], minimum: float) -> list[float]:
    """Return the distinct quantiles above `minimum` in ascending order."""
    return sorted({quantile for quantile in quantiles if quantile > minimum})


def assign_stratum(value: Column, boundaries: Sequence[float]) -> Column:
    """Return the stratum index: the number of `boundaries` strictly below `value`."""
    return sum(((value > boundary).cast("int") for boundary in boundaries), lit(0))


def lookup_by_stratum(values: Mapping[int, int]) -> Column:
    """Look up the row's `stratum` in `values`, returning null if it is missing."""
    literals = (
        f"bigint({values.get(i, 'NULL')})" for i in range(max(values, default=0) + 1)
    )
    return expr(f"get({wide.array(literals)}, stratum)")


def _assign_holdout_flags(
    rows: DataFrame, seeds: Sequence[int], fraction: float, near: float = _CUTOFF_MARGIN
) -> DataFrame:
    """Add `stratum` and one `_held_out_i` flag per seed, where `i` is the seed's index.

    Stored draws are clamped to within `near` of the fraction. This keeps each on the same side of
    the cutoff, unless a stratum is small or many duplicate rows shift the cutoff out of range.
    """
    if not 0 < fraction < 1:
        raise ValueError(
            f"The holdout fraction must lie between 0 and 1, not {fraction}"
        )
    digests = {f"_draw_{i}": _digest(rows, seed) for i, seed in enumerate(seeds)}
    prefixes = {
        name: substring(digest, 1, _DRAW_DIGITS) for name, digest in digests.items()
    }
    draws = {
        name: conv(prefix, 16, 10).cast("long") for name, prefix in prefixes.items()
    }
    low, high = (int((fraction + sign * near) * 16**_DRAW_DIGITS) for sign in (-1, 1))
    clamped = {
        name: greatest(least(x, lit(high)), lit(low)) for name, x in draws.items()
    }
    stored = drawn = store(rows.withColumns(clamped))

    rating_counts = drawn.groupBy("rating").agg(expr("count(1) AS n"))
    strata = compute_strata(rating_counts, fraction)
    drawn = drawn.withColumn(
        "stratum", assign_stratum(col("rating"), strata.cut_points)
    )

    # A small stratum's cutoff can fall anywhere, so recompute its unclamped draws on read.
    ranges = {
        s: _initial_search_range(strata.quotas[s], n) for s, n in strata.sizes.items()
    }
    small_strata = [
        s for s, (start, end) in ranges.items() if start <= low or end >= high
    ]
    if small_strata:
        is_small = col("stratum").isin(*small_strata)
        drawn = drawn.withColumns(
            {
                name: when(is_small, draw).otherwise(col(name))
                for name, draw in draws.items()
            }
        )

    # Offset the stratum IDs per seed so that one search finds the cutoffs for all seeds.
    stride = len(QUARTILES) + 1
    seed_indices = range(len(seeds))
    stack_args = (f"stratum + {i * stride}, {name}" for i, name in enumerate(digests))
    stacked = drawn.selectExpr(
        f"stack({len(seeds)}, {', '.join(stack_args)}) AS (stratum, _draw)"
    )
    sizes, quotas = (
        {stratum + i * stride: n for i in seed_indices for stratum, n in counts.items()}
        for counts in (strata.sizes, strata.quotas)
    )
    cutoffs = _find_cutoffs(stacked, strata._replace(sizes=sizes, quotas=quotas))
    if any(
        cutoff.draw in (low, high)
        for s, cutoff in cutoffs.items()
        if s % stride not in small_strata
    ):
        return _assign_holdout_flags(
            stored.select(*rows.columns), seeds, fraction, near=2
        )

    for i, (name, digest) in enumerate(digests.items()):
        seed_cutoffs = {
            stratum: cutoffs[stratum + i * stride] for stratum in strata.sizes
        }
        drawn = _apply_cutoffs(
            drawn, seed_cutoffs, col(name), digest, f"_held_out_{i}"
        ).drop(name)
    return drawn


def _digest(rows: DataFrame, seed: int) -> Column:
    """Hash a rating or fact row. The rating is doubled to an integer to avoid float formatting."""
    hash_cols = ["user_id", "item_id", expr("CAST(rating * 2 AS INT)"), "ts"]
    if "genre" in rows.columns:
        hash_cols.append("genre")
    return md5(concat_ws(":", lit(str(seed)), *hash_cols))


def _find_cutoffs(drawn: DataFrame, strata: Strata) -> dict[int, _Cutoff]:
    """Find the cutoff that fills each stratum's quota by iteratively narrowing a search range.

    Draws are uniform, so the initial range is already narrow and one or two passes usually suffice.
    Many duplicate rows can shift the cutoff outside it, which only costs a few extra passes.
    """
    ranges = {
        s: _initial_search_range(strata.quotas[s], n) for s, n in strata.sizes.items()
    }
    cutoffs = {}
    while ranges:
        cells = _count_cells(drawn, ranges)
        for stratum in list(ranges):
            stratum_cells = [cell for cell in cells if cell.stratum == stratum]
            cell, n_taken = _find_cutoff_cell(stratum_cells, strata.quotas[stratum])
            if n_taken == cell.n or cell.low == cell.high:
                cutoffs[stratum] = _Cutoff(cell.high, cell.n, n_taken)
                del ranges[stratum]
            else:
                ranges[stratum] = (cell.low, cell.high)
    return cutoffs


def _initial_search_range(quota: int, n: int) -> tuple[int, int]:
    share = quota / n
    margin = _INITIAL_SEARCH_MARGIN * math.sqrt(share * (1 - share) / n) + 1 / n
    return int((share - margin) * 16**_DRAW_DIGITS), int(
        (share + margin) * 16**_DRAW_DIGITS
    )


def _count_cells(drawn: DataFrame, ranges: Mapping[int, tuple[int, int]]) -> list[Row]:
    """Collect each histogram bucket's count, min and max draw, including underflow and overflow."""
    low = lookup_by_stratum({stratum: low for stratum, (low, _) in ranges.items()})
    width = lookup_by_stratum(
        {s: (high - low) // _CELLS + 1 for s, (low, high) in ranges.items()}
    )
    draw = col("_draw")
    cell_index = least(call_function("div", draw - low, width), lit(_CELLS))
    return (
        drawn.filter(col("stratum").isin(*ranges))
        .groupBy("stratum", when(draw < low, -1).otherwise(cell_index).alias("cell"))
        .agg(
            count(draw).alias("n"), F.min(draw).alias("low"), F.max(draw).alias("high")
        )
        .collect()
    )


def _find_cutoff_cell(cells: Sequence[Row], quota: int) -> tuple[Row, int]:
    """Return the histogram bucket containing the cutoff and its number of held-out rows."""
    for cell in sorted(cells, key=lambda cell: cell.low):
        if quota <= cell.n:
            break
        quota -= cell.n
    return cell, quota


def _apply_cutoffs(
    drawn: DataFrame,
    cutoffs: Mapping[int, _Cutoff],
    draw: Column,
    digest: Column,
    flag: str,
) -> DataFrame:
    cutoff_draw = lookup_by_stratum(
        {stratum: cutoff.draw for stratum, cutoff in cutoffs.items()}
    )
    flagged = drawn.withColumn(flag, draw <= cutoff_draw)
    tied_cutoffs = {
        s: cutoff
        for s, cutoff in sorted(cutoffs.items())
        if cutoff.n_taken < cutoff.n_tied
    }
    if not tied_cutoffs:
        return flagged

    # Only some of the rows tied at the cutoff fit in the quota. There may be many, so number them
    # in parallel, using their position in the stored files to break ties between duplicates.
    is_tied = draw.eqNullSafe(
        lookup_by_stratum({s: cutoff.draw for s, cutoff in tied_cutoffs.items()})
    )
    tied_rows = drawn.filter(is_tied).withColumn(
        "_position", monotonically_increasing_id()
    )
    ranked = number_rows(tied_rows, ["stratum", digest, "_position"], "_place")
    max_ranks, offset = {}, 0
    for stratum, cutoff in tied_cutoffs.items():
        max_ranks[stratum] = offset + cutoff.n_taken
        offset += cutoff.n_tied
    is_held_out = (col("_place") <= lookup_by_stratum(max_ranks)).alias(flag)
    return flagged.filter(~is_tied).unionByName(
        ranked.select(*drawn.columns, is_held_out)
    )


def _holdout_only_keys(drawn: DataFrame, key: str, flag: str) -> KeyedTable:
    """Return the keys that appear only in held-out rows."""
    return build_keyed_table(
        drawn.groupBy(key).agg(every("held_out").alias(flag)).filter(flag), key
    )
