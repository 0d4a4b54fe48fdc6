"""Key salting to mitigate data skew by spreading the rows of a hot key across several tasks."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import broadcast, ceil, col, expr, lit
from pyspark.sql.types import IntegralType

from halfstar.concurrency import shuffle_partitions
from halfstar.sources.scratch import freeze

SALT = "_salt"

_SAMPLE_FRACTION = 0.01
_SLICES_PER_PARTITION = 4


@dataclass(frozen=True)
class KeySample:
    """Key frequencies in a sample of `size` rows.

    `repeated` holds the values of `keys` seen more than once, with their `count`. `most` is the
    highest count of any key.
    """

    keys: Sequence[str]
    repeated: DataFrame
    size: int
    most: int

    @classmethod
    def draw(cls, df: DataFrame, keys: Sequence[str], fraction: float) -> "KeySample":
        """Sample a `fraction` of `df` and count the rows per key."""
        metrics = Observation()
        counts = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
        observed = counts.observe(
            metrics, expr("sum(count) AS size"), expr("max(count) AS most")
        )
        repeated_keys = freeze(observed.filter("count > 1"))
        return cls(
            keys, repeated_keys, metrics.get["size"] or 0, metrics.get["most"] or 0
        )


@dataclass(frozen=True)
class Salts:
    """A salting plan for `keys`. `busy` holds each hot key's salt count, or is None if unskewed."""

    keys: Sequence[str]
    busy: DataFrame | None

    @classmethod
    def sample(
        cls, df: DataFrame, keys: Sequence[str], n_slices: int | None = None
    ) -> "Salts":
        """Estimate salt counts from a small sample of `df`."""
        return cls.of(KeySample.draw(df, keys, _SAMPLE_FRACTION), n_slices)

    @classmethod
    def of(cls, sample: KeySample, n_slices: int | None = None) -> "Salts":
        """Allocate each key one salt per `1 / n_slices` of the sample that it accounts for.

        `n_slices` defaults to a small multiple of the shuffle partition count. Fewer than
        `n_slices` keys can need multiple salts, so the hot keys can be broadcast. The sample
        affects only how rows are partitioned.
        """
        n_slices = (
            n_slices
            or shuffle_partitions(sample.repeated.sparkSession) * _SLICES_PER_PARTITION
        )
        slice_size = max(sample.size / n_slices, 1.0)
        if sample.most <= slice_size:
            return cls(sample.keys, None)
        n_salts = ceil(col("count") / slice_size).cast("int").alias("_n_salts")
        return cls(
            sample.keys,
            sample.repeated.select(*sample.keys, n_salts).filter("_n_salts > 1"),
        )

    def for_tasks(self, n_tasks: int) -> "Salts":
        """Keep the keys that would cause skew across `n_tasks` tasks, assuming default slices."""
        if self.busy is None:
            return self
        is_skewed = col("_n_salts") * n_tasks > shuffle_partitions(
            self.busy.sparkSession
        )
        return Salts(self.keys, self.busy.filter(is_skewed))

    def assign(self, df: DataFrame) -> DataFrame:
        """Assign each row one of its key's salts by hashing its integer columns and partition ID.

        The columns spread a key confined to one partition, and the partition ID separates
        duplicate rows. Unlike a random number, both are deterministic across task retries.
        """
        int_cols = [
            field.name
            for field in df.schema
            if isinstance(field.dataType, IntegralType)
        ]
        hash_expr = f"xxhash64({', '.join(['spark_partition_id()', *int_cols])})"
        return self._with_salt(df, f"int(pmod({hash_expr}, coalesce(_n_salts, 1)))")

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once for each of its key's salts."""
        return self._with_salt(df, "explode(sequence(0, coalesce(_n_salts, 1) - 1))")

    def set_apart(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into hot-key rows and all other rows. `busy` must not be None."""
        joined = left_join(df, broadcast(self.busy), self.keys, match_nulls=True)
        is_hot = col("_n_salts").isNotNull()
        return tuple(
            joined.filter(condition).select(*df.columns)
            for condition in (is_hot, ~is_hot)
        )

    def _with_salt(self, df: DataFrame, salt_expr: str) -> DataFrame:
        if self.busy is None:
            return df.withColumn(SALT, lit(0))
        joined = left_join(df, broadcast(self.busy), self.keys, match_nulls=True)
        return joined.selectExpr(*df.columns, f"{salt_expr} AS {SALT}")


def left_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], match_nulls: bool
) -> DataFrame:
    """Left join on the shared `join_keys`, using null-safe equality if `match_nulls` is set."""
    if not match_nulls:
        return left.join(right, list(join_keys), "left")
    aliases = {key: f"_table_{key}" for key in join_keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, "left").drop(
        *aliases.values()
    )
