"""A fitted additive model, with prediction, coefficient export and persistence."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from halfstar.concurrency import run_concurrently
from halfstar.functions import wide
from halfstar.models.spec import Effect, ModelSpec, Shrinkage
from halfstar.operators.lookup import KeyedTable, attach, as_keyed_table
from halfstar.sources.tables import VersionedTable

_SHRINKAGE_TYPE = "map<string, struct<lam: double, damped: boolean>>"
_SAVED_SCHEMA = (
    "item_id bigint, user_id bigint, genre string, release_year int, n bigint, estimate double, "
    f"shrinkage {_SHRINKAGE_TYPE}, effect string"
)


@dataclass(frozen=True)
class AdditiveModel:
    """The global mean `mu` of `n` training rows, plus a (key, support, value) table per effect."""

    spark: SparkSession
    spec: ModelSpec
    mu: float | None
    n: int
    tables: Mapping[Effect, KeyedTable]

    def predict(
        self,
        df: DataFrame,
        unseen_as_zero: bool = False,
        also: Sequence[KeyedTable] = (),
    ) -> DataFrame:
        """Join each effect and its support, and add `pred` without clipping to the rating scale.

        Keys unseen in training get a null effect, and a null `pred` unless `unseen_as_zero` is set.
        Extra lookup tables in `also` are joined in the same step.
        """
        template = "coalesce({}, 0)" if unseen_as_zero else "{}"
        terms = [
            wide.double(self.mu),
            *(template.format(effect.column) for effect in self.tables),
        ]
        joined = attach(df, *also, *self.tables.values())
        return joined.withColumn("pred", expr(" + ".join(terms)))

    def coefficients(self) -> DataFrame:
        """Return rows of `effect`, `level`, `n` and `estimate`. The global mean is effect 'mu'."""
        mean_df = (
            self._mean_row()
            .filter("n > 0")
            .withColumn("level", lit(None).cast("string"))
        )
        effect_dfs = [
            self._effect_rows(effect, f"CAST({effect.key} AS STRING) AS level")
            for effect in self.tables
        ]
        combined = reduce(DataFrame.unionByName, effect_dfs, mean_df)
        return combined.select("effect", "level", "n", "estimate")

    def save(self, table: VersionedTable, tag: str | None = None) -> None:
        """Save the model in a single write: one row for the mean and one per effect key."""
        entries = [
            f"'{name}', struct({wide.double(shrinkage.lam)}, {shrinkage.damped})"
            for name, shrinkage in self.spec._asdict().items()
            if shrinkage
        ]
        shrinkage_map = expr(f"map({', '.join(entries)})").cast(_SHRINKAGE_TYPE)
        model_df = self._mean_row().withColumn("shrinkage", shrinkage_map)
        for effect in self.tables:
            effect_df = self._effect_rows(effect, effect.key)
            model_df = model_df.unionByName(effect_df, allowMissingColumns=True)
        table.replace(model_df, tag)

    @staticmethod
    def withdraw(table: VersionedTable, tag: str | None = None) -> None:
        """Write an empty version of `table`, so that a stale model isn't loaded as current."""
        table.replace(table.spark.createDataFrame([], _SAVED_SCHEMA), tag)

    @classmethod
    def load(cls, table: VersionedTable, version: int | None = None) -> "AdditiveModel":
        """Load the latest model in `table`, or the given `version`. Later saves don't affect it."""
        model_df = table.read(_SAVED_SCHEMA, version)
        mean = model_df.filter("effect = 'mu'").first()
        if mean is None:
            raise FileNotFoundError(f"No model has been saved in {table.path}")
        spec = ModelSpec(
            **{name: Shrinkage(*params) for name, params in mean.shrinkage.items()}
        )

        def load_effect(effect: Effect) -> KeyedTable:
            effect_df = model_df.filter(col("effect") == effect.name).selectExpr(
                effect.key, f"n AS {effect.support}", f"estimate AS {effect.column}"
            )
            return as_keyed_table(effect_df, effect.key)

        tables = run_concurrently(
            table.spark, *(partial(load_effect, e) for e in spec.effects)
        )
        return cls(
            table.spark, spec, mean.estimate, mean.n, dict(zip(spec.effects, tables))
        )

    def _mean_row(self) -> DataFrame:
        return self.spark.range(1, numPartitions=1).selectExpr(
            "'mu' AS effect", f"{self.n}L AS n", f"{wide.double(self.mu)} AS estimate"
        )

    def _effect_rows(self, effect: Effect, key_expr: str) -> DataFrame:
        return self.tables[effect].frame.selectExpr(
            f"'{effect.name}' AS effect",
            key_expr,
            f"{effect.support} AS n",
            f"{effect.column} AS estimate",
        )
