"""Fit any number of additive models in three shared passes over the training data.

An effect is a regularised sum of the residuals from earlier effects. One aggregation computes the
sums for all models, and each key's row holds an array of its effect in each model. A sweep over 41
values of lambda therefore needs no more scans than a single fit.

1. Aggregate by movie, genre and year to get the mean and the movie effects.
2. Join the movie effects and aggregate by user.
3. Join the user effects and aggregate by genre and year. The movies' contribution to those
   totals comes from the result of the first pass, so no pass joins the rows twice.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from halfstar.functions import wide
from halfstar.models.additive import AdditiveModel
from halfstar.models.spec import (
    GENRE,
    ITEM,
    USER,
    YEAR,
    Effect,
    ModelSpec,
    shrinkage_sql,
)
from halfstar.operators.lookup import (
    Aggregation,
    KeyedTable,
    attach,
    attach_and_aggregate,
    build_keyed_table,
)
from halfstar.sources.scratch import freeze

# Up to this many sums take no more space than an input row.
_NARROW_SUMS = 4


@dataclass(frozen=True)
class ModelFamily:
    """Models fitted together on `n` rows with mean `mu`, sharing their effect tables."""

    spark: SparkSession
    specs: Sequence[ModelSpec]
    mu: float | None
    n: int
    tables: dict[Effect, KeyedTable] = field(default_factory=dict)

    def model(self, spec: ModelSpec) -> AdditiveModel:
        """Return the model for `spec` without refitting it."""
        tables = {
            effect: self.tables[effect].select(
                effect.support,
                expr(self.estimate_sql(spec, effect)).alias(effect.column),
            )
            for effect in spec.effects
        }
        return AdditiveModel(self.spark, spec, self.mu, self.n, tables)

    def look_up(self, rows: DataFrame) -> DataFrame:
        """Join the effect tables to add the columns that the `_sql` expressions reference.

        These are each effect's support, the movie's residual sum `item_sum`, and for the other
        effects an array such as `all_b_u` with one value for each of the `variants`.
        """
        return attach(rows, *self.tables.values())

    def score(self, rows: DataFrame, **labels: Iterable) -> DataFrame:
        """Evaluate every model on `rows` in one pass, returning `n`, `n_missing` and `rmse`.

        A prediction is missing if one of the row's keys was unseen in training; `rmse` is then null.
        Each of `labels` becomes a leading column and has one value per spec.
        """
        missing_counts = wide.array(
            f"count_if({_is_unseen_sql(spec)})" for spec in self.specs
        )
        squared_errors = wide.sums(
            f"pow(rating - {self.prediction_sql(spec)}, 2)" for spec in self.specs
        )
        totals = self.look_up(rows).selectExpr(
            "count(1) AS n",
            f"{missing_counts} AS missing",
            f"{squared_errors} AS squares",
        )
        model_no = col("model_no")
        return totals.selectExpr(
            "*", "posexplode(missing) AS (model_no, n_missing)"
        ).select(
            *(
                lit(list(values))[model_no].alias(name)
                for name, values in labels.items()
            ),
            "n",
            "n_missing",
            expr(
                "IF(n > 0 AND n_missing = 0, sqrt(squares[model_no] / n), NULL) AS rmse"
            ),
        )

    def prediction_sql(self, spec: ModelSpec) -> str:
        """Return SQL for the prediction of a model, or of the submodel that precedes an effect."""
        terms = [
            wide.double(self.mu),
            *(self.estimate_sql(spec, e) for e in spec.effects),
        ]
        return f"({' + '.join(terms)})"

    def estimate_sql(self, spec: ModelSpec, effect: Effect) -> str:
        """Return SQL for a model's estimate of `effect`, or for zero if the model lacks it."""
        if spec.shrinkage(effect) is None:
            return wide.double(0)
        if effect == ITEM:
            # Movie effects are fitted first, so all models share one sum and the table stays narrow.
            return spec.item.estimate_sql("item_sum", ITEM.support)
        return f"all_{effect.column}[{self.variants(effect).index(spec.up_to(effect))}]"

    def variants(self, effect: Effect) -> list[ModelSpec]:
        """Return the distinct submodels up to and including `effect`, in the order of its array."""
        return list(
            dict.fromkeys(s.up_to(effect) for s in self.specs if s.shrinkage(effect))
        )


def fit(train: DataFrame, spec: ModelSpec) -> AdditiveModel:
    """Fit one model. `train` needs `rating`, `item_id` and the keys of the model's effects."""
    return fit_family(train, [spec]).model(spec)


def fit_family(
    train: DataFrame, specs: Iterable[ModelSpec], rating_totals: DataFrame | None = None
) -> ModelFamily:
    """Fit all of `specs` together.

    Pass precomputed `rating_totals` to skip the first scan. Its `n` and `total` columns must add
    up, per movie, genre and year, to the count and rating sum of `train`.
    """
    specs = list(specs)
    required_effects = {effect for spec in specs for effect in spec.effects}
    cell_keys = [effect.key for effect in (GENRE, YEAR) if effect in required_effects]

    if rating_totals is None:
        rating_totals = train.selectExpr(
            ITEM.key, *cell_keys, "1L AS n", "rating AS total"
        )
    global_stats = Observation()
    by_movie = _aggregate_totals(rating_totals, ITEM.key, *cell_keys)
    metrics = expr("sum(total) / sum(n) AS mu"), expr("coalesce(sum(n), 0) AS n")
    movies = build_keyed_table(by_movie.observe(global_stats, *metrics), ITEM.key)
    family = ModelFamily(train.sparkSession, specs, **global_stats.get)

    if ITEM in required_effects:
        family.tables[ITEM] = _build_item_table(
            family, movies, one_row_each=not cell_keys
        )
    if USER in required_effects:
        family.tables[USER] = _user_table(family, train)
    if cell_keys:
        _fit_genre_and_year(family, train, movies.frame, cell_keys)
    return family


def _is_unseen_sql(spec: ModelSpec) -> str:
    return (
        " OR ".join(f"{effect.support} IS NULL" for effect in spec.effects) or "false"
    )


def _get_effect_tables(family: ModelFamily, effect: Effect) -> list[KeyedTable]:
    """Return a list containing the table for `effect`, or an empty list if there is none."""
    return [family.tables[effect]] if effect in family.tables else []


def _aggregate_totals(totals: DataFrame, *keys: str) -> DataFrame:
    return totals.groupBy(*keys).agg(expr("sum(n) AS n"), expr("sum(total) AS total"))


def _build_item_table(
    family: ModelFamily, movies: KeyedTable, one_row_each: bool
) -> KeyedTable:
    if not one_row_each:
        movies = build_keyed_table(_aggregate_totals(movies.frame, ITEM.key), ITEM.key)
    residual_sum = expr(f"total - n * {wide.double(family.mu)} AS item_sum")
    return movies.select(col("n").alias(ITEM.support), residual_sum)


def _effect_sums(
    family: ModelFamily, effect: Effect, residual: Callable[[ModelSpec], str]
) -> Aggregation:
    """Build the aggregation that fits `effect` to rows of weight `n` from a submodel's `residual`."""
    variants = family.variants(effect)
    base_specs = list(dict.fromkeys(spec.before(effect) for spec in variants))
    sums = expr(wide.sums(map(residual, base_specs))).alias("sums")
    # Loop over the rules, since inlining dozens of divisions generates a method too large to compile.
    rules = wide.array(
        f"struct({base_specs.index(spec.before(effect))} AS slot,"
        f" {wide.double(spec.shrinkage(effect).lam)} AS lam,"
        f" {spec.shrinkage(effect).damped} AS damped)"
        for spec in variants
    )
    estimate = shrinkage_sql(
        "sums[rule.slot]", effect.support, "rule.lam", "rule.damped"
    )
    estimates = f"transform({rules}, rule -> {estimate}) AS all_{effect.column}"

    def aggregate(rows: DataFrame) -> DataFrame:
        totals = rows.groupBy(effect.key).agg(F.sum("n").alias(effect.support), sums)
        return totals.selectExpr(effect.key, effect.support, estimates)

    return aggregate


def _user_table(family: ModelFamily, train: DataFrame) -> KeyedTable:
    fit_effects = _effect_sums(
        family, USER, lambda spec: f"rating - {family.prediction_sql(spec)}"
    )

    def aggregate(rows: DataFrame) -> DataFrame:
        return fit_effects(rows.withColumn("n", lit(1)))

    if len(family.variants(USER)) > _NARROW_SUMS:
        users = attach_and_aggregate(
            train, family.n, USER.key, _get_effect_tables(family, ITEM), aggregate
        )
    else:
        users = aggregate(attach(train, *_get_effect_tables(family, ITEM)))
    return build_keyed_table(users, USER.key)


def _fit_genre_and_year(
    family: ModelFamily, train: DataFrame, movies: DataFrame, cell_keys: Sequence[str]
) -> None:
    """Fit genre and year effects from the summed residuals after movie and user effects."""
    base_specs = list(
        dict.fromkeys(s.before(GENRE) for s in family.specs if s.genre or s.year)
    )
    # Movie totals contribute the residual after the mean and the movie effect. Individual ratings,
    # whose `total` is null, subtract their user effect.
    contributions = attach(movies, *_get_effect_tables(family, ITEM))
    if USER in family.tables:
        contributions = contributions.unionByName(
            attach(train, family.tables[USER]), allowMissingColumns=True
        )
    residual_sums = wide.sums(
        f"coalesce(total - n * {family.prediction_sql(spec.before(USER))},"
        f" -{family.estimate_sql(spec, USER)})"
        for spec in base_specs
    )
    totals = expr("sum(n) AS n"), expr(f"{residual_sums} AS sums")
    cells = freeze(contributions.groupBy(*cell_keys).agg(*totals))

    def residual_sql(spec: ModelSpec) -> str:
        return f"sums[{base_specs.index(spec.before(GENRE))}] - n * {family.estimate_sql(spec, GENRE)}"

    for effect in (GENRE, YEAR):
        if family.variants(effect):
            rows = attach(cells, *_get_effect_tables(family, GENRE))
            family.tables[effect] = build_keyed_table(
                _effect_sums(family, effect, residual_sql)(rows), effect.key
            )
