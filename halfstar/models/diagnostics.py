"""Model diagnostics: effect distributions, error breakdowns and residual analysis."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    expr,
    lit,
    percentile_approx,
    posexplode,
)

from halfstar.concurrency import run_concurrently
from halfstar.functions.catalog import decade, release_year
from halfstar.functions.epoch import epoch_day, week_of_day
from halfstar.functions.metrics import nearest_half_star, rmse, root_mean, support_band
from halfstar.functions.ratings import clip_to_scale
from halfstar.models.additive import AdditiveModel
from halfstar.models.fitting import fit_family
from halfstar.models.spec import (
    DEFAULT_LAMBDA,
    ITEM,
    USER,
    Effect,
    ModelSpec,
    Shrinkage,
)
from halfstar.operators.histogram import histogram
from halfstar.operators.lookup import (
    KeyedTable,
    repartition_and_aggregate,
    build_keyed_table,
)
from halfstar.operators.sketches import QUANTILE_ACCURACY
from halfstar.operators.skew import Salts, left_join
from halfstar.operators.split import union_with_subset_label
from halfstar.sources.scratch import freeze

EFFECT_BINS = 15
RESIDUAL_PERCENTS = (1, 5, 25, 50, 75, 95, 99)


def effect_distributions(model: AdditiveModel, bins: int = EFFECT_BINS) -> DataFrame:
    """Return a histogram of each effect's values, counting each key once."""

    def build_histogram(effect: Effect) -> DataFrame:
        binned = histogram(model.tables[effect].frame, effect.column, bins)
        return binned.select(lit(effect.name).alias("effect"), "*")

    histograms = run_concurrently(
        model.spark, *(partial(build_histogram, e) for e in model.tables)
    )
    return reduce(DataFrame.unionByName, histograms).withColumnRenamed(
        "n_values", "n_keys"
    )


def effect_sizes(train: DataFrame, specs: Mapping[str, ModelSpec]) -> DataFrame:
    """Return each effect's RMS and maximum absolute value over the training rows, per model."""
    family = fit_family(train, specs.values())
    coefficient_dfs = [
        family.model(spec).coefficients().withColumn("method", lit(method))
        for method, spec in specs.items()
    ]
    return (
        reduce(DataFrame.unionByName, coefficient_dfs)
        .filter("effect != 'mu'")
        .groupBy("method", "effect")
        .agg(
            expr("count(1) AS n_keys"),
            root_mean(expr("sum(n * estimate * estimate)"), F.sum("n")).alias(
                "rms_effect"
            ),
            expr("max(abs(estimate)) AS max_effect"),
        )
    )


def segment_errors(model: AdditiveModel, rows: DataFrame) -> DataFrame:
    """Compute bias and RMSE of non-null predictions by genre, decade, and movie and user support."""
    segments = {
        "genre": col("genre"),
        "decade": decade(col("release_year")),
        "item_support": support_band(ITEM.support),
        "user_support": support_band(USER.support),
    }
    segment_cols = [
        segment.cast("string").alias(name) for name, segment in segments.items()
    ]
    return (
        model.predict(rows)
        .filter("pred IS NOT NULL")
        .select(expr("pred - rating AS error"), *segment_cols)
        .unpivot("error", list(segments), "dimension", "segment")
        .groupBy("dimension", "segment")
        .agg(
            expr("count(1) AS n"),
            expr("avg(error) AS mean_error"),
            rmse(col("error")).alias("rmse"),
        )
    )


def calibration(model: AdditiveModel, rows: DataFrame) -> DataFrame:
    """Compare predictions to ratings per half-star prediction bin, with raw and clipped RMSE."""
    pred, rating = col("pred"), col("rating")
    return (
        model.predict(rows)
        .filter(pred.isNotNull())
        .groupBy(nearest_half_star(pred).alias("pred_band"))
        .agg(
            expr("count(1) AS n"),
            avg(pred).alias("mean_pred"),
            avg(rating).alias("mean_rating"),
            rmse(pred - rating).alias("rmse"),
            rmse(clip_to_scale(pred) - rating).alias("rmse_clipped"),
        )
    )


def fifth_effect_gains(
    model: AdditiveModel,
    train: DataFrame,
    validation: DataFrame,
    lam: float = DEFAULT_LAMBDA,
) -> DataFrame:
    """Return the validation RMSE with and without each of three candidate extra effects.

    Both sets are partitioned by user, and residuals are aggregated by genre and by day within each
    partition. Daily totals are then rolled up to weeks. A key's effect and its squared error
    reduction both derive from these totals, so effects are never joined back to individual rows.
    """
    ratings = union_with_subset_label(train, validation)
    user_effects = model.tables.get(USER)
    item_side_model = replace(
        model, tables={e: t for e, t in model.tables.items() if e != USER}
    )
    residuals = item_side_model.predict(ratings, unseen_as_zero=True).select(
        "user_id",
        "genre",
        epoch_day(col("ts")).alias("day"),
        expr("subset = 'train' AS is_train"),
        expr("rating - pred AS residual"),
    )

    def sum_by_key(df: DataFrame) -> DataFrame:
        stack_sql = "stack(2, 'user_genre', genre, NULL, 'user_day', NULL, day)"
        totals = (
            df.selectExpr(
                "user_id",
                "is_train",
                "residual",
                f"{stack_sql} AS (candidate, genre, day)",
            )
            .groupBy("user_id", "candidate", "genre", "day")
            .agg(
                expr("count_if(is_train) AS n_train"),
                expr("sum(IF(is_train, residual, 0)) AS train_sum"),
                expr("count_if(NOT is_train) AS n_test"),
                expr("sum(IF(is_train, 0, residual)) AS test_sum"),
                expr("sum(IF(is_train, 0, residual * residual)) AS test_squares"),
            )
        )
        return (
            totals
            if user_effects is None
            else _subtract_user_effects(totals, user_effects)
        )

    effect_sql = Shrinkage(lam).estimate_sql("train_sum", "nullif(n_train, 0)")
    gain_sql = f"coalesce({effect_sql} * (2 * test_sum - n_test * {effect_sql}), 0)"
    metric_cols = {"n_keys": expr("bigint(n_train > 0)"), "gain": expr(gain_sql)}
    sum_cols = (
        "n_train",
        "train_sum",
        "n_test",
        "test_sum",
        "test_squares",
        *metric_cols,
    )
    by_key = repartition_and_aggregate(
        residuals, model.n, Salts.sample(ratings, ["user_id"]), sum_by_key
    )
    by_week = by_key.withColumns(metric_cols).groupBy(
        "candidate", week_of_day(col("day")).alias("week")
    )
    by_week = freeze(by_week.agg(*(F.sum(name).alias(name) for name in sum_cols)))
    week_totals = by_week.filter("candidate = 'user_day'").withColumn(
        "candidate", lit("week")
    )
    scores = by_week.unionByName(week_totals.withColumns(metric_cols)).groupBy(
        "candidate"
    )
    scores = scores.agg(
        F.sum("n_keys").alias("n_keys"),
        root_mean(F.sum("test_squares"), F.sum("n_test")).alias("base_rmse"),
        root_mean(expr("sum(test_squares - gain)"), F.sum("n_test")).alias("rmse"),
    )
    candidates = model.spark.tvf.explode(lit(["user_genre", "week", "user_day"])).toDF(
        "candidate"
    )
    return candidates.join(scores, "candidate", "left").fillna({"n_keys": 0})


def residual_quantiles(
    model: AdditiveModel,
    ratings: DataFrame,
    movies: DataFrame,
    percentiles: Sequence[int] = RESIDUAL_PERCENTS,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Compute approximate percentiles of `rating - pred` per release decade in a single pass."""
    decades = build_keyed_table(
        movies.select("item_id", decade(release_year()).alias("decade")), "item_id"
    )
    quantiles = [pct / 100 for pct in percentiles]
    return (
        model.predict(ratings, also=[decades])
        .groupBy("decade")
        .agg(
            expr("count(1) AS n"),
            percentile_approx(expr("rating - pred"), quantiles, accuracy).alias(
                "residuals"
            ),
        )
        .select("decade", "n", posexplode("residuals").alias("index", "residual"))
        .select(
            "decade", lit(list(percentiles))[col("index")].alias("pct"), "n", "residual"
        )
    )


def _subtract_user_effects(totals: DataFrame, users: KeyedTable) -> DataFrame:
    """Subtract each user's effect from their per-key residual totals, preserving partitioning."""
    effects = (
        broadcast(users.frame)
        if users.fits_broadcast
        else users.frame.hint("shuffle_hash")
    )
    b_u = "coalesce(b_u, 0)"
    mean = "coalesce(try_divide(test_sum, n_test), 0)"
    sse_sql = f"greatest(test_squares - test_sum * {mean}, 0) + n_test * pow({mean} - {b_u}, 2)"
    return left_join(totals, effects, users.keys, users.has_null_key).withColumns(
        {
            "train_sum": expr(f"train_sum - n_train * {b_u}"),
            "test_sum": expr(f"test_sum - n_test * {b_u}"),
            "test_squares": expr(sse_sql),
        }
    )
