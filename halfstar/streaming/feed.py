"""Incrementally maintained views over the rating event stream.

Events can be redelivered weeks later and event times can be off by years, so no watermark is
safe. Instead, the stream keeps every event id in state, and each view merges a micro-batch's new
events into an order-independent aggregate table. It then updates its output table from the
aggregate keys affected by the batch. Both tables are clustered by key, so a batch reads and
rewrites only the files that cover its keys.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from halfstar.functions import wide
from halfstar.functions.epoch import epoch_day, utc_date
from halfstar.functions.ratings import mean_rating, std_rating
from halfstar.models.additive import AdditiveModel
from halfstar.models.spec import DEFAULT_LAMBDA, ITEM, USER, Shrinkage
from halfstar.operators.facts import build_catalog_lookup, enrich, filter_valid_ratings
from halfstar.operators.lookup import KeyedTable, attach
from halfstar.operators.merge import find_rows, replace_rows
from halfstar.sources.scratch import freeze
from halfstar.sources.tables import Outputs
from halfstar.streaming.sinks import Batch, AggregateSpec, append_once, start_stream


def deduplicate_events(feed: DataFrame) -> DataFrame:
    """Filter the stream to valid events and deduplicate them by `event_id`."""

    # The shuffle sends all duplicates of an event to one task, so deduplicate locally first.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["event_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    return (
        filter_valid_ratings(feed)
        .mapInArrow(deduplicate_batches, feed.schema)
        .dropDuplicates(["event_id"])
    )


class FeedView(ABC):
    """A materialized view over all valid events so far, stored in the output table `name`."""

    name: str
    summary: AggregateSpec

    def __init__(self, outputs: Outputs):
        self.outputs = outputs
        self.table, self.sums = outputs.table(self.name), outputs.table(
            f"{self.name}_sums"
        )

    def start(self, feed: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start consuming `feed`, resuming from this view's checkpoint."""

        def write_batch(events: DataFrame, batch: Batch) -> None:
            # Read the full batch exactly once to update dedup state, even if the write is skipped.
            contributions = self._contributions(freeze(events), batch)
            self._publish(self.summary.add(self.sums, contributions, batch))

        return start_stream(
            deduplicate_events(feed),
            write_batch,
            self.outputs.folder,
            self.name,
            interval,
        )

    def read(self) -> DataFrame:
        """Read the view as of the last completed batch."""
        if self.table.exists():
            return self.table.read()
        return self._result(self.sums.read_files([], self.summary.schema))

    def catch_up(self, feed: DataFrame) -> DataFrame:
        """Process all available events and return the updated view."""
        self.start(feed).awaitTermination()
        return self.read()

    def _publish(self, updates: KeyedTable) -> None:
        """Upsert the view's rows for the keys in `updates`. This is idempotent."""
        replace_rows(self.table, updates, self._result(updates.frame))

    @abstractmethod
    def _contributions(self, events: DataFrame, batch: Batch) -> DataFrame:
        """Return each new event's contribution to the aggregates."""

    @abstractmethod
    def _result(self, summary: DataFrame) -> DataFrame:
        """Compute the view's rows from the merged aggregates."""


class LatestRatings(FeedView):
    """The latest rating per user and movie by `ts`, with ties broken by the highest event id."""

    name = "current_ratings"
    summary = AggregateSpec(
        "user_id bigint, item_id bigint, n_events bigint, "
        "latest struct<ts: bigint, event_id: bigint, rating: double>",
        keys=("user_id", "item_id"),
        merges={"n_events": "sum", "latest": "max"},
    )

    def _contributions(self, events: DataFrame, batch: Batch) -> DataFrame:
        return events.selectExpr(
            "*", "1L AS n_events", "struct(ts, event_id, rating) AS latest"
        )

    def _result(self, summary: DataFrame) -> DataFrame:
        return summary.select(
            "user_id",
            "item_id",
            "latest.event_id",
            "latest.rating",
            "latest.ts",
            "n_events",
        )


class DailyGenreStats(FeedView):
    """Rating count, mean and standard deviation per genre and event day, including late data."""

    name = "daily_genre_stats"
    summary = AggregateSpec(
        "epoch_day bigint, genre string, n bigint, total double, total_sq double",
        keys=("epoch_day", "genre"),
        merges={"n": "sum", "total": "sum", "total_sq": "sum"},
    )

    def __init__(self, outputs: Outputs, movies: DataFrame):
        super().__init__(outputs)
        self.catalog = build_catalog_lookup(movies, titles=False)

    def _contributions(self, events: DataFrame, batch: Batch) -> DataFrame:
        facts = enrich(events, self.catalog).withColumn(
            "epoch_day", epoch_day(col("ts"))
        )
        return facts.selectExpr(
            "*", "1L AS n", "rating AS total", "rating * rating AS total_sq"
        )

    def _result(self, summary: DataFrame) -> DataFrame:
        return summary.select("epoch_day", "genre", "n", mean_rating(), std_rating())


class ItemEffects(FeedView):
    """The global mean rating and each movie's effect, with and without shrinkage.

    Every event changes the mean and therefore all effects, so each batch overwrites the table.
    """

    name = "item_effects"
    summary = AggregateSpec(
        "item_id bigint, n bigint, total double",
        keys=("item_id",),
        merges={"n": "sum", "total": "sum"},
    )

    def __init__(self, outputs: Outputs, lam: float = DEFAULT_LAMBDA):
        super().__init__(outputs)
        self.shrinkage = Shrinkage(lam)

    def _contributions(self, events: DataFrame, batch: Batch) -> DataFrame:
        return events.selectExpr("item_id", "1L AS n", "rating AS total")

    def _publish(self, updates: KeyedTable) -> None:
        self.table.replace(self._result(self.sums.read(self.summary.schema)))

    def _result(self, summary: DataFrame) -> DataFrame:
        mu = wide.double(summary.selectExpr("sum(total) / sum(n)").first()[0])
        residual_sum = f"total - n * {mu}"
        return summary.selectExpr(
            "item_id",
            "n",
            f"{mu} AS mu",
            f"{Shrinkage().estimate_sql(residual_sum, 'n')} AS b_i",
            f"{self.shrinkage.estimate_sql(residual_sum, 'n')} AS b_i_shrunk",
        )


class UserEffects(FeedView):
    """The effect of each user in the stream, computed from their events and historical ratings.

    `model` holds movie and user effects fitted on the history. Its mean and movie effects are
    fixed. Its user effects are copied once, clustered by user, to avoid a full scan per batch.
    """

    name = "user_effects"
    summary = AggregateSpec(
        "user_id bigint, n_events bigint, residual double",
        keys=("user_id",),
        merges={"n_events": "sum", "residual": "sum"},
    )

    def __init__(self, outputs: Outputs, model: AdditiveModel):
        super().__init__(outputs)
        self.model = model

    def _contributions(self, events: DataFrame, batch: Batch) -> DataFrame:
        residual = (
            f"rating - {wide.double(self.model.mu)} - coalesce(b_i, 0) AS residual"
        )
        return attach(events, self.model.tables[ITEM]).selectExpr(
            "*", "1L AS n_events", residual
        )

    def _publish(self, updates: KeyedTable) -> None:
        history = self.outputs.table(f"{self.name}_history")
        history.read_or_create(
            lambda: self.model.tables[USER].frame, cluster_by=updates.keys
        )
        replace_rows(
            self.table,
            updates,
            self._combine(updates.frame, find_rows(history, updates)),
        )

    def _result(self, summary: DataFrame) -> DataFrame:
        return self._combine(summary, self.model.tables[USER].frame)

    def _combine(self, summary: DataFrame, history: DataFrame) -> DataFrame:
        shrinkage = self.model.spec.user
        history_sum = f"coalesce(b_u * (n_user + {wide.double(shrinkage.lam)}), 0)"
        b_u = shrinkage.estimate_sql(
            f"residual + {history_sum}", "(n_history + n_events)"
        )
        return (
            summary.join(history, "user_id", "left")
            .withColumn("n_history", expr("coalesce(n_user, 0)"))
            .selectExpr("user_id", "n_history", "n_events", f"{b_u} AS b_u")
        )


class DailyErrors(FeedView):
    """A fixed model's bias and RMSE per arrival date. Also appends events to `scored_events`."""

    name = "daily_errors"
    summary = AggregateSpec(
        "received_date date, n bigint, n_cold bigint, error double, error_sq double",
        keys=("received_date",),
        merges={"n": "sum", "n_cold": "sum", "error": "sum", "error_sq": "sum"},
    )

    def __init__(self, outputs: Outputs, model: AdditiveModel):
        super().__init__(outputs)
        self.model = model

    def _contributions(self, events: DataFrame, batch: Batch) -> DataFrame:
        is_cold_start = " OR ".join(
            f"{effect.column} IS NULL" for effect in self.model.tables
        )
        predictions = self.model.predict(events, unseen_as_zero=True)
        scored = freeze(
            predictions.selectExpr(
                *events.columns, "pred", f"{is_cold_start} AS is_cold"
            )
        )
        append_once(self.outputs.table("scored_events"), scored, batch)
        return scored.select(
            utc_date(unix_seconds("received_at")).alias("received_date"),
            expr("1L AS n"),
            expr("bigint(is_cold) AS n_cold"),
            expr("pred - rating AS error"),
            expr("pow(pred - rating, 2) AS error_sq"),
        )

    def _result(self, summary: DataFrame) -> DataFrame:
        return summary.selectExpr(
            "received_date",
            "n",
            "n_cold",
            "error / n AS mean_error",
            "sqrt(error_sq / n) AS rmse",
        )
