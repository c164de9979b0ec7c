"""Streaming aggregates of care events. Each event is counted once, however late it arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.dates import month_index
from wardline.operators.skew import broadcast_if_small
from wardline.risk.banding import filter_valid_scores
from wardline.risk.cohort import ROW_KEY, Outcome
from wardline.session import run_concurrently
from wardline.sources.scratch import materialize
from wardline.sources.stored import MAX_LAYERS, UpsertTable
from wardline.sources.tables import read_table
from wardline.streaming.feeds import FileStreamJob
from wardline.streaming.repeats import SeenIdStore

_COUNT_KEY = ("person_id", "event_month", "kind")


class _EventStreamJob(FileStreamJob):
    table = "care_events"

    def __init__(self, spark: SparkSession, landing: str, output: str):
        super().__init__(spark, landing, output)
        self.seen = SeenIdStore(spark, f"{output}/seen", "event_id", "recorded_at")


class EventCountStream(_EventStreamJob):
    """Maintains ``counts`` with ``n_events`` and ``n_late`` per person, month and kind.

    An event is late if it was recorded after the month in which it occurred. Events with a null
    ``person_id`` or ``event_date`` are written to ``quarantine``.
    """

    def __init__(self, spark: SparkSession, landing: str, output: str):
        super().__init__(spark, landing, output)
        self.counts = UpsertTable(
            spark,
            f"{output}/counts",
            _aggregate_counts,
            "year(event_month)",
            MAX_LAYERS,
            _COUNT_KEY,
        )
        self.quarantine = UpsertTable(
            spark, f"{output}/quarantine", lambda df: df, max_layers=MAX_LAYERS
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        events_df = self.seen.new_rows(batch_df, batch_id)
        is_valid = F.isnotnull("person_id") & F.isnotnull("event_date")
        is_late = month_index(F.col("recorded_at")) > month_index(F.col("event_date"))
        increments_df = events_df.filter(is_valid).select(
            "person_id",
            F.trunc("event_date", "month").alias("event_month"),
            "kind",
            F.lit(1).alias("n_events"),
            is_late.cast("int").alias("n_late"),
        )
        run_concurrently(
            self.spark,
            lambda: self.seen.remember(events_df, batch_id),
            lambda: self.counts.upsert(increments_df, batch_id),
            lambda: self.quarantine.upsert(events_df.filter(~is_valid), batch_id),
        )


class OutcomeStream(_EventStreamJob):
    """Maintains ``outcomes``: the count and first date of adverse events in each score's horizon.

    Scores with no such events have no row. Each batch re-reads the ``risk_scores`` table, so a
    long-running job picks up new months.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        output: str,
        source_folder: str,
        outcome: Outcome,
    ):
        super().__init__(spark, landing, output)
        self.source_folder = source_folder
        self.outcome = outcome
        self.outcomes = UpsertTable(
            spark,
            f"{output}/outcomes",
            _aggregate_outcomes,
            "year(as_of)",
            MAX_LAYERS,
            ROW_KEY,
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        adverse_df = self.seen.new_rows(self.outcome.events(batch_df), batch_id)
        run_concurrently(
            self.spark,
            lambda: self.seen.remember(adverse_df, batch_id),
            lambda: self.outcomes.upsert(
                self._scores_followed_by(adverse_df), batch_id
            ),
        )

    def _scores_followed_by(self, adverse_df: DataFrame) -> DataFrame:
        # Pre-aggregate by person and day to bound the join size for people with many events.
        daily = adverse_df.groupBy(
            "person_id", F.col("event_date").alias("first_event_date")
        )
        daily = broadcast_if_small(
            materialize(daily.agg(F.count("*").alias("n_events")))
        )
        in_horizon = self.outcome.covers(F.col("first_event_date"))
        scores_df = filter_valid_scores(
            read_table(self.spark, self.source_folder, "risk_scores")
        )
        return scores_df.join(daily, "person_id").filter(in_horizon)


def _aggregate_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_COUNT_KEY).agg(
        F.sum("n_events").alias("n_events"), F.sum("n_late").alias("n_late")
    )


def _aggregate_outcomes(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*ROW_KEY, "score").agg(
        F.sum("n_events").alias("n_events"),
        F.min("first_event_date").alias("first_event_date"),
    )
