"""Backfill the streaming jobs from the stored tables.

Rows are split into a few batches and written unchanged to the landing directory. Each batch is
processed by a new query that resumes from the checkpoint. Each backfill returns its final table.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.dates import timestamp_literal
from wardline.queries.settings import OUTCOME
from wardline.sources.scratch import new_scratch_path
from wardline.sources.tables import read_table
from wardline.streaming.deliveries import DeliveryStream
from wardline.streaming.events import EventCountStream, OutcomeStream
from wardline.streaming.extract import ExtractStream

# Batch boundaries for each feed's backfill: each date starts a new batch.
CHANGE_BATCH_STARTS = (date(2025, 12, 11), date(2025, 12, 21))
EVENT_BATCH_STARTS = (date(2022, 1, 1), date(2024, 1, 1))
N_FILE_BATCHES = 3


def stream_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Return an upsert or delete for each person in the change feed, with their change count."""
    job = ExtractStream(spark, *_create_stream_paths(spark), source_folder=folder)
    batch_index = _batch_index("committed_at", CHANGE_BATCH_STARTS)
    job.back_fill(read_table(spark, folder, job.table), batch_index)
    return job.target.read().drop("batch_id")


def stream_delivery_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest valid record per UPN and period from whole files arriving in any order."""
    job = DeliveryStream(spark, *_create_stream_paths(spark))
    job.back_fill(
        read_table(spark, folder, job.table), F.pmod(F.hash("file_id"), N_FILE_BATCHES)
    )
    return job.receiver.received.read()


def stream_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count total and late-arriving events per resident, month and kind."""
    job = EventCountStream(spark, *_create_stream_paths(spark))
    job.back_fill(
        read_table(spark, folder, job.table),
        _batch_index("recorded_at", EVENT_BATCH_STARTS),
    )
    return job.counts.read()


def stream_outcome_tracking(spark: SparkSession, folder: str) -> DataFrame:
    """Return scores that were followed by an adverse event, for backtesting."""
    job = OutcomeStream(
        spark, *_create_stream_paths(spark), source_folder=folder, outcome=OUTCOME
    )
    job.back_fill(
        read_table(spark, folder, job.table),
        _batch_index("recorded_at", EVENT_BATCH_STARTS),
    )
    return job.outcomes.read()


def _create_stream_paths(spark: SparkSession) -> tuple[str, str]:
    root = new_scratch_path(spark, "stream")
    return f"{root}/landing", f"{root}/output"


def _batch_index(time_column: str, start_dates: Sequence[date]) -> Column:
    return sum(
        (F.col(time_column) >= timestamp_literal(start)).cast("int")
        for start in start_dates
    )
