"""Tests that streams match batch results despite duplicates, out-of-order data, restarts and replays."""

import uuid
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support.awkward import generate_edge_case_tables
from tests.support.people import change, make_data_line, make_file_lines, event, person
from tests.support.results import assert_matches_sql, collect_sorted_rows
from tests.support.stops import stopped_at
from tests.support.tables import table, write_rows, write_tables
from wardline.operators.extract import KeySource
from wardline.queries import streams_sql
from wardline.queries.settings import OUTCOME
from wardline.streaming.deliveries import DeliveryStream
from wardline.streaming.events import EventCountStream, OutcomeStream
from wardline.streaming.extract import ExtractStream
from wardline.streaming.repeats import SeenIdStore

FEEDS = generate_edge_case_tables(seed=1)


@pytest.fixture
def folders(tmp_path):
    (tmp_path / "landing").mkdir()
    return f"{tmp_path}/landing", f"{tmp_path}/output"


def write_landing_file(job, rows):
    write_rows(f"{job.landing}/{uuid.uuid4().hex}.parquet", job.table, rows)


def feed_with_restart(job, failure_context):
    """Ingest the shuffled feed in overlapping batches, interrupting and resuming the second."""
    rows = FEEDS[job.table]
    write_landing_file(job, rows[::2])
    job.catch_up()
    write_landing_file(job, rows[::3])
    with failure_context:
        job.catch_up()
    write_landing_file(job, rows[1::2])
    job.catch_up()
    job.apply_batch(table(job.spark, job.table, rows[1::2]), batch_id=2)


@pytest.mark.parametrize(
    ("store", "step"), [("quarantine", "upsert"), ("seen", "remember")]
)
def test_event_counts(spark, awkward, folders, store, step):
    job = EventCountStream(spark, *folders)
    feed_with_restart(job, stopped_at(getattr(job, store), step))
    assert_matches_sql(job.counts.read(), awkward, streams_sql.MONTHLY_EVENT_COUNTS)
    rows = FEEDS[job.table]
    invalid_ids = {
        row["event_id"] for row in rows if None in (row["person_id"], row["event_date"])
    }
    assert [
        event_id
        for (event_id,) in collect_sorted_rows(job.quarantine.read(), "event_id")
    ] == sorted(invalid_ids)


def test_outcome_tracking(spark, awkward, folders):
    job = OutcomeStream(spark, *folders, awkward, OUTCOME)
    feed_with_restart(job, stopped_at(job.outcomes, "upsert"))
    assert_matches_sql(job.outcomes.read(), awkward, streams_sql.SCORE_OUTCOMES)


def test_late_arriving_file_does_not_overwrite_newer_records(spark, folders):
    job = DeliveryStream(spark, *folders)
    period = date(2025, 11, 30)
    # Deliberately invalid line: missing UPN and invalid gender.
    invalid_line = make_data_line("").replace("X", "?")
    write_landing_file(
        job,
        make_file_lines(
            1, period, datetime(2025, 12, 2), make_data_line(1, "Newer"), invalid_line
        ),
    )
    with stopped_at(job.receiver.received, "upsert"):
        job.catch_up()
    write_landing_file(
        job,
        make_file_lines(2, period, datetime(2025, 12, 1), make_data_line(1, "Older")),
    )
    job.start(max_files=1).awaitTermination()
    assert collect_sorted_rows(job.receiver.received.read(), "Surname") == [("Newer",)]
    quarantined = collect_sorted_rows(
        job.receiver.quarantine.read(), "line_no", "broken_rules"
    )
    assert quarantined == [(3, "upn_missing; gender_invalid")]


def test_deduplication_handles_empty_batches_and_pre_epoch_timestamps(spark, tmp_path):
    id_store = SeenIdStore(spark, str(tmp_path), "event_id", "recorded_at")
    old_event = event(1, 1, "fall", date(1969, 12, 31))
    new_event = event(2, 1, "fall", date(2025, 1, 1))
    batches = [
        ([], []),
        ([old_event, old_event], [(1,)]),
        ([], []),
        ([new_event, old_event], [(2,)]),
    ]
    for batch_id, (rows, expected) in enumerate(batches):
        deduplicated_df = id_store.new_rows(table(spark, "care_events", rows), batch_id)
        id_store.remember(deduplicated_df, batch_id)
        assert collect_sorted_rows(deduplicated_df, "event_id") == expected


def test_large_batch_partitions_respect_max_task_rows(spark, folders, configure):
    def get_partition_sizes(df):
        partition_ids_df = df.select(F.spark_partition_id().alias("task"))
        return [size for _, size in partition_ids_df.groupBy("task").count().collect()]

    def make_fall_events(event_ids):
        rows = [event(n, n % 600, "fall", date(2025, 1, 1)) for n in event_ids]
        return table(spark, "care_events", rows)

    configure("spark.wardline.maxTaskRows", "100")
    job = EventCountStream(spark, *folders)
    for batch_id, batch_df in enumerate(
        [make_fall_events([*range(600)] * 2), make_fall_events(range(1200))]
    ):
        sizes = get_partition_sizes(job.seen.new_rows(batch_df, batch_id))
        assert sum(sizes) == 600 and max(sizes) <= 100
        job.apply_batch(batch_df, batch_id)
    assert max(get_partition_sizes(job.counts.read())) <= 100
    assert collect_sorted_rows(job.counts.read(), "person_id", "n_events") == [
        (n, 2) for n in range(600)
    ]


def test_backfill_uses_concurrent_writers_to_avoid_sorting(spark, folders, monkeypatch):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_parquet = DataFrameWriter.parquet
    writer_limits = []

    def parquet_spy(writer, path):
        writer_limits.append(int(spark.conf.get(conf_key)))
        original_parquet(writer, path)

    job = EventCountStream(spark, *folders)
    original_limit = spark.conf.get(conf_key)
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    history_df = table(
        spark, "care_events", [event(n, 1, "fall", date(2025, 1, 1)) for n in range(6)]
    )
    job.back_fill(history_df, F.col("event_id") % 2)
    assert writer_limits[0] >= 2 and spark.conf.get(conf_key) == original_limit
    assert collect_sorted_rows(job.counts.read(), "n_events") == [(6,)]


def test_extract_stream_uses_configured_key_source(spark, folders, tmp_path):
    tables = write_tables(tmp_path / "tables", person=[person(1)])
    job = ExtractStream(spark, *folders, tables, KeySource.PERSON_ID)
    write_landing_file(job, [change(1, "person", 1, "I")])
    job.catch_up()
    assert collect_sorted_rows(job.target.read(), "op", "UPN") == [("upsert", "1")]
