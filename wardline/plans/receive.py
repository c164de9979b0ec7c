"""Ingest delivered files by upserting them into one table keyed on UPN and period date."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.dates import timestamp_literal
from wardline.operators.extract import FIELD_NAMES
from wardline.session import run_concurrently
from wardline.sources import delimited
from wardline.sources.schemas import SCHEMAS
from wardline.sources.stored import UpsertTable

_KEY_COLUMNS = ("period_date", "UPN")
_VALUE_COLUMNS = (
    *(name for name in FIELD_NAMES if name not in _KEY_COLUMNS),
    "file_id",
    "sent_at",
)


def read_delivery(
    spark: SparkSession, path: str, file_id: int, period_date: date, sent_at: datetime
) -> DataFrame:
    """Read a delivered file or directory of part files into the ``file_lines`` schema."""
    metadata_columns = {
        "file_id": F.lit(file_id).cast("bigint"),
        "period_date": F.lit(period_date),
        "sent_at": timestamp_literal(sent_at),
    }
    return (
        delimited.read_lines(spark, path)
        .withColumns(metadata_columns)
        .select(*SCHEMAS["file_lines"])
    )


class Receiver:
    """Stores valid rows in ``received`` and invalid lines in ``quarantine``, partitioned by period.

    The latest record is chosen by file send time rather than load time, so loads are idempotent
    and can run in any order.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.received = UpsertTable(
            spark, f"{base_dir}/received", _get_latest_records, "period_date"
        )
        self.quarantine = UpsertTable(
            spark, f"{base_dir}/quarantine", _deduplicate, "period_date"
        )

    def load(self, validated_df: DataFrame) -> None:
        """Upsert lines validated by ``file_checks``, rewriting only the affected partitions.

        The input is read more than once, so checkpointing it first is recommended.
        """
        rows = validated_df.filter("is_good").select(*_KEY_COLUMNS, *_VALUE_COLUMNS)
        invalid_df = validated_df.dropna(subset="broken_rules").select(
            *SCHEMAS["file_lines"], "broken_rules"
        )
        run_concurrently(
            validated_df.sparkSession,
            lambda: self.received.upsert(rows),
            lambda: self.quarantine.upsert(invalid_df),
        )


def _get_latest_records(rows: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct(*_VALUE_COLUMNS), F.struct("sent_at", "file_id"))
    return (
        rows.groupBy(*_KEY_COLUMNS)
        .agg(latest.alias("winner"))
        .select(*_KEY_COLUMNS, "winner.*")
    )


def _deduplicate(rows: DataFrame) -> DataFrame:
    return rows.distinct()
