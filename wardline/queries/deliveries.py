"""Queries that validate and load extract files delivered by other offices."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.dates import timestamp_literal
from wardline.operators import file_checks
from wardline.plans.receive import Receiver
from wardline.sources.scratch import materialize, new_scratch_path
from wardline.sources.tables import read_table

FIRST_LOAD_DATE = date(2025, 11, 5)


def file_structure_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find lines with encoding, line break, header, quoting, delimiter or field count errors."""
    return file_checks.structure_findings(read_table(spark, folder, "file_lines"))


def file_field_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find lines with a missing mandatory value, an invalid code or number, or a duplicate UPN."""
    return file_checks.field_findings(read_table(spark, folder, "file_lines"))


def file_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's control totals and whether it passed validation."""
    return file_checks.verdicts(read_table(spark, folder, "file_lines"))


def delivery_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the files in two batches, replay the second batch and return the target table."""
    validated_lines = materialize(
        file_checks.judge_lines(read_table(spark, folder, "file_lines"))
    )
    is_first_batch = F.col("sent_at") < timestamp_literal(FIRST_LOAD_DATE)
    receiver = Receiver(spark, new_scratch_path(spark, "deliveries"))
    for batch_filter in (is_first_batch, ~is_first_batch, ~is_first_batch):
        receiver.load(validated_lines.filter(batch_filter))
    return receiver.received.read()
