"""Incremental extract driven by the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators import changes
from wardline.operators.extract import FIELD_NAMES, KeySource
from wardline.session import run_concurrently
from wardline.sources import files
from wardline.sources.run_log import RunLog
from wardline.sources.scratch import materialize
from wardline.sources.stored import KeyedTable
from wardline.sources.tables import SourceTables
from wardline.streaming.feeds import FileStreamJob
from wardline.streaming.repeats import SeenIdStore

_LOG_COLUMNS = dict.fromkeys(
    ["batch_id", "n_changes", "n_persons", "n_upserts"], "bigint"
)


class ExtractStream(FileStreamJob):
    """Maintains one row per changed person in ``target`` and appends batch totals to ``log``.

    Each row holds ``op``, ``last_version``, ``n_changes`` and the twelve extract fields as of the
    ``batch_id`` that last updated the person. Only people with new changes are re-extracted.
    """

    table = "change_log"

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        output: str,
        source_folder: str,
        key: KeySource = KeySource.UPN,
    ):
        super().__init__(spark, landing, output)
        files.record_or_verify_settings(spark, output, key_source=key)
        self.source_folder, self.key = source_folder, key
        self.seen = SeenIdStore(spark, f"{output}/seen", "version", "committed_at")
        self.target = KeyedTable(
            spark, f"{output}/extract", "person_id", _merge_person_changes
        )
        self.log = RunLog(spark, f"{output}/batch_log", _LOG_COLUMNS)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self.log.last("batch_id", default=-1):
            return
        changes_df = self.seen.new_rows(
            batch_df.select("version", "person_id", "committed_at"), batch_id
        )
        _, totals = run_concurrently(
            self.spark,
            lambda: self.seen.remember(changes_df, batch_id),
            lambda: self._extract(changes_df, batch_id),
        )
        self.log.append(batch_id=batch_id, **totals)

    def _extract(self, changes_df: DataFrame, batch_id: int) -> dict[str, int]:
        changed_people_df = changes_df.groupBy("person_id").agg(
            F.max("version").alias("last_version"), F.count("*").alias("n_changes")
        )
        sources = SourceTables.read(self.spark, self.source_folder)
        delta_df = materialize(changes.re_extract(sources, changed_people_df, self.key))
        self.target.upsert(
            delta_df.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id
        )
        return changes.delta_totals(delta_df).first().asDict()


def _merge_person_changes(rows: DataFrame) -> DataFrame:
    per_person_df = rows.groupBy("person_id").agg(
        F.max("last_version").alias("last_version"),
        F.sum("n_changes").alias("n_changes"),
        F.max_by(F.struct("op", *FIELD_NAMES), "batch_id").alias("latest"),
        F.max("batch_id").alias("batch_id"),
    )
    latest_fields = [f"latest.{name}" for name in FIELD_NAMES]
    return per_person_df.select(
        "person_id",
        "latest.op",
        "last_version",
        "n_changes",
        *latest_fields,
        "batch_id",
    )
