"""Base class for streaming jobs: a landing folder source, a checkpoint and a batch handler."""

import uuid
from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardline.session import setting
from wardline.sources import files
from wardline.sources.schemas import SCHEMAS, to_ddl

_MAX_OPEN_FILES = 8


class FileStreamJob(ABC):
    """A streaming job that reads Parquet files recursively from a landing folder.

    The checkpoint and the job's tables are both stored in ``output`` and must be kept together.
    Spark may replay a batch after a restart, so ``apply_batch`` must be idempotent.
    """

    table: str

    def __init__(self, spark: SparkSession, landing: str, output: str):
        self.spark = spark
        self.landing = landing
        self.output = output

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    def start(
        self, interval: str | None = None, max_files: int | None = None
    ) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint.

        The query triggers every ``interval`` if set; otherwise it processes all available files
        and stops. ``max_files`` limits the number of files per micro-batch.
        """
        reader = self.spark.readStream.schema(to_ddl(SCHEMAS[self.table]))
        if max_files is not None:
            reader = reader.option("maxFilesPerTrigger", max_files)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            reader.parquet(self.landing, recursiveFileLookup=True)
            .writeStream.foreachBatch(self.apply_batch)
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> None:
        """Process all available files, then stop."""
        self.start().awaitTermination()

    def back_fill(self, history_df: DataFrame, batch_key: Column) -> None:
        """Backfill historical rows, landing and processing one ``batch_key`` value at a time."""
        staging_dir = files.staging_path(self.landing)
        # Without concurrent writers, each task would first sort all its rows by batch.
        with setting(
            self.spark, "spark.sql.maxConcurrentOutputFileWriters", _MAX_OPEN_FILES
        ):
            history_df.withColumn("batch", batch_key).write.partitionBy(
                "batch"
            ).parquet(staging_dir)
        if not files.list_names(self.spark, staging_dir):
            # Write one empty batch so the job's tables are still created.
            history_df.write.parquet(f"{staging_dir}/empty")
        for name in files.list_names(self.spark, staging_dir):
            files.move(
                self.spark,
                f"{staging_dir}/{name}",
                f"{self.landing}/{uuid.uuid4().hex}",
            )
            self.catch_up()
