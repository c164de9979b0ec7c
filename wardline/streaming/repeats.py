"""Deduplicate a stream across batches, however far apart the duplicates arrive.

No watermark can safely expire seen IDs, so ``dropDuplicates`` would keep them all in executor
state indefinitely. They are stored in a Parquet table instead. A duplicate has the same timestamp
as its original, so each batch is checked only against IDs from the days it contains.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.session import estimate_num_partitions
from wardline.sources.scratch import materialize
from wardline.sources.stored import MAX_LAYERS, UpsertTable

_DAYS_PER_PARTITION = 256


class SeenIdStore:
    """Stores the IDs seen in a stream, each with its day and the batch it first appeared in.

    A batch is checked only against earlier batches. Its IDs can therefore be stored before, during
    or after processing, and a replay returns the same new rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, id_column: str, time_column: str
    ):
        self.id_column = id_column
        self.day = F.unix_date(F.col(time_column).cast("date")).alias("day")
        partition_by = f"floor(day / {_DAYS_PER_PARTITION})"
        self.table = UpsertTable(spark, path, lambda df: df, partition_by, MAX_LAYERS)

    def new_rows(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Checkpoint and return the distinct rows whose IDs were not seen in earlier batches.

        Rows are repartitioned by ID first, so a larger batch uses more tasks rather than larger
        ones. The same shuffle serves both within-batch deduplication and the anti-join on seen IDs.
        """
        day_counts = dict(batch_df.groupBy(self.day).count().collect())
        spark = self.table.spark
        num_rows = sum(day_counts.values())
        if not (day_counts and self.table.exists()):
            partitioned_df = batch_df.repartition(
                estimate_num_partitions(spark, num_rows), self.id_column
            )
            return materialize(partitioned_df.distinct())
        pruned_df = self.table.read({day // _DAYS_PER_PARTITION for day in day_counts})
        seen_df = pruned_df.filter(
            f"batch_id < {batch_id} AND day IN ({', '.join(map(str, day_counts))})"
        )
        num_partitions = estimate_num_partitions(spark, num_rows + seen_df.count())
        partitioned_df, seen_df = (
            df.repartition(num_partitions, self.id_column) for df in (batch_df, seen_df)
        )
        return materialize(
            partitioned_df.distinct().join(seen_df, self.id_column, "left_anti")
        )

    def remember(self, new_rows_df: DataFrame, batch_id: int) -> None:
        """Store a batch's new IDs idempotently."""
        batch_id_column = F.lit(batch_id).cast("bigint").alias("batch_id")
        self.table.upsert(
            new_rows_df.select(self.id_column, self.day, batch_id_column), batch_id
        )
