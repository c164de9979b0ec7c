"""Validate and load extract files as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from wardline.operators.file_checks import judge_lines
from wardline.plans.receive import Receiver
from wardline.sources.scratch import materialize
from wardline.streaming.feeds import FileStreamJob


class DeliveryStream(FileStreamJob):
    """Stateless stream into a ``Receiver``, whose loads are idempotent and order-independent.

    Duplicate UPNs are detected per file, so all lines of a file must arrive together: in one
    Parquet file, or in one folder that is moved in atomically.
    """

    table = "file_lines"

    def __init__(self, spark: SparkSession, landing: str, output: str):
        super().__init__(spark, landing, output)
        self.receiver = Receiver(spark, output)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.receiver.load(materialize(judge_lines(batch_df)))
