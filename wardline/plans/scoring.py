"""Monthly scoring job.

Output directory layout::

    scores                                a stored table partitioned by month
    worklists/month=<date>/list=<team>    plain Parquet, each directory distributed separately
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.text import safe_folder_name
from wardline.risk import banding
from wardline.risk.cohort import ROW_KEY
from wardline.risk.models import RiskModel
from wardline.session import run_concurrently, get_shuffle_partitions
from wardline.sources import files
from wardline.sources.scratch import materialize
from wardline.sources.stored import StoredTable

_RANKS_PER_TASK = 1_000_000


def get_score_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of all monthly scores under ``output``."""
    return StoredTable(spark, f"{output}/scores", "as_of")


def run_monthly_scoring(
    features: DataFrame,
    as_of: date,
    model_path: str,
    address: DataFrame,
    areas: DataFrame,
    output: str,
    allow_uncalibrated: bool = False,
) -> None:
    """Score the features for ``as_of`` with a saved model, overwriting only that month.

    Each resident gets a calibrated ``p``, a ``risk_rank``, a ``band`` and their top ``reasons``.
    An uncalibrated model requires ``allow_uncalibrated``, and its rows have ``calibrated`` false.
    """
    spark = features.sparkSession
    model = RiskModel.load(spark, model_path)
    scored_df = materialize(model.score(features, as_of, allow_uncalibrated))

    def store_scores() -> None:
        banded_df = banding.with_bands(scored_df, score="p")
        output_df = banded_df.select(
            *ROW_KEY, "p", "risk_rank", "band", "reasons", "calibrated"
        )
        get_score_table(spark, output).replace_partitions(output_df, [as_of])

    def store_worklists() -> None:
        worklists_df = banding.build_team_worklists(
            scored_df.withColumnRenamed("p", "score"), address, areas
        )
        _write_per_team(worklists_df, f"{output}/worklists/month={as_of}")

    run_concurrently(spark, store_scores, store_worklists)


def write_worklists(worklists_df: DataFrame, path: str) -> DataFrame:
    """Write worklists for multiple months, partitioned by month and team, and read them back."""
    return _write_per_team(worklists_df, path, month=F.col("as_of"))


def _write_per_team(
    worklists_df: DataFrame, path: str, **parent_partitions: Column
) -> DataFrame:
    """Write worklists partitioned on column copies, so a standalone file still names its team."""
    partition_columns = parent_partitions | {"list": safe_folder_name(F.col("team"))}
    # Creating many small files is slow, so spread the writes over all tasks even with few rows.
    rank_bucket = F.floor(F.col("list_rank") / _RANKS_PER_TASK)
    sorted_df = (
        worklists_df.withColumns(partition_columns)
        .repartition(
            get_shuffle_partitions(worklists_df.sparkSession),
            *partition_columns,
            rank_bucket,
        )
        .sortWithinPartitions(*partition_columns, "list_rank")
    )
    return files.write_table(
        sorted_df, path, partition_by=list(partition_columns)
    ).drop(*partition_columns)
