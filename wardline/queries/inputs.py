"""Derived input tables shared by the predefined queries."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardline.queries.settings import OUTCOME, PERIODS, SCORING_DATES
from wardline.risk.circumstances import get_protected_attributes
from wardline.risk.cohort import build_plausible_cohort, with_labels
from wardline.risk.features import build_feature_table
from wardline.risk.models import ModelData
from wardline.sources.scratch import as_parquet
from wardline.sources.tables import RiskTables, read_tables


def build_labelled_rows(
    spark: SparkSession, folder: str, scoring_dates: Sequence[date] = SCORING_DATES
) -> DataFrame:
    """Build the labelled cohort: the same rows as the feature table, with only age and label."""
    person, events = read_tables(spark, folder, "person", "care_events")
    return with_labels(build_plausible_cohort(person, scoring_dates), events, OUTCOME)


def build_feature_rows(
    spark: SparkSession, folder: str, scoring_dates: Sequence[date] = SCORING_DATES
) -> DataFrame:
    """Build the feature table without materializing it, for reports that read it only once."""
    return build_feature_table(RiskTables.read(spark, folder), scoring_dates, OUTCOME)


def build_model_data(
    spark: SparkSession, folder: str, scoring_dates: Sequence[date] = SCORING_DATES
) -> ModelData:
    """Write the feature table to Parquet, partitioned by scoring date, and split it by period."""
    features = as_parquet(
        build_feature_rows(spark, folder, scoring_dates), "features", "as_of"
    )
    return ModelData.of(features, PERIODS)


def load_protected_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Load each person's protected attributes for fairness evaluation."""
    return get_protected_attributes(
        *read_tables(spark, folder, "person", "address", "areas")
    )
