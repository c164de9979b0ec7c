"""Exploratory data analysis of the care feeds and the feature table."""

from pyspark.sql import DataFrame, SparkSession

from wardline.queries.inputs import build_feature_rows, build_labelled_rows
from wardline.queries.settings import PERIODS, TODAY, TRAINING_DATES
from wardline.risk import exploration
from wardline.risk.circumstances import get_neighbourhood_features
from wardline.risk.correlation import compute_correlations
from wardline.risk.features import FEATURES
from wardline.sources.tables import read_table, read_tables


def eda_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find negative lengths of stay and out-of-range ages, care hours and frailty grades."""
    person, events, dependents = read_tables(
        spark, folder, "person", "care_events", "dependents"
    )
    return exploration.find_rule_violations(person, events, TODAY, dependents)


def eda_missingness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each feature's null rate and the correlation of its missingness with deprivation."""
    return exploration.compute_null_rates(build_feature_rows(spark, folder), FEATURES)


def eda_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations to identify redundant features."""
    return compute_correlations(build_feature_rows(spark, folder), FEATURES)


def eda_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Compute outcome rates by age band, deprivation decile and district."""
    neighbourhood_features = get_neighbourhood_features(
        *read_tables(spark, folder, "address", "areas")
    )
    enriched_df = build_labelled_rows(spark, folder).join(
        neighbourhood_features, "person_id", "left"
    )
    return exploration.compute_outcome_rates_by_segment(enriched_df)


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the class distribution and balanced class weights for the training period."""
    training_df = build_labelled_rows(spark, folder, TRAINING_DATES).withColumn(
        "split", PERIODS.split()
    )
    return exploration.compute_class_balance(training_df).drop("split")


def feature_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute five approximate percentiles per feature and scoring date."""
    return exploration.compute_feature_quantiles(
        build_feature_rows(spark, folder), FEATURES
    )


def late_arrival_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute arrival lag quantiles per feed to help size the lookback window."""
    return exploration.compute_arrival_lags(read_table(spark, folder, "care_events"))


def feed_coverage_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct person counts per feed and month to detect gaps and coding changes."""
    return exploration.estimate_feed_coverage(read_table(spark, folder, "care_events"))
