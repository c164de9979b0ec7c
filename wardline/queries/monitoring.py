"""Queries that monitor the production model's accuracy, calibration, fairness and drift."""

from pyspark.sql import DataFrame, SparkSession

from wardline.plans.monitoring import run_monitoring
from wardline.queries.inputs import load_protected_attributes
from wardline.queries.settings import OUTCOME, PERIODS, RETRAINING_POLICY, SCORING_DATES
from wardline.risk import drift, evaluation
from wardline.risk.banding import with_bands
from wardline.risk.features import build_event_features
from wardline.sources.scratch import new_scratch_path
from wardline.sources.tables import read_table, read_tables


def pr_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision-recall AUC, the primary metric, for each month with matured labels."""
    return evaluation.pr_auc(_load_matured_scores(spark, folder))


def metrics_at_capacity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision and recall at visit capacity for each month with matured labels."""
    return evaluation.compute_metrics_at_capacity(
        with_bands(_load_matured_scores(spark, folder))
    )


def calibration_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report predicted versus observed risk by score bin, with the Brier score."""
    return evaluation.build_calibration_report(_load_matured_scores(spark, folder))


def fairness_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report recall, precision and calibration by deprivation, ethnicity, sex and age."""
    banded_scores = with_bands(_load_matured_scores(spark, folder))
    return evaluation.build_fairness_report(
        banded_scores, load_protected_attributes(spark, folder)
    )


def fairness_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each group's recall is markedly lower than that of the other groups."""
    banded_scores = with_bands(_load_matured_scores(spark, folder))
    return evaluation.detect_under_flagging(
        banded_scores, load_protected_attributes(spark, folder)
    )


def backtest_control_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Compute three metrics per month with matured labels, flagging any below its control limit."""
    return evaluation.build_control_chart(
        with_bands(_load_matured_scores(spark, folder))
    )


def drift_psi(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the population stability index of key features and their missingness vs. training."""
    return drift.compute_psi(_count_feature_values(spark, folder))


def drift_ks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each key feature's Kolmogorov-Smirnov distance from its training distribution."""
    return drift.compute_ks_distances(_count_feature_values(spark, folder))


def drift_concept(spark: SparkSession, folder: str) -> DataFrame:
    """Measure concept drift since training in each key feature's association with the outcome."""
    return drift.compute_concept_drift(_count_feature_values(spark, folder))


def drift_coding(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each month's code distribution with the prior year to find when coding changed."""
    return drift.compute_coding_drift(read_table(spark, folder, "care_events"))


def monitoring_run(spark: SparkSession, folder: str) -> DataFrame:
    """Write the monitoring tables and return each month's retraining decision and reasons."""
    return run_monitoring(
        _build_key_features(spark, folder),
        *read_tables(spark, folder, "risk_scores", "care_events"),
        load_protected_attributes(spark, folder),
        PERIODS,
        RETRAINING_POLICY,
        new_scratch_path(spark, "monitoring"),
    )


def _load_matured_scores(spark: SparkSession, folder: str) -> DataFrame:
    scores, events = read_tables(spark, folder, "risk_scores", "care_events")
    return evaluation.get_matured_scores(scores, events, OUTCOME)


def _build_key_features(spark: SparkSession, folder: str) -> DataFrame:
    person, events = read_tables(spark, folder, "person", "care_events")
    return build_event_features(person, events, SCORING_DATES, OUTCOME)


def _count_feature_values(spark: SparkSession, folder: str) -> DataFrame:
    return drift.value_counts(_build_key_features(spark, folder), PERIODS.is_training())
