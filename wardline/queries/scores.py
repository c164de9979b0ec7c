"""Queries on the production model's scores: risk bands, worklists and recalibration."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.plans.scoring import write_worklists
from wardline.queries.settings import OUTCOME, SCORING_DATES
from wardline.risk import banding, evaluation
from wardline.risk.calibration import IsotonicMap, PlattCurve
from wardline.sources.scratch import materialize, new_scratch_path
from wardline.sources.tables import read_table, read_tables

# Calibration is fitted on scores before the first date, whose outcomes were known by the second.
CALIBRATED_ON_SCORES_BEFORE = date(2024, 1, 1)
CALIBRATION_APPLIES_FROM = date(2025, 1, 1)


def band_by_capacity(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each month's scores to the High (top 5%), Medium (next 15%) or Low band."""
    return banding.with_bands(_read_valid_scores(spark, folder)).drop("group_size")


def team_worklists(spark: SparkSession, folder: str) -> DataFrame:
    """Write each team's monthly worklist, capped at its visit capacity."""
    location_tables = read_tables(spark, folder, "address", "areas")
    worklists = banding.build_team_worklists(
        _read_valid_scores(spark, folder), *location_tables
    )
    return write_worklists(worklists, f"{new_scratch_path(spark, 'scoring')}/worklists")


def get_rising_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return residents whose risk band is higher than it was six months earlier."""
    return banding.rising_risk(band_by_capacity(spark, folder))


def build_commissioner_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate band counts and expected events by month, district and team, with subtotals."""
    location_tables = read_tables(spark, folder, "address", "areas")
    return banding.commissioner_summary(
        band_by_capacity(spark, folder), *location_tables
    )


def compare_bands_with_frailty(spark: SparkSession, folder: str) -> DataFrame:
    """Compare risk bands with the frailty index and the clinical frailty scale."""
    person, events = read_tables(spark, folder, "person", "care_events")
    return banding.anchor_check(
        _read_valid_scores(spark, folder), person, events, SCORING_DATES
    )


def calibrate_platt(spark: SparkSession, folder: str) -> DataFrame:
    """Fit Platt scaling on matured outcomes, save the model and apply it to recent scores."""
    recent_scores = _read_valid_scores(spark, folder).filter(
        F.col("as_of") >= CALIBRATION_APPLIES_FROM
    )
    calibrator = PlattCurve.fit(_get_calibration_counts(spark, folder))
    if calibrator is None:
        return _with_null_probability(recent_scores)
    calibrator.save(spark, new_scratch_path(spark, "calibration"))
    return recent_scores.withColumn("p", calibrator.apply(F.col("score")))


def calibrate_isotonic(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save an isotonic calibrator, and return the probability for each distinct score."""
    counts = materialize(_get_calibration_counts(spark, folder))
    calibrator = IsotonicMap.fit(counts)
    if calibrator is None:
        return _with_null_probability(counts)
    calibrator.save(spark, new_scratch_path(spark, "calibration"))
    return calibrator.with_p(counts)


def _read_valid_scores(spark: SparkSession, folder: str) -> DataFrame:
    return banding.filter_valid_scores(read_table(spark, folder, "risk_scores"))


def _get_calibration_counts(spark: SparkSession, folder: str) -> DataFrame:
    scores, events = read_tables(spark, folder, "risk_scores", "care_events")
    calibration_scores = scores.filter(F.col("as_of") < CALIBRATED_ON_SCORES_BEFORE)
    return evaluation.count_by_score(
        evaluation.get_matured_scores(calibration_scores, events, OUTCOME)
    )


def _with_null_probability(df: DataFrame) -> DataFrame:
    return df.withColumn("p", F.lit(None).cast("double"))
