"""Tests for risk bands, metrics and drift, using synthetic data and hand-computed results."""

from datetime import date
from math import log

import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.support.people import address, event, person
from tests.support.results import collect_sorted_rows
from tests.support.tables import write_tables
from wardline.queries import monitoring, scores
from wardline.risk import drift, evaluation
from wardline.sources.tables import create_small_dataframe

JANUARY, JULY = date(2025, 1, 1), date(2025, 7, 1)


@pytest.fixture(scope="module")
def scored(tmp_path_factory):
    """Write six valid scores per month (one High, one Medium). Only January's labels are mature.

    People 1 and 3 have a fall within its 12-month horizon; person 2's fall is one day outside it.
    """
    scores_by_month = {
        JANUARY: [1.0, 1.0, 0.3, 0.1, 0.0, 0.0, -1.0],
        JULY: [0.1, 0.9, 0.1, 0.8, 0, 0, None],
    }
    events = [event(1, 1, "fall", JANUARY), event(3, 3, "fall", date(2025, 12, 31))]
    events += [event(2, 2, "fall", date(2026, 1, 1))]
    events += [
        event(10 + n, 1, "deficit", date(2020, 1, 1), code=f"D0{n}")
        for n in range(1, 6)
    ]
    return write_tables(
        tmp_path_factory.mktemp("scored"),
        person=[
            person(1, gender="F"),
            person(2, gender="female"),
            person(3),
            person(4),
        ],
        address=[address(n, n, area_id=min(n, 2)) for n in (1, 2, 3)],
        areas=[{"area_id": n, "district": "North", "team": f"T{n}"} for n in (1, 2)],
        care_events=[*events, event(20, 2, "assessment", date(2020, 1, 1), amount=6)],
        risk_scores=[
            {"person_id": person_id, "as_of": month, "score": score}
            for month, month_scores in scores_by_month.items()
            for person_id, score in enumerate(month_scores, start=1)
        ],
    )


@pytest.fixture(scope="module")
def drifted(spark):
    """Return value counts for a baseline (cut points 1, 2) and a month with fewer 1s, a 3 and a null."""
    rows = [(JANUARY, x, label) for x, label in [(1, 0), (1, 0), (2, 0), (2, 1)]]
    rows += [(JULY, x, label) for x, label in [(1, 1), (2, 1), (3, 0), (None, None)]]
    df = create_small_dataframe(spark, rows, "as_of date, x int, label int")
    return drift.value_counts(df, F.col("as_of") == JANUARY, ["x"])


def test_calibration(spark, scored):
    assert collect_sorted_rows(monitoring.calibration_report(spark, scored)) == [
        approx((0, 6, 2.4 / 6, 2 / 6, (1 + 0.49 + 0.01) / 6)),
        (1, 2, 0, 0, 0),
        approx((2, 1, 0.1, 0, 0.01)),
        approx((4, 1, 0.3, 1, 0.49)),
        (10, 2, 1, 0.5, 0.5),
    ]


def test_metrics_at_capacity(spark, scored):
    assert collect_sorted_rows(monitoring.metrics_at_capacity(spark, scored)) == [
        (JANUARY, "high_band", 1, 2, 1, 1, 0.5),
        (JANUARY, "top_200", 6, 2, 2, approx(1 / 3), 1),
    ]


def test_fairness(spark, scored):
    assert collect_sorted_rows(
        monitoring.fairness_report(spark, scored).filter("dimension = 'sex'")
    ) == [
        ("sex", "F", 2, 1, 1, 1, 1, 1, 0.5),
        ("sex", "X", 2, 1, 0, 0, None, approx(0.2), 0.5),
        ("sex", "unknown", 2, 0, 0, None, None, 0, 0),
    ]


def test_risk_band_can_increase_when_score_decreases(spark, scored):
    assert collect_sorted_rows(scores.get_rising_risk(spark, scored)) == [
        (2, JULY, "Medium", "High", 1, 0.9),
        (4, JULY, "Low", "Medium", 0.1, 0.8),
    ]


def test_commissioner_summary(spark, scored):
    summary_df = scores.build_commissioner_summary(spark, scored).filter(
        F.col("as_of") == JANUARY
    )
    assert collect_sorted_rows(summary_df.drop("as_of")) == [
        ("council", "all", "all", 1, 1, 4, approx(2.4)),
        ("district", "North", "all", 1, 1, 1, approx(2.3)),
        ("district", "unknown", "all", 0, 0, 3, approx(0.1)),
        ("team", "North", "T1", 1, 0, 0, 1),
        ("team", "North", "T2", 0, 1, 1, approx(1.3)),
        ("team", "unknown", "unknown", 0, 0, 3, approx(0.1)),
    ]


def test_compare_bands_with_frailty(spark, scored):
    comparison_df = scores.compare_bands_with_frailty(spark, scored).filter(
        F.col("as_of") == JANUARY
    )
    assert collect_sorted_rows(comparison_df.drop("as_of")) == [
        ("frailty_index", "fit", 0, 1, 2, approx(1.4 / 3)),
        ("frailty_index", "mild", 1, 0, 0, 1),
        ("frailty_scale", "6", 0, 1, 0, 1),
        ("frailty_scale", "unknown", 1, 0, 2, approx(1.4 / 3)),
    ]


def test_population_stability(drifted):
    expected_psi = (0.25 - 0.5) * log(0.25 / 0.5) * 2 + (0.25 - 0.0001) * log(
        0.25 / 0.0001
    ) * 2
    assert collect_sorted_rows(drift.compute_psi(drifted)) == [
        (JULY, "x", approx(expected_psi), 0, 0.25)
    ]


def test_ks_distance(drifted):
    assert collect_sorted_rows(drift.compute_ks_distances(drifted)) == [
        (JULY, "x", 4, 3, approx(1 - 2 / 3))
    ]


def test_concept_drift(drifted):
    assert collect_sorted_rows(
        drift.compute_concept_drift(drifted).drop("as_of", "feature")
    ) == [
        (0, 1, 1, 0, None),
        (1, 1, 1, 0.5, 2),
        (2, 1, 0, None, None),
    ]


def test_control_chart_alerts_when_recall_drops_after_six_stable_months(spark):
    rows = [
        (date(2024, month, 1), score, int(is_positive), band)
        for month in range(1, 9)
        for score, band, is_positive in [
            (0.9, "High", month != 7),
            (0.1, "Low", month == 7),
        ]
    ]
    banded_df = create_small_dataframe(
        spark, rows, "as_of date, score double, label int, band string"
    )
    chart_rows = collect_sorted_rows(
        evaluation.build_control_chart(banded_df).filter("metric = 'recall'")
    )
    three_sigma = 3 * (1 / 6) ** 0.5
    assert [row[2:] for row in chart_rows[5:]] == [
        (1, None, None, None, False),
        (0, 1, 1, 1, True),
        (
            1,
            approx(5 / 6),
            approx(5 / 6 - three_sigma),
            approx(5 / 6 + three_sigma),
            False,
        ),
    ]
