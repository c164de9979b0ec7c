"""Boundary tests for features and analyses, using synthetic residents and hand-computed results."""

import math
from datetime import date, datetime
from decimal import Decimal
from itertools import count

import pytest

from tests.support.people import address, event, person
from tests.support.results import collect_sorted_rows
from tests.support.tables import write_tables
from wardline.queries import exploration as exploration_queries
from wardline.queries import features
from wardline.risk import exploration
from wardline.risk.correlation import compute_correlations
from wardline.sources.tables import create_small_dataframe

JULY = date(2024, 7, 1)
JUNE_30 = date(2024, 6, 30)
YEAR_BEFORE = date(2023, 7, 1)
TOO_EARLY = date(2023, 6, 30)
LATE_ARRIVAL = {"recorded_at": datetime(2024, 7, 1)}


@pytest.fixture(scope="module")
def history(tmp_path_factory):
    """Write duplicated events on both sides of every boundary for person 1, and none for person 2."""
    event_ids = count(1)

    def make_event(event_date, kind, **overrides):
        return event(next(event_ids), 1, kind, event_date, **overrides)

    events = [
        make_event(date(2024, 5, 1), "assessment", amount=3),
        make_event(date(2024, 5, 1), "assessment", amount=5),
        make_event(
            date(2024, 5, 1),
            "assessment",
            amount=2,
            recorded_at=datetime(2024, 5, 1, 9),
        ),
        make_event(date(2024, 6, 1), "assessment", amount=10),
        make_event(date(2024, 6, 2), "assessment", amount=8, **LATE_ARRIVAL),
        *[
            make_event(day, "fall")
            for day in (TOO_EARLY, YEAR_BEFORE, date(2024, 1, 1), JULY)
        ],
        make_event(date(2023, 12, 31), "ae_visit"),
        make_event(JUNE_30, "alarm", **LATE_ARRIVAL),
        make_event(
            date(2024, 6, 28), "emergency_admission", end_date=date(2024, 7, 20)
        ),
        make_event(date(2023, 8, 1), "emergency_admission", end_date=date(2023, 7, 30)),
        make_event(date(2024, 2, 27), "planned_admission", end_date=date(2024, 3, 2)),
        *[
            make_event(date(2011, 1, 1), "diagnosis", code=code)
            for code in ("C1", "C1", "c1", None)
        ],
        *[
            make_event(JUNE_30, "prescription", code="M1", amount=amount)
            for amount in (1, 3, None)
        ],
        *[
            make_event(YEAR_BEFORE, "prescription", code=f"M{n}", amount=n % 2 or None)
            for n in range(2, 6)
        ],
        make_event(TOO_EARLY, "prescription", code="M6", amount=3),
        *[
            make_event(day, "gp_contact")
            for day in (TOO_EARLY, YEAR_BEFORE, JUNE_30, JUNE_30, JUNE_30)
        ],
        *[
            make_event(JUNE_30, "deficit", code=f"D{n:02d}")
            for n in (0, *range(24, 38))
        ],
    ]
    tables = {"person": [person(1), person(2)], "care_events": events * 2}
    return write_tables(tmp_path_factory.mktemp("history"), **tables)


@pytest.mark.parametrize(
    ("query", "eventful", "uneventful"),
    [
        (
            features.point_in_time_assessment,
            (2, date(2024, 5, 1), 5),
            (None, None, None),
        ),
        (features.feat_event_counts, (1, 2, 0, 1, 1, 2, 0, 3 + 4), (0,) * 8),
        (features.feat_conditions, (2, True), (0, False)),
        (features.feat_polypharmacy, (5, True, False, 3 + 1 + 1), (0, False, False, 0)),
        (features.feat_contact_trend, (4, round((3 - 1) * 5.5 / 143, 6)), (0, 0)),
        (features.feat_frailty_index, (13, 13 / 36, "severe"), (0, 0, "fit")),
    ],
)
def test_event_features(spark, history, query, eventful, uneventful):
    result_df = query(spark, history).filter(f"as_of = '{JULY}'")
    assert collect_sorted_rows(result_df) == [
        (1, JULY, *eventful),
        (2, JULY, *uneventful),
    ]


def test_demographics(spark, tmp_path):
    birth_dates = [(1959, 7, 1), (1959, 7, 2), (1949, 7, 2), (1949, 7, 1), (1939, 7, 1)]
    scores = {1: Decimal(30), 2: Decimal(30), 3: Decimal(10), 4: None}
    tables = write_tables(
        tmp_path,
        person=[person(n, dob=datetime(*dob, 23)) for n, dob in enumerate(birth_dates)],
        address=[
            address(0, 0, address_line_1=" 1 mill rd", postcode="zz1 1zz", area_id=1),
            address(1, 1, address_line_1="1 Mill Rd", postcode="ZZ11ZZ"),
            address(2, 2, address_line_1="2 Mill Rd", postcode="ZZ11ZZ", area_id=2),
            address(
                3, 3, address_line_1="No address given", postcode="ZZ11ZZ", area_id=4
            ),
        ],
        areas=[
            {"area_id": n, "district": f"D{n}", "deprivation_score": scores[n]}
            for n in scores
        ],
    )
    result_df = (
        features.feat_demographics(spark, tables)
        .filter(f"as_of = '{JULY}'")
        .drop("as_of")
    )
    assert collect_sorted_rows(result_df) == [
        (0, "65-74", "D1", 1, 2, 0),
        (2, "65-74", "D2", 4, 1, 1),
        (3, "75-84", "D4", None, None, None),
        (4, "85+", None, None, None, None),
    ]


def test_outliers(spark, tmp_path):
    birth_dates = [
        datetime(1915, 1, 2),
        datetime(1915, 1, 1),
        datetime(2026, 1, 2),
        None,
    ]
    amounts = [
        ("care_package", 168),
        ("care_package", 169),
        ("assessment", 1),
        ("assessment", 0),
    ]
    events = [
        event(n, 1, kind, JULY, amount=amount)
        for n, (kind, amount) in enumerate(amounts)
    ]
    events += [event(9, 1, "planned_admission", JULY, end_date=JUNE_30)] * 2
    tables = write_tables(
        tmp_path,
        person=[person(n, dob=dob) for n, dob in enumerate(birth_dates)],
        dependents=[
            {"id": age, "person_id": 1, "age": age} for age in (-1, 0, 110, 111)
        ],
        care_events=[*events, event(10, 1, "fall", JULY, end_date=JUNE_30)],
    )
    assert collect_sorted_rows(exploration_queries.eda_outliers(spark, tables)) == [
        ("care_hours", 1, 169),
        ("dependent_age", -1, -1),
        ("dependent_age", 111, 111),
        ("frailty_scale", 3, 0),
        ("negative_stay", 9, -1),
        ("person_age", 1, 111),
        ("person_age", 2, -1),
    ]


def test_missingness(spark):
    rows = [(1, None), (1, None), (2, None), (2, 7), (None, 7)]
    df = create_small_dataframe(spark, rows, "deprivation_decile int, x int")
    null_rates_df = exploration.compute_null_rates(df, ["x"])
    assert collect_sorted_rows(null_rates_df) == [
        ("x", "1", 2, 2, 1, None),
        ("x", "2", 2, 1, 0.5, None),
        ("x", "all", 5, 3, 0.6, pytest.approx(-1 / math.sqrt(3))),
        ("x", "unknown", 1, 0, 0, None),
    ]


def test_correlations_exclude_nulls_pairwise(spark):
    rows = [(1, 1, 5, None), (2, 3, 5, 2), (3, 2, None, 1), (None, 9, 5, None)]
    correlations_df = compute_correlations(
        create_small_dataframe(spark, rows, "a int, b int, c int, d int"), "abcd"
    )
    assert collect_sorted_rows(correlations_df.filter("feature_a = 'a'")) == [
        ("a", "b", 3, pytest.approx(0.5), False),
        ("a", "c", 2, None, False),
        ("a", "d", 2, pytest.approx(-1), True),
    ]


def test_segments_count_distinct_people_and_exclude_unlabelled_rows(spark):
    rows = [
        (1, 74, 1, "D", 1),
        (1, 75, 1, "D", 0),
        (2, 75, None, None, 0),
        (3, 90, 1, "D", None),
    ]
    schema = (
        "person_id bigint, age int, deprivation_decile int, district string, label int"
    )
    assert collect_sorted_rows(
        exploration.compute_outcome_rates_by_segment(
            create_small_dataframe(spark, rows, schema)
        )
    ) == [
        ("age_band", "65-74", 1, 1, 1, 1),
        ("age_band", "75-84", 2, 2, 0, 0),
        ("all", "all", 3, 2, 1, pytest.approx(1 / 3)),
        ("deprivation_decile", "1", 2, 1, 1, 0.5),
        ("deprivation_decile", "unknown", 1, 1, 0, 0),
        ("district", "D", 2, 1, 1, 0.5),
        ("district", "unknown", 1, 1, 0, 0),
    ]


def test_class_weights_use_only_training_dates(spark, tmp_path):
    falls = [
        event(1, 1, "fall", date(2021, 6, 30)),
        event(2, 1, "fall", date(2023, 7, 1)),
    ]
    tables = write_tables(tmp_path, person=[person(1)], care_events=falls)
    balance_df = exploration_queries.class_balance(spark, tables)
    assert collect_sorted_rows(balance_df) == [
        (0, 3, 0.75, pytest.approx(2 / 3)),
        (1, 1, 0.25, 2),
    ]
