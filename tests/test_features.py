"""Tests for point-in-time feature correctness and per-date feature store rebuilds and refreshes."""

from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support.people import event, person
from tests.support.results import (
    assert_matches_sql,
    evaluate_expression,
    collect_sorted_rows,
)
from tests.support.stops import stopped_at
from tests.support.tables import table, write_tables
from wardline.functions.dates import timestamp_literal
from wardline.plans.feature_store import FeatureStore
from wardline.queries.features import feat_care_escalation
from wardline.queries.features_sql import CARE_ESCALATION, FEATURE_STORE, RISK_COHORT
from wardline.queries.settings import OUTCOME, PERIODS, SCORING_DATES
from wardline.risk import clinical
from wardline.risk.cohort import (
    TEST,
    VALIDATION,
    Outcome,
    SplitPeriods,
    build_cohort,
    prefilter_cohort_events,
    with_labels,
)
from wardline.risk.features import build_event_features
from wardline.sources.tables import RiskTables

JANUARY, JULY = date(2024, 1, 1), date(2024, 7, 1)


def test_features_ignore_future_events_and_duplicates(spark, awkward):
    person_df, *_, events_df = RiskTables.read(spark, awkward)
    known_events_df = events_df.filter(
        (F.col("event_date") < JULY) & (F.col("recorded_at") < timestamp_literal(JULY))
    )

    def collect_july_features(df, dates):
        features_df = build_event_features(person_df, df, dates, OUTCOME)
        return collect_sorted_rows(
            features_df.filter(F.col("as_of") == JULY).drop("label")
        )

    monthly_dates = [date(2024, month, 1) for month in range(12, 0, -1)]
    assert collect_july_features(
        known_events_df.distinct(), [JULY]
    ) == collect_july_features(events_df.union(events_df), monthly_dates)


def test_late_arriving_care_package_affects_only_later_dates(spark):
    packages = [
        event(1, 1, "care_package", date(2023, 8, 1), amount=10),
        event(
            2,
            1,
            "care_package",
            date(2023, 9, 1),
            amount=2,
            recorded_at=datetime(2024, 1, 1),
        ),
        event(3, 1, "care_package", date(2023, 10, 1), amount=7),
    ]
    cohort_df = build_cohort(table(spark, "person", [person(1)]), [JANUARY, JULY])
    care_hours_df = clinical.with_care_hours(
        cohort_df, table(spark, "care_events", packages), [JANUARY, JULY]
    )
    columns = ("as_of", "care_hours", "care_increases_12m", "hours_added_12m")
    assert collect_sorted_rows(care_hours_df, *columns) == [
        (JANUARY, 7, 0, 0),
        (JULY, 7, 1, 5),
    ]


def test_counts_care_increases_across_range_partitions(spark, tmp_path, many_tasks):
    event_dates = [date(2022, 12, 31), date(2023, 1, 1), date(2023, 9, 1)]
    packages = [
        event(n, 1, "care_package", event_dates[n % 3], amount=n * n % 97)
        for n in range(900)
    ]
    tables_dir = write_tables(tmp_path, person=[person(1)], care_events=packages * 2)
    assert_matches_sql(
        feat_care_escalation(spark, tables_dir), tables_dir, CARE_ESCALATION
    )


def test_prefilter_drops_events_of_people_over_max_age_on_all_dates(spark):
    birth_dates = [datetime(1900, 1, 1), datetime(1913, 1, 1), datetime(1913, 1, 2)]
    person_df = table(
        spark, "person", [person(n, dob=dob) for n, dob in enumerate(birth_dates)]
    )
    events_df = table(
        spark, "care_events", [event(n, n, "fall", JANUARY) for n in range(3)]
    )
    assert collect_sorted_rows(
        prefilter_cohort_events(events_df, person_df, [JULY, JANUARY]), "person_id"
    ) == [(2,)]


def test_late_arriving_assessment_does_not_replace_newer_one(spark):
    assessments = [
        event(1, 1, "assessment", date(2023, 9, 1), amount=5),
        event(
            2,
            1,
            "assessment",
            date(2023, 8, 1),
            amount=3,
            recorded_at=datetime(2024, 2, 1),
        ),
    ]
    dates = [date(2023, 7, 1), JANUARY, JULY, date(2025, 1, 1)]
    cohort_df = build_cohort(table(spark, "person", [person(1)]), dates)
    assessed_df = clinical.with_assessment(
        cohort_df, table(spark, "care_events", assessments), dates
    )
    assert collect_sorted_rows(assessed_df, "as_of", "frailty_scale") == list(
        zip(dates, [None, 5, 5, 5])
    )


def test_outcome_is_configurable(spark):
    events = [
        event(1, 1, "alarm", date(2024, 3, 31)),
        event(2, 2, "alarm", date(2024, 4, 1)),
    ]
    events.append(event(3, 2, "fall", JANUARY))
    cohort_df = build_cohort(
        table(spark, "person", [person(1), person(2)]), [JANUARY, JULY]
    )
    outcome = Outcome(data_end=date(2024, 9, 30), kinds=("alarm",), horizon_months=3)
    labelled_df = with_labels(cohort_df, table(spark, "care_events", events), outcome)
    labels = [
        label
        for *_, label in collect_sorted_rows(labelled_df, "as_of", "person_id", "label")
    ]
    assert labels == [1, 0, None, None]


@pytest.mark.parametrize(
    "end", [date(2025, 2, 28), date(2024, 2, 28), date(2025, 3, 30), JULY]
)
@pytest.mark.parametrize("months", [1, 12])
def test_label_maturity_cutoff_is_consistent_with_add_months(spark, end, months):
    cutoff = Outcome(end, horizon_months=months).last_start(end)
    rows = [(cutoff,), (cutoff + timedelta(days=1),)]
    assert evaluate_expression(
        spark, F.add_months("day", months) <= end, "day date", rows
    ) == [True, False]


def test_split_periods_leave_gap_for_outcome_horizon():
    held_out_dates = PERIODS.dates_in(SCORING_DATES, VALIDATION, TEST)
    assert held_out_dates == [date(2023, 7, 1), date(2024, 7, 1), date(2025, 1, 1)]
    with pytest.raises(ValueError, match="validation"):
        SplitPeriods(JULY, JANUARY, OUTCOME)


def test_scoring_dates_must_be_first_of_month(spark, empty):
    person_df, *_, events_df = RiskTables.read(spark, empty)
    with pytest.raises(ValueError, match="first of a month"):
        build_event_features(person_df, events_df, [date(2024, 1, 15)], OUTCOME)


def test_resumed_refresh_matches_full_build_and_skips_unchanged_partitions(
    spark, awkward, tmp_path
):
    tables = RiskTables.read(spark, awkward)
    store = FeatureStore(spark, str(tmp_path))
    store.build(
        tables, SCORING_DATES[:-1], replace(OUTCOME, data_end=SCORING_DATES[-2])
    )
    partitions_before = store.table.folders()
    with stopped_at(store.table, "replace_partitions"):
        store.refresh(tables, SCORING_DATES, OUTCOME)
    assert store.table.folders() == partitions_before

    store.refresh(tables, SCORING_DATES, OUTCOME)
    partitions_after = store.table.folders()
    assert {
        as_of
        for as_of in partitions_after
        if partitions_after[as_of] != partitions_before.get(as_of)
    } == {"2025-01-01", "2026-01-01"}
    assert store.refresh(tables, SCORING_DATES, OUTCOME).isEmpty()
    assert store.table.folders() == partitions_after

    assert store.outcome() == OUTCOME
    with pytest.raises(ValueError, match="another definition"):
        store.build(tables, [JULY], replace(OUTCOME, horizon_months=6))
    store.build(tables, [JULY], OUTCOME)
    assert_matches_sql(store.read(), awkward, FEATURE_STORE)
    assert_matches_sql(
        store.implausible_ages.read(), awkward, f"{RISK_COHORT} AND age > 110"
    )
    assert collect_sorted_rows(store.read([JULY]).select("as_of").distinct()) == [
        (JULY,)
    ]


def test_refresh_removes_people_deleted_from_source(spark, empty, tmp_path):
    def make_risk_tables(*person_ids):
        person_df = table(spark, "person", map(person, person_ids))
        return RiskTables.read(spark, empty)._replace(person=person_df)

    store = FeatureStore(spark, str(tmp_path))
    store.build(make_risk_tables(1, 2), [JULY], OUTCOME)
    changes_df = store.refresh(make_risk_tables(2), [JULY], OUTCOME)
    assert collect_sorted_rows(changes_df) == [(1, JULY, "removed", 0, None)]
    assert collect_sorted_rows(store.read(), "person_id") == [(2,)]
