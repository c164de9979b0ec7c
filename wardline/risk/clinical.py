"""Point-in-time features from health and care events, as of each scoring date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.dates import month_index
from wardline.functions.text import first_matching_rule
from wardline.operators.ordering import with_range_id
from wardline.operators.shaping import alias_columns
from wardline.risk.cohort import ROW_KEY
from wardline.risk.point_in_time import (
    RECENT_MONTHS,
    AggregateFeatureSpec,
    is_within_months,
    explode_by_scoring_date,
    filter_known_events,
    get_latest_as_of,
)

ADMISSION_KINDS = ("emergency_admission", "planned_admission")
FRAILTY_SCALE_RANGE = (1, 9)
WEEKLY_HOURS_RANGE = (0, 168)

# Deficit codes of the electronic frailty index, and the inclusive upper bound of each category
# (Clegg et al., Age and Ageing, 2016).
DEFICIT_CODES = tuple(f"D{number:02d}" for number in range(1, 37))
FRAILTY_CATEGORIES = {"fit": 0.12, "mild": 0.24, "moderate": 0.36, "severe": 1.0}

_EVENT_ORDER = ("event_date", "recorded_at", "event_id")


def hospital_use_spec() -> AggregateFeatureSpec:
    """Define counts of emergency admissions, A&E visits, falls, alarms and bed days."""
    kind = F.col("kind")
    kind_by_feature = {
        "admissions": "emergency_admission",
        "ae_visits": "ae_visit",
        "falls": "fall",
    }
    sum_exprs = {}
    for name, event_kind in kind_by_feature.items():
        sum_exprs[f"{name}_6m"] = F.when((kind == event_kind) & is_within_months(6), 1)
        sum_exprs[f"{name}_12m"] = F.when(kind == event_kind, 1)
    is_valid_stay = kind.isin(*ADMISSION_KINDS) & (
        F.col("end_date") >= F.col("event_date")
    )
    sum_exprs["alarms_12m"] = F.when(kind == "alarm", 1)
    sum_exprs["bed_days_12m"] = F.when(
        is_valid_stay, F.datediff(F.least("end_date", "as_of"), "event_date")
    )
    return AggregateFeatureSpec(
        reads=kind.isin(*kind_by_feature.values(), *ADMISSION_KINDS, "alarm"),
        once_per=("event_id", "kind", "event_date", "end_date"),
        adds=sum_exprs,
        recent=True,
    )


def conditions() -> AggregateFeatureSpec:
    """Define the count of long-term conditions ever diagnosed and a multimorbidity (2+) flag."""
    n_conditions = F.col("n_conditions")
    return AggregateFeatureSpec(
        reads=_is_coded("diagnosis"),
        once_per=("code",),
        adds={"n_conditions": F.lit(1)},
        recent=False,
        derived={
            "n_conditions": n_conditions.cast("int"),
            "multimorbid": n_conditions >= 2,
        },
    )


def medicines_spec() -> AggregateFeatureSpec:
    """Define the distinct medicine count, polypharmacy flags and total anticholinergic burden."""
    n_medicines = F.col("n_medicines")
    return AggregateFeatureSpec(
        reads=_is_coded("prescription"),
        once_per=("code",),
        adds={"n_medicines": F.lit(1), "anticholinergic_burden": F.col("amount")},
        recent=True,
        derived={
            "n_medicines": n_medicines.cast("int"),
            "polypharmacy_5": n_medicines >= 5,
            "polypharmacy_10": n_medicines >= 10,
        },
    )


def gp_contacts_spec() -> AggregateFeatureSpec:
    """Define the GP contact count and the least-squares slope of its twelve monthly counts.

    The slope is the sum of each contact's offset from the mean month, divided by a constant, so
    months without contacts need no rows. Scoring dates must be the first of a month.
    """
    mean_month = (RECENT_MONTHS + 1) / 2
    sum_of_squares = sum(
        (month - mean_month) ** 2 for month in range(1, RECENT_MONTHS + 1)
    )
    months_ago = month_index(F.col("as_of")) - month_index(F.col("event_date"))
    return AggregateFeatureSpec(
        reads=F.col("kind") == "gp_contact",
        once_per=("event_id", "event_date"),
        adds={"gp_contacts_12m": F.lit(1), "gp_trend": mean_month - months_ago},
        recent=True,
        derived={"gp_trend": F.round(F.col("gp_trend") / sum_of_squares, 6)},
    )


def frailty_index() -> AggregateFeatureSpec:
    """Define the count of deficits ever recorded, the resulting frailty index and its category."""
    frailty_index = F.col("n_deficits") / len(DEFICIT_CODES)
    category_rules = {
        name: frailty_index <= upper_bound
        for name, upper_bound in FRAILTY_CATEGORIES.items()
    }
    return AggregateFeatureSpec(
        reads=(F.col("kind") == "deficit") & F.col("code").isin(*DEFICIT_CODES),
        once_per=("code",),
        adds={"n_deficits": F.lit(1)},
        recent=False,
        derived={
            "n_deficits": F.col("n_deficits").cast("int"),
            "frailty_index": frailty_index,
            "category": first_matching_rule(category_rules),
        },
    )


def with_assessment(
    cohort: DataFrame, events: DataFrame, scoring_dates: Sequence[date]
) -> DataFrame:
    """Add ``event_id``, ``assessed_on`` and ``frailty_scale`` of the latest known assessment."""
    assessments = _filter_valid_amounts(events, "assessment", FRAILTY_SCALE_RANGE)
    latest = get_latest_as_of(
        assessments, scoring_dates, F.struct(*_EVENT_ORDER, "amount")
    ).select(
        *ROW_KEY,
        "latest.event_id",
        F.col("latest.event_date").alias("assessed_on"),
        F.col("latest.amount").alias("frailty_scale"),
    )
    return cohort.join(latest, ROW_KEY, "left")


def with_care_hours(
    cohort: DataFrame, events: DataFrame, scoring_dates: Sequence[date]
) -> DataFrame:
    """Add weekly ``care_hours`` and the count and total of increases in the last twelve months.

    Each care package is compared with the previous one within a range of the sorted events, then
    across range boundaries. This keeps window partitions small for people with long histories.
    """
    # Filter by date first, because predicates can't be pushed down through the range ID assignment.
    known_events = filter_known_events(events, scoring_dates)
    packages = _filter_valid_amounts(
        known_events, "care_package", WEEKLY_HOURS_RANGE
    ).distinct()
    ranged_packages = with_range_id(packages, ["person_id", *_EVENT_ORDER], "range")
    range_window = Window.partitionBy(*ROW_KEY, "range").orderBy(*_EVENT_ORDER)
    cross_range_window = Window.partitionBy(ROW_KEY).orderBy("range")
    recent_hours = F.when(is_within_months(RECENT_MONTHS), F.col("amount"))
    increase = F.col("rise")
    features = {
        "care_hours": F.max_by("closing", "range"),
        "care_increases_12m": F.sum("n_rises") + F.count_if(increase > 0),
        "hours_added_12m": F.sum("hours_added") + F.sum(increase),
    }
    care_features = (
        explode_by_scoring_date(ranged_packages, scoring_dates)
        .withColumn(
            "rise", _hours_increase(F.lag("amount").over(range_window), recent_hours)
        )
        .withColumn("place", F.row_number().over(range_window))
        .groupBy(*ROW_KEY, "range")
        .agg(
            F.min_by(recent_hours, "place").alias("opening"),
            F.max_by("amount", "place").alias("closing"),
            F.count_if(increase > 0).alias("n_rises"),
            F.sum(increase).alias("hours_added"),
        )
        .withColumn(
            "rise",
            _hours_increase(
                F.lag("closing").over(cross_range_window), F.col("opening")
            ),
        )
        .groupBy(ROW_KEY)
        .agg(*alias_columns(features))
    )
    return cohort.join(care_features, ROW_KEY, "left").fillna(0, list(features))


def _hours_increase(previous: Column, current: Column) -> Column:
    """Return the increase in hours, or 0 if there is none or either value is null."""
    return F.greatest(current - previous, F.lit(0))


def _is_coded(kind: str) -> Column:
    return (F.col("kind") == kind) & F.isnotnull("code")


def _filter_valid_amounts(
    events: DataFrame, kind: str, bounds: tuple[int, int]
) -> DataFrame:
    is_valid = (F.col("kind") == kind) & F.col("amount").between(*bounds)
    return events.filter(is_valid).select("person_id", *_EVENT_ORDER, "amount")
