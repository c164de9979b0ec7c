"""Cohort selection, outcome labels and time-based train/validation/test splits."""

from calendar import monthrange
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.dates import age_on, date_array
from wardline.functions.text import first_matching_rule
from wardline.operators.skew import fits_broadcast, apply_bloom_filter

MIN_AGE = 65
MAX_PLAUSIBLE_AGE = 110

# The cohort and every table derived from it have one row per person and scoring date.
ROW_KEY = ["person_id", "as_of"]

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"


@dataclass(frozen=True)
class Outcome:
    """Label definition: any event in ``kinds`` within the horizon. Data ends at ``data_end``."""

    data_end: date
    kinds: tuple[str, ...] = ("emergency_admission", "fall", "care_escalation")
    horizon_months: int = 12

    def events(self, care_events: DataFrame) -> DataFrame:
        """Return the adverse events with a non-null person ID and event date."""
        has_person_and_date = F.isnotnull("person_id") & F.isnotnull("event_date")
        return care_events.filter(F.col("kind").isin(*self.kinds) & has_person_and_date)

    def covers(self, event_date: Column) -> Column:
        """Check whether a date falls within a row's outcome window."""
        return (event_date >= F.col("as_of")) & (
            event_date < F.add_months("as_of", self.horizon_months)
        )

    def is_mature(self) -> Column:
        """Check whether the data covers a row's entire outcome window."""
        return F.col("as_of") <= self.last_start(self.data_end)

    def last_start(self, end: date) -> date:
        """Return the latest scoring date whose outcome window lies entirely before ``end``."""
        year, month_offset = divmod(
            end.year * 12 + end.month - 1 - self.horizon_months, 12
        )
        n_days = monthrange(year, month_offset + 1)[1]
        is_month_end = end.day == monthrange(end.year, end.month)[1]
        return date(
            year, month_offset + 1, n_days if is_month_end else min(end.day, n_days)
        )


@dataclass(frozen=True)
class SplitPeriods:
    """The two cut-off dates between the training, validation and test periods."""

    validation_from: date
    test_from: date
    outcome: Outcome

    def __post_init__(self):
        if self.validation_from > self.test_from:
            raise ValueError("the validation period can't start after the test period")

    def spans(self) -> dict[str, tuple[date, date]]:
        """Return each split's first and last scoring date whose outcome window ends within it."""
        last_start = self.outcome.last_start
        return {
            TRAIN: (
                date.min,
                last_start(min(self.validation_from, self.outcome.data_end)),
            ),
            VALIDATION: (self.validation_from, last_start(self.test_from)),
            TEST: (self.test_from, last_start(self.outcome.data_end)),
        }

    def dates_in(self, scoring_dates: Sequence[date], *splits: str) -> list[date]:
        """Return the scoring dates that fall within the given splits."""
        date_ranges = [self.spans()[split] for split in splits]
        return [
            day
            for day in scoring_dates
            if any(start <= day <= end for start, end in date_ranges)
        ]

    def is_training(self) -> Column:
        """Check whether a row's outcome window ends by the validation cut-off."""
        return F.col("as_of") <= self.spans()[TRAIN][1]

    def is_in(self, split: str) -> Column:
        """Check whether a row's scoring date falls within the given split."""
        if split == TRAIN:
            return self.is_training()
        return F.col("as_of").between(*self.spans()[split])

    def split(self) -> Column:
        """Return a row's split, or 'immature' if it has no label.

        Rows whose outcome window crosses a cut-off are marked 'gap' and are not used.
        """
        split_rules = {"immature": F.isnull("label")}
        split_rules |= {split: self.is_in(split) for split in self.spans()}
        return F.coalesce(first_matching_rule(split_rules), F.lit("gap"))


def generate_scoring_dates(
    start: date, end: date, every_months: int = 1
) -> tuple[date, ...]:
    """Return month starts ``every_months`` apart, from ``start``'s month through ``end``'s."""
    months = range(
        start.year * 12 + start.month - 1, end.year * 12 + end.month, every_months
    )
    return tuple(date(month // 12, month % 12 + 1, 1) for month in months)


def build_cohort(
    person: DataFrame, scoring_dates: Sequence[date], min_age: int = MIN_AGE
) -> DataFrame:
    """Return ``person_id``, ``as_of`` and ``age`` per scoring date for ages ``min_age`` and up."""
    person_dates = person.select(
        "person_id", "dob", F.explode(date_array(scoring_dates)).alias("as_of")
    )
    person_ages = person_dates.select(
        *ROW_KEY, age_on(F.col("dob"), F.col("as_of")).alias("age")
    )
    return person_ages.filter(F.col("age") >= min_age)


def build_plausible_cohort(
    person: DataFrame, scoring_dates: Sequence[date]
) -> DataFrame:
    """Build the cohort, excluding implausible ages from incorrect or placeholder birth dates."""
    return build_cohort(person, scoring_dates).filter(F.col("age") <= MAX_PLAUSIBLE_AGE)


def prefilter_cohort_events(
    care_events: DataFrame, person: DataFrame, scoring_dates: Sequence[date]
) -> DataFrame:
    """Return a superset of the events for people in ``build_plausible_cohort`` on any scoring date.

    Events are filtered as they are read, with a broadcast semi join if the cohort IDs are small
    enough and a Bloom filter otherwise. False positives are dropped later, when the aggregates
    are joined to the cohort.
    """
    is_plausible = age_on(F.col("dob"), F.lit(min(scoring_dates))) <= MAX_PLAUSIBLE_AGE
    cohort_ids = build_cohort(person.filter(is_plausible), [max(scoring_dates)]).select(
        "person_id"
    )
    if not fits_broadcast(cohort_ids):
        return apply_bloom_filter(care_events, cohort_ids, "person_id")
    return care_events.join(F.broadcast(cohort_ids), "person_id", "semi")


def with_labels(df: DataFrame, care_events: DataFrame, outcome: Outcome) -> DataFrame:
    """Add ``label`` (1 or 0) and ``first_event_date``; both are null until the outcome is mature.

    Events are pre-aggregated to one set of distinct dates per person. Its size is bounded by the
    date range rather than the event count, so the join avoids fan-out and skew.
    """
    event_dates = outcome.events(care_events).groupBy("person_id")
    event_dates = event_dates.agg(F.collect_set("event_date").alias("_days"))
    first_date = F.when(
        outcome.is_mature(), F.array_min(F.filter("_days", outcome.covers))
    )
    label = F.when(outcome.is_mature(), F.isnotnull("first_event_date").cast("int"))
    joined = df.join(event_dates, "person_id", "left").withColumn(
        "first_event_date", first_date
    )
    return joined.select(*df.columns, label.alias("label"), "first_event_date")


def age_band(age: Column) -> Column:
    """Bucket an age into '65-74', '75-84' or '85+'; null for anyone younger."""
    return first_matching_rule(
        {"85+": age >= 85, "75-84": age >= 75, "65-74": age >= MIN_AGE}
    )
