"""Point-in-time joins of care events to scoring dates, without leaking future data.

An event is known at a scoring date only if it both occurred and was recorded before that day.
Instead of range-joining events to the cohort, each event is mapped to its scoring dates and
aggregated before any join. This avoids skew: a person with a huge number of events costs no more
in the join than anyone else, and their raw events are never shuffled into a single task.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.dates import date_array, timestamp_literal
from wardline.operators.shaping import alias_columns
from wardline.risk.cohort import ROW_KEY

RECENT_MONTHS = 12


@dataclass(frozen=True)
class AggregateFeatureSpec:
    """Specification of features summed over a person's deduplicated known events.

    Events matching the ``reads`` filter are deduplicated on the ``once_per`` columns, keeping the
    maximum ``amount``. ``adds`` maps each feature to the expression to sum, in terms of those
    columns, ``amount`` and ``as_of``. A ``recent`` spec covers the twelve months before the
    scoring date; others cover the full history. ``derived`` columns are computed from the sums.
    """

    reads: Column
    once_per: tuple[str, ...]
    adds: Mapping[str, Column]
    recent: bool
    derived: Mapping[str, Column] = field(default_factory=dict)


def filter_known_events(events: DataFrame, scoring_dates: Sequence[date]) -> DataFrame:
    """Keep events that have a ``person_id`` and are known at the latest scoring date."""
    latest = max(scoring_dates)
    is_known = (F.col("event_date") < latest) & (
        F.col("recorded_at") < timestamp_literal(latest)
    )
    return events.filter(F.isnotnull("person_id") & is_known)


def explode_by_scoring_date(
    events: DataFrame, scoring_dates: Sequence[date]
) -> DataFrame:
    """Explode each event into one row per scoring date (``as_of``) at which it is known."""
    known_dates = F.slice(date_array(scoring_dates), "_first", len(scoring_dates))
    return _with_scoring_date_indices(events, scoring_dates).select(
        *events.columns, F.explode(known_dates).alias("as_of")
    )


def get_latest_as_of(
    events: DataFrame, scoring_dates: Sequence[date], record: Column
) -> DataFrame:
    """Return the maximum ``record`` of the known events per person and ``as_of``, as ``latest``.

    Events are aggregated only at the first scoring date at which they are known. A running maximum
    then carries the result forward, over one row per person and date.
    """
    window = Window.partitionBy("person_id").orderBy("_first")
    n_dates = F.lead("_first", default=len(scoring_dates) + 1).over(window) - F.col(
        "_first"
    )
    as_of = F.explode(F.slice(date_array(scoring_dates), "_first", "_n_dates"))
    return (
        _with_scoring_date_indices(events, scoring_dates)
        .groupBy("person_id", "_first")
        .agg(F.max(record).alias("latest"))
        .withColumns({"latest": F.max("latest").over(window), "_n_dates": n_dates})
        .select("person_id", as_of.alias("as_of"), "latest")
    )


def is_within_months(months: int) -> Column:
    """Check whether an event occurred at most ``months`` calendar months before ``as_of``."""
    return F.col("event_date") >= F.add_months("as_of", -months)


def with_aggregate_features(
    cohort: DataFrame,
    events: DataFrame,
    scoring_dates: Sequence[date],
    *specs: AggregateFeatureSpec,
    **flags: Column,
) -> DataFrame:
    """Add the features in ``specs`` to the cohort at each scoring date, scanning the events once.

    An event must match at most one spec. Sums default to 0 when no events match. Each of the
    ``flags`` is true if any known event meets its condition. Full-history events are assigned only
    to their first scoring date and accumulated with a window, over one row per person and date.
    """
    sums = {}
    for index, spec in enumerate(specs):
        matches_spec = F.col("_tally") == index
        sums |= {
            name: F.sum(F.when(matches_spec, value))
            for name, value in spec.adds.items()
        }
    per_date = (
        _deduplicate_feature_events(events, scoring_dates, specs, flags)
        .groupBy(ROW_KEY)
        .agg(*alias_columns(sums | {flag: F.min(flag) for flag in flags}))
    )
    window = Window.partitionBy("person_id").orderBy("as_of")
    cumulative = {
        name: F.sum(name).over(window) for s in specs if not s.recent for name in s.adds
    }
    for flag in flags:
        cumulative[flag] = (F.min(flag).over(window) < F.col("as_of")).eqNullSafe(True)
    if cumulative:
        features = (
            cohort.withColumn("_in_cohort", F.lit(True))
            .join(per_date, ROW_KEY, "full")
            .withColumns(cumulative)
            .filter("_in_cohort")
            .drop("_in_cohort")
        )
    else:
        features = cohort.join(per_date, ROW_KEY, "left")
    derived = {name: value for spec in specs for name, value in spec.derived.items()}
    return features.fillna(0, list(sums)).withColumns(derived)


def _deduplicate_feature_events(
    events: DataFrame,
    scoring_dates: Sequence[date],
    specs: Sequence[AggregateFeatureSpec],
    flags: Mapping[str, Column],
) -> DataFrame:
    """Return one row per person, spec, deduplication key and assigned ``as_of``.

    Duplicates of an event share their scoring dates, so they are dropped before exploding by date.
    Distinct events with the same code don't, so recent specs explode those before deduplicating.
    """

    def spec_matches(predicate: Callable[[AggregateFeatureSpec], bool]) -> Column:
        return F.col("_tally").isin(
            [i for i, spec in enumerate(specs) if predicate(spec)]
        )

    def build_dedup_key(column: str) -> Column:
        return F.when(
            spec_matches(lambda spec: column in spec.once_per), F.col(column)
        ).alias(column)

    first = F.col("_first")
    last = F.col("_last")
    position = F.col("_position")
    in_lookback = first <= last
    spec_filters = [
        spec.reads & in_lookback if spec.recent else spec.reads for spec in specs
    ]
    explode_before_dedup = spec_matches(
        lambda spec: spec.recent and "event_id" not in spec.once_per
    )
    explode_after_dedup = spec_matches(
        lambda spec: spec.recent and "event_id" in spec.once_per
    )
    dedup_keys = map(
        build_dedup_key, sorted({name for spec in specs for name in spec.once_per})
    )
    aggregations = {
        "_first": F.min(position),
        "_n_dates": F.max(F.when(explode_after_dedup, last - first + 1).otherwise(1)),
        "amount": F.max("amount"),
        **{
            flag: F.min(F.when(condition, F.col("_known_on")))
            for flag, condition in flags.items()
        },
    }
    is_needed = reduce(or_, [*(spec.reads for spec in specs), *flags.values()])
    positions = F.sequence(first, F.when(explode_before_dedup, last).otherwise(first))
    return (
        _with_scoring_date_indices(events.filter(is_needed), scoring_dates)
        .withColumn(
            "_tally",
            F.coalesce(
                *[F.when(condition, i) for i, condition in enumerate(spec_filters)]
            ),
        )
        .withColumn("_position", F.explode(positions))
        .groupBy(
            "person_id", "_tally", *dedup_keys, F.when(explode_before_dedup, position)
        )
        .agg(*alias_columns(aggregations))
        .withColumn(
            "as_of", F.explode(F.slice(date_array(scoring_dates), "_first", "_n_dates"))
        )
    )


def _with_scoring_date_indices(
    events: DataFrame, scoring_dates: Sequence[date]
) -> DataFrame:
    """Filter to known events and add two 1-based indices into the sorted scoring dates.

    ``_first`` is the first date at which the event is known, and ``_last`` is the last date whose
    lookback window starts on or before the event date.
    """
    dates = [f"DATE '{day}'" for day in sorted(set(scoring_dates))]
    window_starts = [f"add_months({day}, -{RECENT_MONTHS})" for day in dates]
    return (
        filter_known_events(events, scoring_dates)
        .withColumn(
            "_known_on", F.greatest("event_date", F.col("recorded_at").cast("date"))
        )
        .withColumn("_first", _count_dates_up_to("_known_on", dates) + 1)
        .withColumn("_last", _count_dates_up_to("event_date", window_starts))
    )


def _count_dates_up_to(column: str, sorted_dates: Sequence[str]) -> Column:
    """Count the SQL dates on or before ``column``. The dates must be in ascending order."""
    branches = " ".join(
        f"WHEN {column} < {day} THEN {i}" for i, day in enumerate(sorted_dates)
    )
    return F.expr(f"CASE {branches} ELSE {len(sorted_dates)} END")
