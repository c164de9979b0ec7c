"""Capacity-based risk bands, team worklists and summary reports."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.aggregates import ceil_percent_of
from wardline.functions.text import first_matching_rule
from wardline.operators.ordering import top_n_per_group, with_rank
from wardline.operators.shaping import (
    ALL,
    explode_segments,
    alias_columns,
    unpivot_entries,
    coalesce_unknown,
)
from wardline.risk import clinical
from wardline.risk.cohort import ROW_KEY, build_cohort
from wardline.risk.point_in_time import with_aggregate_features
from wardline.sources.scratch import as_parquet

HIGH = "High"

# Cumulative percentage of ranked rows at which each band ends, highest risk first.
BAND_CUTOFF_PERCENTS = {HIGH: 5, "Medium": 20, "Low": 100}

# Number of residents who can be visited when capacity is a count rather than a percentage.
VISIT_CAPACITY = 200


def filter_valid_scores(risk_scores: DataFrame) -> DataFrame:
    """Return successfully scored rows, i.e. those with a score in [0, 1]."""
    return risk_scores.filter(F.col("score").between(0, 1))


def with_bands(
    scores: DataFrame, group_cols: Sequence[str] = ("as_of",), score: str = "score"
) -> DataFrame:
    """Add ``risk_rank``, ``group_size`` and ``band`` within each group.

    Capacity is fixed, so ties are broken by ascending person_id and never enlarge a band.
    """
    tie_breakers = [column for column in ROW_KEY if column not in group_cols]
    # Reports each read only a few columns. Parquet supports column pruning; checkpoints don't.
    materialize_fn = partial(as_parquet, purpose="ranks")
    ranked = with_rank(
        scores, group_cols, [F.desc(score), *tie_breakers], "risk_rank", materialize_fn
    )
    band_conditions = {
        band: F.col("risk_rank") <= ceil_percent_of(F.col("group_size"), percent)
        for band, percent in BAND_CUTOFF_PERCENTS.items()
    }
    return ranked.withColumn("band", first_matching_rule(band_conditions))


def rising_risk(banded_scores: DataFrame, lookback_months: int = 6) -> DataFrame:
    """Return rows where a person's band is higher than ``lookback_months`` calendar months before."""
    earlier_scores = banded_scores.select("person_id", "as_of", "band", "score").toDF(
        "person_id", "earlier_as_of", "earlier_band", "earlier_score"
    )
    band_order = F.lit(list(BAND_CUTOFF_PERCENTS))
    band_rank, earlier_band_rank = (
        F.array_position(band_order, F.col(c)) for c in ("band", "earlier_band")
    )
    return (
        banded_scores.filter(band_rank < len(BAND_CUTOFF_PERCENTS))
        .withColumn("earlier_as_of", F.add_months("as_of", -lookback_months))
        .join(earlier_scores, ["person_id", "earlier_as_of"])
        .filter(band_rank < earlier_band_rank)
        .select(*ROW_KEY, "earlier_band", "band", "earlier_score", "score")
    )


def build_team_worklists(
    scores: DataFrame, address: DataFrame, areas: DataFrame
) -> DataFrame:
    """Return the highest-scoring residents per month and team, up to the team's visit capacity."""
    capacities = areas.groupBy("team").agg(F.sum("visit_slots").alias("capacity"))
    covered_addresses = address.join(areas, "area_id").join(
        capacities.filter("capacity > 0"), "team"
    )
    person_teams = covered_addresses.select("person_id", "team", "capacity")
    max_capacity = capacities.agg(F.max("capacity")).first()[0] or 0
    order_by = [F.desc("score"), "person_id"]
    ranked = top_n_per_group(
        scores.join(person_teams, "person_id"),
        ["as_of", "team"],
        order_by,
        max_capacity,
        "rank",
    )
    passthrough_cols = [column for column in scores.columns if column != "as_of"]
    return ranked.filter(F.col("rank") <= F.col("capacity")).select(
        "as_of",
        "team",
        F.col("rank").cast("int").alias("list_rank"),
        *passthrough_cols,
        "capacity",
    )


def commissioner_summary(
    banded_scores: DataFrame, address: DataFrame, areas: DataFrame
) -> DataFrame:
    """Roll up monthly band counts and expected events to team, district and council level."""
    locations = address.join(areas, "area_id").select("person_id", "district", "team")
    district = coalesce_unknown(F.col("district"))
    team = coalesce_unknown(F.col("team"))
    total_label = F.lit(ALL)
    rollup_levels = {
        "team": {"district": district, "team": team},
        "district": {"district": district, "team": total_label},
        "council": {"district": total_label, "team": total_label},
    }
    measures = _band_counts() | {"expected_events": F.sum("score")}
    return (
        banded_scores.join(locations, "person_id", "left")
        .groupBy("as_of", "district", "team")
        .agg(*alias_columns(measures))
        .select("as_of", *measures, unpivot_entries("level", rollup_levels))
        .groupBy("as_of", "level", "district", "team")
        .agg(*[F.sum(measure).alias(measure) for measure in measures])
    )


def anchor_check(
    scores: DataFrame,
    person: DataFrame,
    events: DataFrame,
    scoring_dates: Sequence[date],
) -> DataFrame:
    """Cross-tabulate the cohort's bands against the frailty index and clinical frailty scale."""
    cohort = clinical.with_assessment(
        build_cohort(person, scoring_dates), events, scoring_dates
    )
    cohort = with_aggregate_features(
        cohort, events, scoring_dates, clinical.frailty_index()
    )
    frailty_measures = {
        "frailty_index": F.col("category"),
        "frailty_scale": F.col("frailty_scale"),
    }
    banded_scores = with_bands(scores.filter(F.col("as_of").isin(*scoring_dates)))
    return (
        explode_segments(banded_scores.join(cohort, ROW_KEY), frailty_measures)
        .groupBy(
            "as_of", F.col("dimension").alias("anchor"), F.col("segment").alias("grade")
        )
        .agg(*alias_columns(_band_counts()), F.avg("score").alias("mean_score"))
    )


def _band_counts() -> dict[str, Column]:
    return {
        f"n_{band.lower()}": F.count_if(F.col("band") == band)
        for band in BAND_CUTOFF_PERCENTS
    }
