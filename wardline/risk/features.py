"""Build the feature table and the imputed numeric model inputs derived from it."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.risk import clinical
from wardline.risk.circumstances import with_housing, with_note_flags
from wardline.risk.cohort import (
    ROW_KEY,
    Outcome,
    prefilter_cohort_events,
    build_plausible_cohort,
    with_labels,
)
from wardline.risk.point_in_time import with_aggregate_features
from wardline.sources.tables import RiskTables

# Features from the GP feed. They are null rather than 0 for people with no record in that feed.
GP_FEATURES = (
    "n_conditions",
    "n_medicines",
    "anticholinergic_burden",
    "gp_contacts_12m",
    "gp_trend",
    "frailty_index",
)
FEATURES = (
    "age",
    "deprivation_decile",
    "lives_alone",
    "admissions_12m",
    "ae_visits_12m",
    "falls_12m",
    "bed_days_12m",
    "care_hours",
    "care_increases_12m",
    "note_flags",
    "frailty_scale",
    *GP_FEATURES,
)

# Maps each missing-value indicator to the feature it checks for nulls.
MISSING_FLAGS = {
    "missing_gp": "n_conditions",
    "missing_deprivation": "deprivation_decile",
    "missing_household": "lives_alone",
    "missing_assessment": "frailty_scale",
}
MODEL_INPUTS = (*FEATURES, *MISSING_FLAGS)


def build_event_features(
    person: DataFrame,
    events: DataFrame,
    scoring_dates: Sequence[date],
    outcome: Outcome,
) -> DataFrame:
    """Build the cohort with its age, event-derived features and label."""
    if any(scoring_date.day != 1 for scoring_date in scoring_dates):
        raise ValueError("scoring dates must be the first of a month")
    df = build_plausible_cohort(person, scoring_dates)
    events = prefilter_cohort_events(events, person, scoring_dates)
    # Join on (person_id, as_of) first and person_id last, so joins on the same key share a shuffle.
    df = clinical.with_assessment(df, events, scoring_dates)
    df = clinical.with_care_hours(df, events, scoring_dates)
    df = with_aggregate_features(
        df,
        events,
        scoring_dates,
        clinical.hospital_use_spec(),
        clinical.conditions(),
        clinical.medicines_spec(),
        clinical.gp_contacts_spec(),
        clinical.frailty_index(),
        has_gp_record=F.col("feed") == "gp",
    )
    masked_gp_features = {
        name: F.when(F.col("has_gp_record"), F.col(name)) for name in GP_FEATURES
    }
    feature_names = [name for name in FEATURES if name in df.columns]
    return with_labels(df.withColumns(masked_gp_features), events, outcome).select(
        *ROW_KEY, *feature_names, "label"
    )


def build_feature_table(
    tables: RiskTables, scoring_dates: Sequence[date], outcome: Outcome
) -> DataFrame:
    """Build ``FEATURES`` and ``label`` per scoring date and cohort member of plausible age."""
    df = build_event_features(tables.person, tables.care_events, scoring_dates, outcome)
    df = with_note_flags(
        with_housing(df, tables.address, tables.areas), tables.casenotes
    )
    return df.select(*ROW_KEY, *FEATURES, "label")


def fit_imputation_values(train_df: DataFrame) -> dict[str, float]:
    """Compute each feature's imputation value: its training mean, or 0 if it has no values."""
    # Use the exact value for constant features; rounding error in avg() would add false variance.
    mean_template = "coalesce(if(min({0}) = max({0}), min({0}), avg({0})), 0D) AS {0}"
    return train_df.selectExpr(*map(mean_template.format, FEATURES)).first().asDict()


def build_model_inputs(
    features: DataFrame, imputation_values: Mapping[str, float]
) -> DataFrame:
    """Cast features to double, add the ``MISSING_FLAGS`` indicators and impute nulls."""
    casts = {name: F.expr(f"double({name})") for name in FEATURES}
    flags = {
        flag: F.expr(f"int({name} IS NULL)") for flag, name in MISSING_FLAGS.items()
    }
    return features.withColumns(casts | flags).fillna(dict(imputation_values))


def input_array() -> Column:
    """Return a row's ``MODEL_INPUTS`` as an array of doubles."""
    return F.expr(f"array({', '.join(MODEL_INPUTS)})").cast("array<double>")
